import pytest
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.sources.csv_files import read_unified_csv, write_csv


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["", None, " a ", 'say "x", y', "two\nlines\r\n", "back\\slash\\n", "\\N", "\\\\\n\\", "é\t中", "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "record_id long, social_support string")
    df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                     for c, t in (x.strip().split(" ") for x in P.UNIFIED_DDL.split(","))])
    write_csv(df, str(tmp_path / "csv"))
    back = read_unified_csv(spark, str(tmp_path / "csv")).orderBy("record_id").collect()
    assert [r.social_support for r in back] == texts
    assert all(r.year is None and r.gender is None for r in back)

r"""CSV export and import of the unified table with its fixed schema.

Every row is one line, so files can be split. In text, a backslash is written as
``\\`` and a line break as ``\n`` or ``\r``; a null is ``\N``, which no text can
be. Spaces and quotes stay, and doubles are written in their shortest exact form.
Reading uses the fixed schema instead of inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "\\N",
}
ESCAPES = {"\n": "\\n", "\r": "\\r"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, written in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(written))
    return text


def _restored(text: Column) -> Column:
    def part(piece: Column) -> Column:
        for char, written in ESCAPES.items():
            piece = F.replace(piece, F.lit(written), F.lit(char))
        return piece

    return F.array_join(F.transform(F.split(text, r"\\\\"), part), "\\")


def _on_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header row and no index column to a new folder."""
    _on_text(df, _escaped).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_unified_csv(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(P.UNIFIED_DDL).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return _on_text(rows, _restored)

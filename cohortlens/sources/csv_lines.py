"""Splittable reading of CSV files whose quoted fields may hold line breaks.

Spark cuts a CSV file between lines, which is safe only if no field holds a line break.
Wherever one does, a line has an odd number of quotes: the first and the last line of
each record that takes several lines. Files without such lines are read as usual. In
others, the number of odd lines before a line, counted over all parts of a file, tells
which record the line belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import running_total

CSV_OPTIONS = {
    "mode": "FAILFAST", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
ODD_QUOTES = """regexp_count(value, '"') % 2"""


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of the CSV file, or folder of files, at ``path``. Each file has a header line.

    Many tasks share a large file. Files are first searched for quoted line breaks, which
    runs at once. Where there are any, lines must end with ``\\n`` or ``\\r\\n``.
    """
    if spark.read.text(path).where(f"{ODD_QUOTES} = 1").isEmpty():
        return spark.read.schema(ddl).options(header="true", **CSV_OPTIONS).csv(path)
    return join_lines(spark, path).select(F.from_csv("record", ddl, CSV_OPTIONS).alias("row")).select("row.*")


def join_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text of each ``record``, without headers and blank lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value", F.expr(ODD_QUOTES).alias("odd"),
    )
    placed = running_total(lines, ["file"], F.col("part"), ["place"], weight="odd")
    filled = (F.trim(F.rtrim("value", F.lit("\r"))) != "").cast("int")
    so_far = F.sum(filled).over(Window.partitionBy("file", "part").orderBy("place"))
    placed = placed.select(
        "file", "part", "place", "value", filled.alias("filled"),
        ((F.col("part") == 0) & (filled == 1) & (so_far == 1)).alias("header"),
        # The lines of one record lie between two odd ones, or are these.
        F.when((F.col("odd") == 1) | (F.col("cum_before") % 2 == 1), F.floor(F.col("cum_before") / 2)).alias("broken"),
    )
    whole = placed.where("broken IS NULL AND filled = 1").select("value", "header")
    pieces = F.sort_array(F.collect_list(F.struct("part", "place", "value")))
    joined = placed.where("broken IS NOT NULL").groupBy("file", "broken").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("value"), F.max("header").alias("header")
    ).select("value", "header")
    return whole.union(joined).where("NOT header").select(F.rtrim("value", F.lit("\r")).alias("record"))

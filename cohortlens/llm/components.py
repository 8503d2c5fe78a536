"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import fresh_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), by its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones. The number of links never grows, and the
    rounds follow the logarithm of the longest chain. Every round is a written table,
    so a lost executor repeats one round at most.
    """
    spark = links.sparkSession

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "links")
        pairs.where("a != b").distinct().write.parquet(path)
        now = spark.read.parquet(path)
        return now, tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now, new = written(small.union(lowest.select("a", F.col("m").alias("b"))))
        if new == state:
            break
        state = new
    roots = now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return roots.union(roots.select(F.col("component").alias("node"), "component").distinct())

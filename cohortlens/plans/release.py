"""The unified table prepared for publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.plans.screening import rows_with_region
from cohortlens.sources.storage import checkpointed, new_version, output_dir, publish

GROUP = ["year", "country", "region", "age_group", "gender"]
#: Columns given up for small groups, in this order.
COARSENED = ["region", "gender", "age_group", "year"]
#: So many groups can be sent to every task.
GROUPS_SENT = 200_000
RELEASED = ["year", "country", "region", *[c for c in P.UNIFIED_COLUMNS if c not in ("record_id", "year", "country", "source")]]


def _same(columns: list[str], left: str, right: str) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def hide_small_groups(rows: DataFrame, k: int = 5) -> DataFrame:
    """``rows`` without source and record_id, in which every group holds at least ``k`` persons.

    A group has the same year, country, region, age group and gender, null being a value
    of its own. Where it holds fewer persons, region, gender, age group and year are set
    to null, one after another, and then its rows are left out. Copies of a row count as
    one person.

    Most groups are far above ``k``, which shows without comparing persons: each person
    sets one of 64 marks of the group, so it holds at least as many persons as marks.
    Groups only lose rows while they are small, so these stay as they are. Only persons of
    the other groups are told apart and counted.
    """
    mark = F.expr("shiftleft(1L, cast(pmod(xxhash64(source, record_id), 64) AS int))")
    groups = checkpointed(rows.groupBy(*GROUP).agg((F.bit_count(F.bit_or(mark)) >= k).alias("large")))
    few = groups.count() <= GROUPS_SENT

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    large, others = groups.where("large").select(*GROUP), groups.where("NOT large").select(*GROUP)
    persons = checkpointed(rows.alias("r").join(sent(others).alias("o"), _same(GROUP, "r", "o"), "left_semi").select(
        "source", "record_id", F.struct(*GROUP).alias("first"), *GROUP
    ).distinct())

    def small(now: DataFrame) -> DataFrame:
        held = now.select("source", "record_id", *GROUP).distinct().groupBy(*GROUP).count()
        return held.where(F.col("count") < k).alias("h").join(large.alias("l"), _same(GROUP, "h", "l"), "left_anti")

    for column in COARSENED:
        joined = persons.alias("p").join(small(persons).alias("s"), _same(GROUP, "p", "s"), "left")
        kept = F.when(F.col("s.count").isNull(), F.col(f"p.{column}")).alias(column)
        persons = checkpointed(joined.select(
            "p.source", "p.record_id", "p.first", *[kept if c == column else F.col(f"p.{c}") for c in GROUP]
        ))
    safe = persons.alias("p").join(small(persons).alias("s"), _same(GROUP, "p", "s"), "left_anti")
    became = safe.select(*[F.col(f"first.{c}").alias(f"old_{c}") for c in GROUP], *GROUP).distinct().union(
        large.select(*[F.col(c).alias(f"old_{c}") for c in GROUP], *GROUP))
    match = reduce(Column.__and__, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.old_{c}")) for c in GROUP])
    return rows.alias("r").join(sent(became).alias("g"), match).select(
        *[F.col(f"{'g' if c in GROUP else 'r'}.{c}").alias(c) for c in RELEASED]
    )


def public_release_table(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write the table for publication and return it; a new release replaces the earlier one."""
    base = out_dir or output_dir(spark, data_dir, "public_release")
    version = new_version(base)
    released = hide_small_groups(rows_with_region(spark, data_dir), k)
    released.write.parquet(version)
    publish(spark, base, version)
    return spark.read.schema(released.schema).parquet(version)

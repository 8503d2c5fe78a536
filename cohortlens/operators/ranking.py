"""Running totals over an ordered column without a single-partition window.

A window ordered over a whole group runs in one task. ``running_total`` splits
the order into buckets that the caller derives from the order key (a range bin),
so the work is shared by many tasks:

1. totals per (group, bucket): a partial/final hash aggregate, at most
   ``groups x buckets`` rows;
2. the offset of each bucket inside its group: a window over that small table;
3. the running total inside each bucket: a window partitioned by (group, bucket),
   plus the bucket's offset.

Step 2's table has a known bound (``max_buckets`` per group) and is broadcast
for the join back, which therefore does not shuffle the large side again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest offsets table that is broadcast; beyond it a shuffle join is used.
BROADCAST_ROW_LIMIT = 2_000_000


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str | Column],
    weight: str | Column | None = None,
    max_buckets: int | None = None,
    max_groups: int | None = None,
    out_before: str = "cum_before",
    out_through: str = "cum_through",
) -> DataFrame:
    """Add ``out_before`` / ``out_through``: the total weight of rows of the same group
    strictly before / up to and including this row in (bucket, order_cols) order.

    ``bucket`` must be non-decreasing in the order, so that every row of a lower
    bucket comes before every row of a higher one. Rows that tie on the order keys
    are counted in an arbitrary but complete order, so give unique keys where the
    exact position of a tied row matters.
    """
    group_cols = list(group_cols)
    w_col = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    base = df.withColumn("_bucket", bucket).withColumn("_w", w_col.cast("long"))
    totals = base.groupBy(*group_cols, "_bucket").agg(F.sum("_w").alias("_bucket_total"))
    offsets = totals.withColumn(
        "_bucket_offset",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.partitionBy(*group_cols).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ),
    ).drop("_bucket_total")
    if max_buckets is not None and (max_groups or 1) * max_buckets <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    joined = base.join(offsets, on=[*group_cols, "_bucket"], how="inner")
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    through = F.col("_bucket_offset") + F.sum("_w").over(within)
    return (
        joined.withColumn(out_through, through)
        .withColumn(out_before, F.col(out_through) - F.col("_w"))
        .drop("_bucket", "_w", "_bucket_offset")
    )


def range_bucket(value: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """Equal-width bucket of ``value`` in [lo, hi]; order-preserving."""
    width = hi - lo
    raw = F.floor((value - lo) / width * F.lit(buckets))
    return F.when(width <= 0, F.lit(0)).otherwise(F.least(raw.cast("int"), F.lit(buckets - 1)))

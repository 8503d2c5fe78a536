"""Seeded stratified train/test split, stratified folds and class weights.

Rows are put in a pseudo-random order by a seeded hash of their content, so the
order does not depend on partitioning, file order or cluster size. They are sorted
once across the cluster; no window or join runs over a whole label or over all
copies of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.storage import checkpointed


def label_positions(df: DataFrame, label: str, content: Sequence[str], seed: int) -> DataFrame:
    """Add ``position``: the 0-based rank of the row inside its label, in seeded hash order.

    Rows are sorted across the cluster by label and hash and written so. A row's rank is
    then its place in its partition and the number of rows in those before, of which only
    the row counts of each partition are added up. Copies of a row are told apart by
    where they were read, so many of them do not meet in one task; which copy takes which
    rank does not change the result.
    """
    cols = [F.col(c) for c in content]
    order = [label, "_h", "_h2", "_copy"]
    # Two independent hashes identify a row's content (96 bits); the first also orders rows.
    keyed = df.withColumns({
        "_h": F.xxhash64(F.lit(seed), *cols), "_h2": F.hash(F.lit(seed + 1), *cols),
        "_copy": F.xxhash64(F.monotonically_increasing_id()),
    })
    placed = checkpointed(keyed.repartitionByRange(*order).sortWithinPartitions(*order)).withColumns({
        "_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1),
    })
    # One row per partition, and one more for each label that begins inside it.
    runs = placed.groupBy("_part", label).agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    before = Window.partitionBy(label).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_part", label, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return placed.join(F.broadcast(starts), on=["_part", label]).withColumn(
        "position", F.col("_start") + F.col("_place")
    ).drop("_h", "_h2", "_copy", "_part", "_place", "_start")


def test_quotas(df: DataFrame, label: str, test_share: float) -> DataFrame:
    """(label, n_label, test_quota): T = ceil(share * N) test rows shared out by
    largest remainder, ties going to the smaller label. The table has one row per
    label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_label"))
    total = F.sum("n_label").over(Window.partitionBy())
    t = F.ceil(F.lit(test_share) * total)
    # The product of two counts can pass the range of a long.
    with_base = (
        counts.withColumns({"_t": t, "_total": total})
        .withColumn("_product", F.col("_t").cast("decimal(19,0)") * F.col("n_label").cast("decimal(19,0)"))
        .withColumns({"_base": F.expr("_product div _total"), "_rem": F.expr("_product % _total")})
    )
    left = F.col("_t") - F.sum("_base").over(Window.partitionBy())
    order = F.row_number().over(Window.orderBy(F.desc("_rem"), F.col(label))) - 1
    return with_base.withColumn("_order", order).select(
        label, "n_label",
        (F.col("_base") + F.when(F.col("_order") < left, 1).otherwise(0)).cast("long").alias("test_quota"),
    )


def stratified_split(df: DataFrame, label: str, content: Sequence[str], seed: int, test_share: float,
                     folds: int | None = None) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-label test quotas, and ``fold``
    (position mod ``folds``) when asked. The quota table has one row per label and
    is broadcast."""
    positioned = label_positions(df, label, content, seed)
    quotas = F.broadcast(test_quotas(df, label, test_share))
    out = positioned.join(quotas, on=label, how="inner").withColumn(
        "split", F.when(F.col("position") < F.col("test_quota"), "test").otherwise("train")
    )
    if folds:
        out = out.withColumn("fold", (F.col("position") % folds).cast("int"))
    return out.drop("n_label", "test_quota")


def balanced_weights(df: DataFrame, label: str, out: str = "weight", count: str | None = None) -> DataFrame:
    """Row weight n / (k * n_label) so that every label's weights sum to n / k.

    With ``count``, a row stands for as many as that column says and weighs as much."""
    copies = F.lit(1) if count is None else F.col(count)
    counts = df.groupBy(label).agg(F.sum(copies).alias("_n_label"))
    n = F.sum("_n_label").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    factors = counts.select(label, (n / (k * F.col("_n_label"))).alias(out))
    return df.join(F.broadcast(factors), on=label, how="inner").withColumn(out, F.col(out) * copies)

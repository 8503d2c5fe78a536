"""Hard negatives for contrastive training, by decomposing scores into slots.

An anchor's positives are its best rows of the same label. Each positive asks for the
best rows of other labels that score no more than itself, and not much less. These
windows overlap, so they are not searched one by one: the positives' scores, which are
the windows' upper limits, split all scores into disjoint slots. A task keeps the best
few rows of each slot as it reads, and the bests of all tasks are merged. A window then
takes the first rows of its own slot and those below it, down to its lower limit.

Anchors are a query set. They are held in blocks of bounded size, and all rows are read
past each block, so no pairs are stored but those that a slot keeps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.vectors import LARGEST_TO_MULTIPLY, scaled_matrix, usable_vectors

BLOCK_BYTES = 32 << 20
TILE_CELLS = 1 << 22
FOUND_DDL = "anchor long, slot int, key long, score long"
RESULT_DDL = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


class BestOfSlots:
    """The ``keep`` best rows of each slot seen so far: highest score, then smallest key."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.slot, self.key, self.score = (np.zeros(0, np.int64) for _ in range(3))
        #: A row must score this much to enter a slot.
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def add(self, slot: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        able = score >= self.least[slot]
        slot, key, score = (
            np.concatenate([old, new[able]])
            for old, new in ((self.slot, slot), (self.key, key), (self.score, score))
        )
        order = np.lexsort((key, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.keep
        self.slot, self.key, self.score = slot[kept], key[order][kept], score[order][kept]
        full = place[kept] == self.keep - 1
        self.least[self.slot[full]] = self.score[full]


def _best_rows(rows: DataFrame, anchors: pa.Table, limits: np.ndarray, keep: int, scale: int, alike: bool) -> DataFrame:
    """(anchor, slot, key, score): the best rows of each slot, merged over all tasks.

    ``limits`` holds for each anchor the upper limits of its slots, descending, and then
    the least score of the last slot. Only rows of the anchor's label count if ``alike``,
    else only those of others.
    """
    length, slots = len(anchors["vector"][0]), limits.shape[1] - 1
    matrix = scaled_matrix(anchors["vector"].combine_chunks(), length, scale, LARGEST_TO_MULTIPLY)
    held = rows.sparkSession.sparkContext.broadcast(
        (matrix, limits, anchors["key"].to_numpy(), anchors["label"].to_numpy())
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, limits, anchor_keys, anchor_labels = held.value
        best = BestOfSlots(len(matrix) * slots, keep)
        tile = max(1, TILE_CELLS // len(matrix))
        for batch in batches:
            for first in range(0, batch.num_rows, tile):
                part = batch.slice(first, tile)
                keys, labels = part.column("key").to_numpy(), part.column("label").to_numpy()
                scores = scaled_matrix(part.column("vector"), length, scale, LARGEST_TO_MULTIPLY) @ matrix.T
                least = np.maximum(limits[:, -1], best.least.reshape(-1, slots).min(axis=1))
                wanted = (scores <= limits[:, 0]) & (scores >= least)
                wanted &= (labels[:, None] == anchor_labels) == alike
                wanted &= keys[:, None] != anchor_keys
                row, anchor = np.nonzero(wanted)
                score = scores[row, anchor]
                slot = (limits[anchor, 1:-1] >= score[:, None]).sum(axis=1)
                best.add(anchor * slots + slot, keys[row], score.astype(np.int64))
        yield pa.record_batch(
            [pa.array(best.slot // slots), pa.array((best.slot % slots).astype(np.int32)),
             pa.array(best.key), pa.array(best.score)],
            names=["anchor", "slot", "key", "score"],
        )

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    found = rows.mapInArrow(search, FOUND_DDL).withColumn("place", F.row_number().over(order))
    return found.where(F.col("place") <= keep)


def _windows(anchors: pa.Table, positives: pa.Table, least_percent: int) -> tuple[pa.Table, np.ndarray]:
    """A row for each positive of no negative score, with its slot, and the limits of all slots."""
    anchor, score = positives["anchor"].to_numpy(), positives["score"].to_numpy()
    place = positives["place"].to_numpy() - 1
    limits = np.full((len(anchors), place.max(initial=0) + 2), -np.inf)
    limits[:, -1] = np.inf
    limits[anchor, place] = score
    lowest = -(-least_percent * score // 100)
    np.minimum.at(limits[:, -1], anchor, lowest)
    slot = (limits[anchor, 1:-1] >= score[:, None]).sum(axis=1)
    windows = pa.table({
        "anchor": anchor, "anchor_id": anchors["key"].to_numpy()[anchor], "positive_id": positives["key"],
        "positive_score": score, "lowest": lowest, "first_slot": slot,
    })
    return windows, limits


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    path: str,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Hard negatives from ``rows`` for each of ``anchors`` and its positives, written to ``path``.

    Both tables have the same columns. A score is the inner product of two vectors after
    floor(``scale`` * x) of every component; more comes first, then the smaller key. An
    anchor's positives are its first rows of the same label. Each gets the first rows of
    other labels that score between ``least_percent`` hundredths of it and itself.

    Rows with a null key or label take no part, nor do vectors as stated in
    ``usable_vectors``. A row is no partner of an anchor with its own key. Repeated rows
    of other keys count each; repeated anchors count once. No anchors give no rows.
    """
    spark = rows.sparkSession
    usable, length = usable_vectors(rows, key, label, vector)
    asking, _ = usable_vectors(anchors, key, label, vector)

    def keyed(vectors: DataFrame) -> DataFrame:
        known = vectors.where(F.col("key").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == length))
        return known.withColumn("label", F.xxhash64("label"))

    usable, asking = keyed(usable), keyed(asking).distinct()
    blocks = math.ceil(asking.count() * length * 8 / BLOCK_BYTES)
    spark.createDataFrame([], RESULT_DDL).write.parquet(path)
    for block in range(blocks):
        own = asking.where(F.pmod(F.xxhash64("key", "vector"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        everything = np.tile([np.inf, -np.inf], (own.num_rows, 1))
        best = _best_rows(usable, own, everything, positives, scale, alike=True)
        windows, limits = _windows(own, best.where("score >= 0").toArrow(), least_percent)
        slots = _best_rows(usable, own, limits, negatives, scale, alike=False)
        merged = slots.groupBy("anchor").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "key", "slot"))).alias("best")
        )
        below = F.slice(F.filter("best", lambda row: row.slot >= F.col("first_slot")), 1, negatives)
        chosen = F.filter(below, lambda row: -row.less >= F.col("lowest"))
        spark.createDataFrame(windows).join(merged, "anchor").select(
            "anchor_id", "positive_id", "positive_score", F.posexplode(chosen).alias("place", "negative")
        ).select(
            "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.key").alias("negative_id"),
            "positive_score", (-F.col("negative.less")).alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT_DDL).parquet(path)

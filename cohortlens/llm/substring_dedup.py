"""Removal of word passages that an earlier document already has.

A first pass adds up count-min sketches of all blocks of documents. They never
count a window too low, so windows estimated to occur once are done with. A second
pass groups the remaining ones exactly, by a 128-bit hash of their words. Of every
group the first window stays, and the words under the others go.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.windows import (
    RepeatSketch, Units, as_table, covered, in_blocks, sorted_rows, span_hashes, split_segments, words_of,
)

GRAM = 6
BYTES_PER_WORD = 6
SEGMENT_WINDOWS = 1 << 20


def _window_keys(units: Units, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each window, and whether it is the block's first of its kind."""
    one = span_hashes(units.values, windows, windows + width)
    two = span_hashes(units.values ^ (units.values >> np.uint64(17)), windows, windows + width, seed=3)
    order = np.lexsort((np.arange(len(one)), two, one))
    first = np.ones(len(one), bool)
    first[order[1:]] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    return one, two, first


def remove_repeats(docs: DataFrame, width: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as doc_id, n_words, n_removed and the text that is left.

    A word goes if a window of ``width`` words over it also starts earlier, in a
    document of smaller id or earlier in its own; of rows with one id, the smaller
    text is the earlier. Kept words are joined by one space. Texts that are null,
    empty or shorter than a window lose nothing (a null text becomes an empty one),
    and no rows give none.
    """
    texts, size = in_blocks(docs, doc_id, text)
    sketch = RepeatSketch(words_of, width, GRAM, size / BYTES_PER_WORD)
    segments = math.ceil(size / BYTES_PER_WORD / SEGMENT_WINDOWS) or 1

    def candidates(table: pa.Table, notes: pa.Table) -> pa.Table:
        table = sorted_rows(table)
        units, windows, _, distinct, _, of_window = sketch.scan(table)
        one, two, first = _window_keys(units, windows, width)
        sent = np.flatnonzero(first & sketch.repeated(distinct, notes)[of_window])
        ids = table["doc_id"].fill_null(-(1 << 63)).to_numpy()[units.doc[windows]]
        rows = []
        for segment, own in split_segments(one[sent], segments):
            own = sent[own]
            rows.append((segment, table["block"][0].as_py(), one[own].tobytes(), two[own].tobytes(),
                         ids[own].tobytes(), windows[own].astype(np.uint32).tobytes()))
        return as_table(rows, ["segment", "block", "one", "two", "ids", "starts"], "llbbbb")

    def later(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        starts = column("starts", np.uint32)
        one, two, ids = (np.concatenate(column(*x)) for x in (("one", "<u8"), ("two", "<u8"), ("ids", "<i8")))
        order = np.lexsort((ids, two, one))
        repeat = np.zeros(len(one), bool)
        repeat[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        parts = np.split(repeat, np.cumsum([len(x) for x in starts])[:-1])
        rows = [(block, x[part].tobytes()) for block, x, part in zip(table["block"].to_pylist(), starts, parts)]
        return as_table(rows, ["block", "starts"], "lb")

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table = sorted_rows(table)
        units = words_of(table)
        windows = units.windows(width)
        _, _, first = _window_keys(units, windows, width)
        elsewhere = [np.frombuffer(x, np.uint32) for x in found["starts"].to_pylist()]
        gone = covered(np.concatenate([windows[~first], *elsewhere]).astype(np.int64), width, len(units.values))
        edges = np.searchsorted(units.doc, np.arange(table.num_rows + 1))
        data, rows = units.data.tobytes(), []
        for key, a, b in zip(table["doc_id"].to_pylist(), edges[:-1], edges[1:]):
            kept = a + np.flatnonzero(~gone[a:b])
            words = [data[x:y] for x, y in zip(units.starts[kept].tolist(), units.ends[kept].tolist())]
            rows.append((key, int(b - a), int(b - a) - len(words), b" ".join(words)))
        return as_table(rows, ["doc_id", "n_words", "n_removed", "text"], "lllb")

    sent = texts.groupBy("block").cogroup(sketch.estimate(texts).groupBy("block")).applyInArrow(
        candidates, "segment long, block long, one binary, two binary, ids binary, starts binary"
    )
    found = sent.groupBy("segment").applyInArrow(later, "block long, starts binary")
    cleaned = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text binary"
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 20-word passages from the ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )

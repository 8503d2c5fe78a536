"""Removal of long byte strings that occur more than once, with suffix arrays.

Only texts that share a string can match, so stretches of text that may repeat are
sent to the segment of the short gram that stands for them. A segment indexes them
batch by batch: each new batch gets a suffix array, is scanned against the levels
already there, and levels of similar size merge. An entry is thus merged a number of
times that grows with the logarithm of the batches, and nothing is indexed anew.

Around a string that very many texts share, such as a common line, one segment would
get a piece of each text. There only hashes of the suffixes travel, once per block, and
they are spread over all segments by their own value.

Matches shorter than the wanted length do not count, so suffixes are ordered by a
hash of their first ``width`` bytes; equal ones are neighbours, as in letter order.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.windows import (
    BYTE_VALUES, RepeatSketch, as_table, bytes_of, in_blocks, sorted_rows, span_hashes, split_segments,
)

GRAM = 40
BLOCK_BYTES = 2 << 20
SEGMENT_BYTES = 4 << 20
BATCH_SUFFIXES = 1 << 18
SUFFIX = np.dtype([("hash", "<u8"), ("start", "<u4")])
SENT = ["segment", "block", "texts", "places", "suffixes", "spans"]
KEPT_DDL = "doc_id long, n_bytes long, n_removed long, n_spans long, data binary"


class SuffixLevels:
    """Suffix arrays of all batches so far, merged geometrically."""

    def __init__(self):
        self._levels: list[np.ndarray] = []
        self._repeated: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> None:
        """Index a batch and note which of its suffixes have a match, here or before."""
        batch = np.sort(suffixes)
        self._repeated.append(batch[1:][batch[1:] == batch[:-1]])
        batch = distinct_of(batch)
        for level in self._levels:
            self._repeated.append(batch[contains(level, batch)])
        while self._levels and len(self._levels[-1]) <= 2 * len(batch):
            batch = distinct_of(np.concatenate([self._levels.pop(), batch]))
        self._levels.append(batch)

    def repeated(self) -> np.ndarray:
        """All suffixes that occur twice or more, in order."""
        return distinct_of(np.concatenate(self._repeated))


def distinct_of(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; for 64-bit values, sorting is many times faster than ``np.unique``."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def contains(level: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` the sorted ``level`` has. They are looked up in order, which keeps to the cache."""
    found = np.zeros(len(values), bool)
    if len(level):
        order = np.argsort(values)
        ordered = values[order]
        found[order] = level[np.minimum(np.searchsorted(level, ordered), len(level) - 1)] == ordered
    return found


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run, where ``breaks[i]`` parts i and i + 1."""
    first = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    return first, np.diff(np.concatenate([first, [len(breaks) + 1]]))


def _spans(starts: np.ndarray, width: int) -> bytes:
    """Stretches under the windows at ``starts``, which are in order, as pairs of start and end."""
    first, length = _runs(np.diff(starts) != 1)
    return np.stack([starts[first], starts[first] + length - 1 + width], axis=1).astype(np.uint32).tobytes()


def under(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in one of the spans."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, spans[:, 0], 1)
    np.add.at(steps, spans[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def what_is_left(data: np.ndarray, gone: np.ndarray) -> tuple[tuple, list[int]]:
    """n_bytes, n_removed, n_spans and data of a text, and where its removed stretches start and end."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    return (len(data), int(gone.sum()), len(edges) // 2, data[~gone].tobytes()), edges


def remove_repeats(
    docs: DataFrame, width: int = 200, doc_id: str = "doc_id", text: str = "text", common: int = 1 << 14
) -> DataFrame:
    """Every row of ``docs`` without the bytes that lie in a repeated string.

    A string of ``width`` bytes (UTF-8) is repeated if it also starts anywhere else,
    in another row or the same one; all its occurrences go. Returns doc_id, n_bytes,
    n_removed, n_spans (removed stretches) and data, the bytes that are left, which a
    cut inside a character can keep from being valid text. Null and short texts lose
    nothing, and no rows give none. Strings around a gram that occurs ``common`` times
    or more are compared by hash; the result is the same.
    """
    return find_repeats(docs, width, doc_id, text, common).drop("text_id", "spans")


def find_repeats(docs: DataFrame, width: int, doc_id: str, text: str, common: int = 1 << 14) -> DataFrame:
    """``remove_repeats`` with two more columns: text_id, the MD5 of the text's bytes, and
    spans, the start and end of each removed stretch in turn."""
    texts, size = in_blocks(docs, doc_id, text, BLOCK_BYTES)
    sketch = RepeatSketch(bytes_of, width, GRAM, size, (2, common))
    segments = math.ceil(size / SEGMENT_BYTES) or 1

    def candidates(table: pa.Table, notes: pa.Table) -> pa.Table:
        units, windows, at, distinct, _, of_window = sketch.scan(sorted_rows(table))
        block, rows = table["block"][0].as_py(), []
        often = sketch.repeated(distinct, notes, 1)[of_window]
        if often.any():
            starts = windows[often]
            hashes = span_hashes(units.values, starts, starts + width)
            hashes, first, group, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            for segment, own in split_segments(hashes, segments):
                suffixes = np.rec.fromarrays([hashes[own], starts[first[own]]], dtype=SUFFIX)
                rows.append((segment, block, None, None, suffixes.tobytes(), None))
            twice = starts[counts[group] > 1]
            if len(twice):
                rows.append((block % segments, block, None, None, None, _spans(twice, width)))
        sent = np.flatnonzero(sketch.repeated(distinct, notes)[of_window] & ~often)
        if not len(sent):
            return as_table(rows, SENT, "llbbbb")
        starts, gram = windows[sent], at[sent]
        first, length = _runs((np.diff(starts) != 1) | (np.diff(gram) != 0))
        starts, ends = starts[first], starts[first] + length - 1 + width
        data = units.data.tobytes()
        for segment, own in split_segments(distinct[of_window[sent[first]]], segments):
            known: dict[bytes, int] = {}
            places = [(known.setdefault(data[a:b], len(known)), a) for a, b in zip(starts[own].tolist(), ends[own].tolist())]
            lengths = np.array([len(known), *map(len, known)], np.uint32)
            rows.append((segment, block, lengths.tobytes() + b"".join(known), np.array(places, np.uint32).tobytes(), None, None))
        return as_table(rows, SENT, "llbbbb")

    def match(table: pa.Table) -> pa.Table:
        index, batches, waiting, hashed, rows = SuffixLevels(), [], [], [], []

        def add(suffixes: np.ndarray) -> None:
            waiting.append(suffixes)
            if sum(map(len, waiting)) >= BATCH_SUFFIXES:
                index.add(np.concatenate(waiting))
                waiting.clear()

        for block, packed, places, common_ones, spans in zip(*(table[name].to_pylist() for name in SENT[1:])):
            if spans is not None:
                rows.append((block, spans))
                continue
            if common_ones is not None:
                hashed.append((block, np.frombuffer(common_ones, SUFFIX)))
                add(hashed[-1][1]["hash"])
                continue
            count = int.from_bytes(packed[:4], "little")
            lengths = np.frombuffer(packed, np.uint32, count, 4).astype(np.int64)
            data = np.frombuffer(packed, np.uint8, offset=4 + 4 * count)
            number = lengths - width + 1
            owner = np.repeat(np.arange(count), number)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
            begin = (np.cumsum(lengths) - lengths)[owner] + offset
            suffixes = span_hashes(BYTE_VALUES[data], begin, begin + width)
            add(suffixes)
            batches.append((block, np.frombuffer(places, np.uint32).reshape(-1, 2).astype(np.int64), owner, offset, suffixes))
        index.add(np.concatenate([np.zeros(0, np.uint64), *waiting]))
        repeated = index.repeated()
        for block, suffixes in hashed:
            starts = np.sort(suffixes["start"][contains(repeated, suffixes["hash"])]).astype(np.int64)
            if len(starts):
                rows.append((block, _spans(starts, width)))
        for block, places, owner, offset, suffixes in batches:
            twice = np.bincount(places[:, 0], minlength=owner[-1] + 1) > 1
            hit = np.flatnonzero(contains(repeated, suffixes) | twice[owner])
            if not len(hit):
                continue
            first, length = _runs((np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))
            spans: dict[int, list[tuple[int, int]]] = {}
            for text, at, n in zip(owner[hit[first]].tolist(), offset[hit[first]].tolist(), length.tolist()):
                spans.setdefault(text, []).append((at, at + n - 1 + width))
            found = [(start + a, start + b) for text, start in places.tolist() for a, b in spans.get(text, ())]
            rows.append((block, np.array(found, np.uint32).tobytes()))
        return as_table(rows, ["block", "spans"], "lb")

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table = sorted_rows(table)
        units = bytes_of(table)
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)
        gone = under(spans, len(units.data))
        edges, rows = np.searchsorted(units.doc, np.arange(table.num_rows + 1)), []
        for key, a, b in zip(table["doc_id"].to_pylist(), edges[:-1], edges[1:]):
            left, removed = what_is_left(units.data[a:b], gone[a:b])
            rows.append((key, *left, hashlib.md5(units.data[a:b]).digest(), removed))
        return as_table(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "data", "text_id", "spans"], "llllbba")

    sent = texts.groupBy("block").cogroup(sketch.estimate(texts).groupBy("block")).applyInArrow(
        candidates, "segment long, block long, texts binary, places binary, suffixes binary, spans binary"
    )
    found = sent.groupBy("segment").applyInArrow(match, "block long, spans binary")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cut, f"{KEPT_DDL}, text_id binary, spans array<long>"
    )


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte strings from the ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256")
    )

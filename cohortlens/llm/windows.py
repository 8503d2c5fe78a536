"""Windows of words or bytes: hashes, representatives and corpus-wide counts.

Documents are dealt into blocks of a few megabytes by a hash of their id, and numpy
handles a block at once. Blocks do not meet in one task: what they need to compare
goes out by hash segment, and the answer for each block comes back to it. The
documents themselves are shuffled once, as Spark reuses the exchange.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SKETCH_ROWS, SKETCH_WIDTH = 2, 1 << 22
#: Representatives of which a sketch segment gets this many, an eighth of its width.
SEGMENT_ITEMS = SKETCH_WIDTH // 8
NOTE_DDL = "block long, segment long, mask binary"


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly, differently for each seed."""
    x = values + np.uint64((seed * int(STEP)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal spans have equal hashes anywhere."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(STEP, len(values)))])
    back = _powers(UNSTEP, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + ends.astype(np.uint64) - starts.astype(np.uint64), seed)


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """``span_hashes`` of every ``gram`` neighbouring values, without looking each span up."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(STEP, len(values)))])
    return mix((sums[gram:] - sums[:-gram]) * _powers(UNSTEP, len(values) - gram + 1) + np.uint64(gram))


@dataclass(frozen=True)
class Units:
    """Words or bytes of a block in document order: a value for each, and its document."""

    values: np.ndarray
    doc: np.ndarray
    starts: np.ndarray  # first byte of each unit in ``data``
    ends: np.ndarray
    data: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """Starts of the windows that lie in one document."""
        n = max(0, len(self.values) - width + 1)
        return np.flatnonzero(self.doc[:n] == self.doc[width - 1 : width - 1 + n])


def sorted_rows(table: pa.Table) -> pa.Table:
    """Rows by document id, then text, which is the order that "earlier" refers to."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def block_bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after another (null: none), and where each text starts and ends."""
    texts = table["text"].to_pylist()
    edges = np.concatenate([[0], np.cumsum([len(text or b"") for text in texts], dtype=np.int64)])
    return np.frombuffer(b"".join(text or b"" for text in texts), np.uint8), edges


def bytes_of(table: pa.Table) -> Units:
    data, edges = block_bytes(table)
    at = np.arange(len(data))
    return Units(BYTE_VALUES[data], np.repeat(np.arange(len(edges) - 1), np.diff(edges)), at, at + 1, data)


def words_of(table: pa.Table, lower: bool = False) -> Units:
    """Words between ASCII white space, unchanged or with A-Z in lower case."""
    data, edges = block_bytes(table)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    inside = ~IS_BLANK[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~inside[:-1] | (doc[1:] != doc[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:] | (doc[1:] != doc[:-1])
    starts, ends = np.flatnonzero(inside & fresh), np.flatnonzero(inside & last) + 1
    return Units(span_hashes(BYTE_VALUES[data], starts, ends), doc[starts], starts, ends, data)


def representatives(units: Units, width: int, gram: int, slice_units: int = 1 << 15) -> np.ndarray:
    """For each start, where the gram that stands for its window begins.

    It is the one with the smallest hash of the window's grams, the first among
    equals, so equal windows have it at the same place, and neighbouring windows
    mostly share it. Slices are small enough for the processor's cache.
    """
    n, span = len(units.values) - width + 1, width - gram + 1
    out = np.zeros(max(0, n), np.int64)
    for first in range(0, n, slice_units):
        size = min(slice_units, n - first)
        hashes = gram_hashes(units.values[first : first + size + width - 1], gram)
        low = np.uint64((1 << 24) - 1)
        best, reach = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * reach <= span:
            best, reach = np.minimum(best[:-reach], best[reach:]), 2 * reach
        best = np.minimum(best[:size], best[span - reach : span - reach + size])
        out[first : first + size] = (best & low).astype(np.int64) + first
    return out


def in_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows (block, doc_id, text in bytes) for ``applyInArrow``, and the bytes of all texts."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    key = F.col(doc_id).cast("long")
    return docs.select(
        F.pmod(F.xxhash64(key), F.lit(math.ceil(total / block_bytes) or 1)).alias("block"),
        key.alias("doc_id"),
        F.col(text).cast("binary").alias("text"),
    ), total


def split_segments(hashes: np.ndarray, segments: int) -> list[tuple[int, np.ndarray]]:
    """Each segment that has hashes, with their indices in order."""
    segment = (mix(hashes, 5) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    found, first = np.unique(segment[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, first[1:]))) if len(order) else []


class RepeatSketch:
    """A count-min sketch over all documents that tells which windows may repeat.

    A window is counted by its representative, which it contains, so the estimate is
    never below the window's true count. Each block sketches its own texts; the
    sketches are added up, by segments that each fit a task and whose number follows
    the size of the corpus. For each of ``limits`` a block learns which of its
    representatives reach that count.
    """

    def __init__(self, units, width: int, gram: int, total_units: float, limits: tuple[int, ...] = (2,)):
        self.units, self.width, self.gram, self.limits = units, width, gram, limits
        self.segments = math.ceil(total_units * 2 / (width - gram + 2) / SEGMENT_ITEMS) or 1

    def scan(self, table: pa.Table):
        """Units of a block, its window starts, their representatives, and the latter's
        distinct hashes with counts and the number of each window's hash."""
        units = self.units(table)
        windows = units.windows(self.width)
        at = representatives(units, self.width, self.gram)[windows]
        fresh = np.ones(len(at), bool)
        fresh[1:] = at[1:] != at[:-1]
        places, of_window = at[fresh], np.cumsum(fresh) - 1
        hashes = span_hashes(units.values, places, places + self.gram)
        distinct, of_place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return units, windows, at, distinct, counts, of_place[of_window]

    def estimate(self, texts: DataFrame) -> DataFrame:
        """For each block, segment and limit, a bit for each representative: counted as often."""
        most = min(255, max(self.limits))

        def sketch(table: pa.Table) -> pa.Table:
            _, _, _, distinct, counts, _ = self.scan(sorted_rows(table))
            rows = [
                (segment, table["block"][0].as_py(), self._cells(distinct[own]).tobytes(),
                 np.minimum(counts[own], most).astype(np.uint8).tobytes())
                for segment, own in split_segments(distinct, self.segments)
            ]
            return as_table(rows, ["segment", "block", "cells", "counts"], "llbb")

        def merge(table: pa.Table) -> pa.Table:
            cells = [np.frombuffer(x, np.uint32).reshape(SKETCH_ROWS, -1) for x in table["cells"].to_pylist()]
            counts = [np.frombuffer(x, np.uint8) for x in table["counts"].to_pylist()]
            sums = [
                np.bincount(np.concatenate([own[row] for own in cells]), np.concatenate(counts), SKETCH_WIDTH)
                for row in range(SKETCH_ROWS)
            ]
            least = [np.min([sums[row][own[row]] for row in range(SKETCH_ROWS)], axis=0) for own in cells]
            masks = [b"".join(np.packbits(own >= limit).tobytes() for limit in self.limits) for own in least]
            return as_table(
                list(zip(table["block"].to_pylist(), table["segment"].to_pylist(), masks)),
                ["block", "segment", "mask"], "llb",
            )

        sketches = texts.groupBy("block").applyInArrow(sketch, "segment long, block long, cells binary, counts binary")
        return sketches.groupBy("segment").applyInArrow(merge, NOTE_DDL)

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        width = np.uint64(SKETCH_WIDTH)
        return np.concatenate([mix(hashes, 11 + row) % width for row in range(SKETCH_ROWS)]).astype(np.uint32)

    def repeated(self, distinct: np.ndarray, notes: pa.Table, limit: int = 0) -> np.ndarray:
        """Which of a block's representatives ``estimate`` found as often as ``limits[limit]``."""
        out = np.zeros(len(distinct), bool)
        masks = dict(zip(notes["segment"].to_pylist(), notes["mask"].to_pylist()))
        for segment, own in split_segments(distinct, self.segments):
            mask = np.frombuffer(masks[segment], np.uint8).reshape(len(self.limits), -1)[limit]
            out[own] = np.unpackbits(mask, count=len(own)).astype(bool)
        return out


def as_table(rows: list[tuple], names: list[str], kinds: str) -> pa.Table:
    """Rows as a table; kinds: l for long, b for binary, a for an array of longs."""
    columns = list(zip(*rows)) or [()] * len(names)
    types = {"l": pa.int64(), "b": pa.binary(), "a": pa.list_(pa.int64())}
    return pa.table([pa.array(column, types[kind]) for column, kind in zip(columns, kinds)], names=names)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps[:-1]) > 0

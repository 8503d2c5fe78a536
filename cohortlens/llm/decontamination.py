"""Training documents that hold a benchmark item, also one that was edited.

Smith-Waterman alignment of an item with a passage tells how much of the item the
passage really has. Only passages that can reach the wanted score are aligned: so many
equal words always leave some runs of them unbroken, and their length and number follow
from the score. If a copy must keep c of an item's G word n-grams of that length, it has
one of any G - c + 1 of them. The seeds are those that fewest documents have: a passage
with a seed is a candidate, and no document that reaches the score is missed.

Documents are only read, never shuffled. Items go to every task in slices of a fixed
size, so a benchmark of any size fits; each slice reads the documents twice, to count
n-grams and to join seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.windows import span_hashes, words_of

MATCH, MISMATCH, GAP = 2, -1, -1
SLICE_BYTES = 8 << 20
MAX_PAIRS = 1 << 22  # seeds found times items that have them, looked at together


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """Smith-Waterman score of the best local alignment of two word sequences."""
    best, places = 0, np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step - GAP * places) + GAP * places
        best = max(best, int(row.max()))
    return best


def _text_table(batch: pa.RecordBatch | pa.Table) -> pa.Table:
    return pa.table({"doc_id": batch.column(0), "text": batch.column(1)})


def needs(size: int, least: float) -> tuple[int, int, int]:
    """What a passage with ``least`` of an item of ``size`` words must have: the length of
    its seeds, how many of them, and the most words that it can span.

    Runs of equal words are apart by one edit at least. If none were longer than k, the
    score would be 2 size - ceil(size / k) + 1 at most.
    """
    score = math.ceil(round(least * MATCH * size, 6))
    edits = MATCH * size - score
    gram = 1
    while gram < size and MATCH * size - -(-size // gram) + 1 < score:
        gram += 1
    count = -(-score // MATCH) if gram == 1 else size - (edits + 1) * (gram - 1)
    return gram, max(1, count), size + edits


@dataclass(frozen=True)
class Items:
    """Items by number: ids, words, the most words of a copy, and their seeds by length."""

    keys: list[int]
    words: list[np.ndarray]
    span: np.ndarray
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # sorted hashes, first owner of each, owners


def _read_items(rows: list, least: float, counts: dict[int, np.ndarray] | None = None) -> Items:
    """Items with all their n-grams as seeds or, once ``counts`` tells how often each
    occurs in the documents, with the rarest that are enough."""
    table = pa.table({"doc_id": [row["item"] for row in rows], "text": pa.array([bytes(row["text"]) for row in rows], pa.binary())})
    units = words_of(table, lower=True)
    words = np.split(units.values, np.searchsorted(units.doc, np.arange(1, len(rows)))) if rows else []
    gram, count, span = np.array([needs(len(own), least) for own in words], np.int64).reshape(-1, 3).T
    seeds = {}
    for width in np.unique(gram[[len(own) > 0 for own in words]]).tolist() if rows else []:
        at = units.windows(width)
        at = at[gram[units.doc[at]] == width]
        hashes, owners = span_hashes(units.values, at, at + width), units.doc[at]
        if counts is not None:
            often = counts[width][np.unique(hashes, return_inverse=True)[1]]
            order = np.lexsort([hashes, often, owners])
            hashes, owners = hashes[order], owners[order]
            own = np.bincount(owners, minlength=len(rows))
            kept = np.arange(len(owners)) - (np.cumsum(own) - own)[owners] <= (own - count)[owners]
            hashes, owners = hashes[kept], owners[kept]
        order = np.lexsort([owners, hashes])
        hashes, owners = hashes[order], owners[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        distinct, first = np.unique(hashes[fresh], return_index=True)
        seeds[width] = distinct, np.append(first, fresh.sum()), owners[fresh]
    return Items([row["item"] for row in rows], words, span, seeds)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    least: float = 0.6,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(doc_id, item_id, score) for all documents that hold at least ``least`` of an item.

    ``score`` is the alignment score over that of the whole item found unchanged.
    Letters A-Z match in either case. Null and empty texts on either side match
    nothing; a repeated row is reported like any other.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    tests = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).cast("binary").alias("text"))
    tests = tests.where(F.octet_length("text") > 0)
    slices = -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // SLICE_BYTES)
    found = []
    for k in range(slices):
        part = tests.where(F.pmod(F.xxhash64("item"), F.lit(slices)) == k)
        rows = part.collect()
        found.append(_aligned(texts, _read_items(rows, least, _count_seeds(texts, _read_items(rows, least))), least))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _hits(units, width: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin that are seeds, and the number of each one's seed."""
    at = units.windows(width)
    hashes = span_hashes(units.values, at, at + width)
    number = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
    hit = seeds[number] == hashes
    return at[hit], number[hit]


def _count_seeds(texts: DataFrame, items: Items) -> dict[int, np.ndarray]:
    """How often the texts have each seed, by length and in the order of the seeds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {width: np.zeros(len(seeds), np.int64) for width, (seeds, _, _) in items.seeds.items()}
        for batch in _slices(batches):
            units = words_of(_text_table(batch), lower=True)
            for width, (seeds, _, _) in items.seeds.items():
                sums[width] += np.bincount(_hits(units, width, seeds)[1], minlength=len(seeds))
        for width, own in sums.items():
            number = np.flatnonzero(own)
            yield pa.record_batch(
                [pa.array(np.full(len(number), width)), pa.array(number), pa.array(own[number])],
                names=["width", "number", "n"],
            )

    found = texts.mapInArrow(count, "width long, number long, n long").groupBy("width", "number").agg(F.sum("n").alias("n")).toArrow()
    width, number, n = (found[name].to_numpy() for name in ("width", "number", "n"))
    counts = {own: np.zeros(len(seeds), np.int64) for own, (seeds, _, _) in items.seeds.items()}
    for own, sums in counts.items():
        sums[number[width == own]] = n[width == own]
    return counts


def _pairs(units, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where seeds occur and the items that have them, a document always in one piece."""
    for width, (seeds, first, owners) in items.seeds.items():
        at, number = _hits(units, width, seeds)
        if not len(at):
            continue
        many = first[number + 1] - first[number]
        part = np.cumsum(many) // MAX_PAIRS
        starts = np.flatnonzero(np.diff(units.doc[at], prepend=-1))
        cuts = starts[1:][np.diff(part[starts]) > 0]
        for a, b in zip([0, *cuts], [*cuts, len(at)]):
            own = many[a:b]
            turn = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            yield np.repeat(at[a:b], own), owners[np.repeat(first[number[a:b]], own) + turn]


def _passages(units, edges: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Passages around the seeds of an item: document, item, first word and end."""
    for at, item in _pairs(units, items):
        order = np.lexsort([at, item, units.doc[at]])
        at, item = at[order], item[order]
        doc = units.doc[at]
        start, end = np.maximum(at - items.span[item], edges[doc]), np.minimum(at + items.span[item], edges[doc + 1])
        fresh = np.ones(len(at), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        begins = np.flatnonzero(fresh)
        ends = np.append(begins[1:], len(at)) - 1
        yield from zip(doc[begins].tolist(), item[begins].tolist(), start[begins].tolist(), end[ends].tolist())


def _aligned(texts: DataFrame, items: Items, least: float) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            units = words_of(_text_table(batch), lower=True)
            edges = np.searchsorted(units.doc, np.arange(batch.num_rows + 1))
            best: dict[tuple[int, int], float] = {}
            for doc, item, a, b in _passages(units, edges, items):
                words, passage = items.words[item], units.values[a:b]
                if MATCH * np.isin(words, passage).sum() < least * MATCH * len(words) - 1e-6:
                    continue
                score = align(words, passage) / (MATCH * len(words))
                key = doc, items.keys[item]
                best[key] = max(score, best.get(key, 0))
            ids = batch.column(0).to_pylist()
            rows = [(ids[doc], item, score) for (doc, item), score in best.items() if score >= least]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.record_batch(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                names=["doc_id", "item_id", "score"],
            )

    return texts.mapInArrow(compare, "doc_id long, item_id long, score double")


def find_document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that hold an item of ``benchmark``."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), items)

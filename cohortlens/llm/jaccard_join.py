"""Groups of near-equal documents by the Jaccard similarity of their word shingles.

If two sets are similar enough, they share an element among the first few of each,
in whatever order all elements are put. The join uses several such orders. All put
rare shingles first and break ties by different hashes; a pair is compared only if it
shares a first element in every one. No pair that should link is missed.

Documents with equal sets are joined beforehand and take part once. Documents that
may link through others form a group; a large group is cut into parts, and each task
compares two parts. Tasks return the links that connect documents, not all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.windows import as_table, in_blocks, mix, span_hashes, split_segments, words_of
from cohortlens.sources.storage import fresh_dir

ORDERS = 3
PART_DOCS = 1000
SEGMENT_SHINGLES = 1 << 21
PROFILE_DDL = "doc_id long, n_shingles long, key binary, shingles binary, firsts binary, meet array<long>"


def _shingles(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document, with its row number, and where rows begin."""
    units, rows = words_of(table, lower=True), table.num_rows
    starts = units.windows(size)
    edges = np.searchsorted(units.doc, np.arange(rows + 1))
    short = np.flatnonzero((np.diff(edges) > 0) & (np.diff(edges) < size))
    starts, ends = np.concatenate([starts, edges[short]]), np.concatenate([starts + size, edges[short + 1]])
    hashes, doc = span_hashes(units.values, starts, ends), units.doc[starts]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[fresh], doc[fresh]
    return hashes, doc, np.searchsorted(doc, np.arange(rows + 1))


def _profiles(docs: DataFrame, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """n_shingles and set key of each document. Where a link is possible also its
    shingles, the first ones in each order (``firsts``: how many, then the shingles),
    and those of the first order again for joining (``meet``)."""
    texts, total = in_blocks(docs, doc_id, text)
    segments = math.ceil(total / 6 / SEGMENT_SHINGLES) or 1

    def count(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(_shingles(table, size)[0], return_counts=True)
        rows = [
            (segment, table["block"][0].as_py(), (hashes[own] >> np.uint64(32)).astype(np.uint32).tobytes(),
             counts[own].astype(np.uint32).tobytes())
            for segment, own in split_segments(hashes, segments)
        ]
        return as_table(rows, ["segment", "block", "cells", "counts"], "llbb")

    def classes(table: pa.Table) -> pa.Table:
        cells = [np.frombuffer(x, np.uint32) for x in table["cells"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        _, of_cell = np.unique(np.concatenate(cells), return_inverse=True)
        steps = np.ceil(4 * np.log2(np.bincount(of_cell, counts))).astype(np.uint8)[of_cell]
        parts = np.split(steps, np.cumsum([len(x) for x in cells])[:-1])
        rows = zip(table["block"].to_pylist(), table["segment"].to_pylist(), (x.tobytes() for x in parts))
        return as_table(list(rows), ["block", "segment", "steps"], "llb")

    def profile(table: pa.Table, notes: pa.Table) -> pa.Table:
        hashes, doc, edges = _shingles(table, size)
        distinct, number = np.unique(hashes, return_inverse=True)
        steps = np.zeros(len(distinct), np.uint8)
        found = dict(zip(notes["segment"].to_pylist(), notes["steps"].to_pylist()))
        for segment, own in split_segments(distinct, segments):
            steps[own] = np.frombuffer(found[segment], np.uint8)
        steps, n = steps[number], np.diff(edges)
        first = n - (percent * n + 99) // 100 + 1
        chosen = []
        for k in range(ORDERS):
            order = np.lexsort((mix(hashes, 20 + k), steps, doc))
            place = np.arange(len(doc)) - edges[doc]
            taken = order[(place < first[doc]) & (steps[order] > 0)]
            chosen.append((taken, np.searchsorted(doc[taken], np.arange(len(n) + 1))))
        rows = []
        for i, key in enumerate(table["doc_id"].to_pylist()):
            own = hashes[edges[i] : edges[i + 1]]
            firsts = [hashes[taken[at[i] : at[i + 1]]] for taken, at in chosen]
            may_link = len(own) and all(len(x) for x in firsts)
            ids = np.array([len(own), mix(own, 1).sum(dtype=np.uint64), mix(own, 2).sum(dtype=np.uint64)], np.uint64)
            lengths = np.array([len(x) for x in firsts], np.uint64)
            rows.append((key, len(own), ids.tobytes(), own.tobytes() if may_link else None,
                         np.concatenate([lengths, *firsts]).tobytes() if may_link else None,
                         firsts[0].astype(np.int64) if may_link else None))
        return as_table(rows, ["doc_id", "n_shingles", "key", "shingles", "firsts", "meet"], "llbbba")

    counted = texts.groupBy("block").applyInArrow(count, "segment long, block long, cells binary, counts binary")
    noted = counted.groupBy("segment").applyInArrow(classes, "block long, segment long, steps binary")
    return texts.groupBy("block").cogroup(noted.groupBy("block")).applyInArrow(profile, PROFILE_DDL)


def _members(lists: list[np.ndarray]):
    """A function that counts, for some elements, how many of them each list has."""
    elements = np.concatenate(lists)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]

    def count(wanted: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(elements, wanted), np.searchsorted(elements, wanted, "right")
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(owner[at], minlength=len(lists))

    return count


def _links(percent: int):
    """Compare all documents of a group of rows; return a link from each one that is
    connected with others to the smallest id among them."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        firsts: list[list[np.ndarray]] = [[] for _ in range(ORDERS)]
        for packed in table["firsts"].to_pylist():
            values = np.frombuffer(packed, np.uint64)
            ends = ORDERS + np.cumsum(values[:ORDERS].astype(np.int64))
            for order, part in zip(firsts, np.split(values[ORDERS:], ends[:-1] - ORDERS)):
                order.append(part)
        sizes, shared = np.array([len(x) for x in sets]), _members(sets)
        sharing = [_members(order) for order in firsts]
        group = np.arange(len(ids))
        for i in range(len(ids)):
            near = group != group[i]
            for order, count in zip(firsts, sharing):
                if near.any():
                    near &= count(order[i]) > 0
            if near.any():
                common = shared(sets[i])
                for j in np.flatnonzero(near & (100 * common >= percent * (sizes + sizes[i] - common))):
                    group[group == group[j]] = group[i]
        least: dict[int, int] = {}
        for key, own in zip(ids, group.tolist()):
            least[own] = min(key, least.get(own, key))
        rows = [(key, least[own]) for key, own in zip(ids, group.tolist()) if key != least[own]]
        return as_table(rows, ["a", "b"], "ll")

    return compare


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    A document's set is its distinct shingles of ``size`` words, A-Z in lower case;
    fewer words are one shingle. Two documents link if their sets' Jaccard similarity
    is at least ``percent`` hundredths. ``component_id`` is the smallest id reachable
    by links. Texts that are null or without words link with nothing. Repeated rows
    link like other equal texts, and no rows give none.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "shingle-profiles")
    _profiles(docs, size, percent, doc_id, text).write.parquet(path)
    profiles = spark.read.parquet(path)
    linkable = profiles.where("shingles is not null")
    same = linkable.groupBy("key").agg(F.min("doc_id").alias("one"))
    ones = linkable.join(same.select(F.col("one").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])

    shared = ones.select("doc_id", F.explode("meet").alias("shingle"))
    lowest = shared.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    groups = components(shared.join(lowest, "shingle").select(F.col("doc_id").alias("a"), "b"))

    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / PART_DOCS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = ones.join(groups.withColumnRenamed("node", "doc_id"), "doc_id").join(parts, "component")
    tasks = members.withColumn("own", own).select(
        "component", "own", "doc_id", "shingles", "firsts",
        F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
            F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
        )).alias("other"),
    ).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    links = tasks.groupBy("component", "low", "high").applyInArrow(
        lambda table: _links(percent)(table), "a long, b long"
    )
    linked = components(links)

    classes = same.join(linked, same.one == linked.node, "left").select(
        "key", F.coalesce("component", "one").alias("component_id")
    )
    return profiles.join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of the ``documents`` table whose three-word shingles are nine tenths the same."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)

"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

Similar texts have fingerprints that differ in few bits. To bring those together without
comparing all, a fingerprint is cut into three segments, which are decoded to codewords
of the Golay code. If at most four bits differ, either one segment is equal, or two
segments differ in one bit each at most. In the second case, the codeword nearest to one
of two such segments is among the few near the other. So each fingerprint gets keys that
pair its nearest codeword of one segment with all near ones of another, on either side of
the join, and keys for each whole segment. Fingerprints that share a key are compared.

Equal fingerprints are joined beforehand and take part once, however many texts have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlens.llm.components import components
from cohortlens.llm.golay import INDEX_BITS, near_indices, nearest_index
from cohortlens.sources.storage import fresh_dir

MAX_DIFFERENT_BITS = 4
SEGMENT_BITS = (22, 21, 21)
LEFT, RIGHT = 1, 2
#: Rows of one key that a task compares; those of a more frequent key are dealt to several.
PART_ROWS = 1 << 18
BUCKET_ROWS = 1 << 20
#: From this many rows on, those of a key are linked one after another and not all at once.
LONG_RUN = 32


def fingerprint(text: bytes | None, size: int = 4, seed: int = 42) -> int:
    """SimHash of a text in UTF-8 over its shingles of ``size`` words, A-Z in lower case.

    A bit is set if it is in more than half of the shingles' hashes. Fewer words are one
    shingle; a text that is null or without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    often = 2 * bits.sum(axis=0) > len(hashes)
    return int(np.packbits(often, bitorder="little").view(np.uint64)[0])


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints, the sides that each stands on, and the fingerprint's place.

    Two fingerprints that differ in at most four bits have a common key on opposite sides.
    """
    edges = np.cumsum((0, *SEGMENT_BITS))
    segments = [
        (prints >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64)
        for low, size in zip(edges, SEGMENT_BITS)
    ]
    nearest, near = [nearest_index(x) for x in segments], [near_indices(x) for x in segments]
    keys, sides, places = [], [], []

    def put(kind: int, side: int, values: np.ndarray, place: np.ndarray) -> None:
        keys.append(kind << 2 * INDEX_BITS | values)
        sides.append(np.full(len(values), side, np.int8))
        places.append(place)

    for kind, (one, two) in enumerate(((0, 1), (1, 2), (0, 2))):
        put(kind, LEFT | RIGHT, segments[kind], np.arange(len(prints)))
        for side, fixed, open_ in ((LEFT, one, two), (RIGHT, two, one)):
            once = near[open_] != nearest[open_][:, None]
            once[:, 0] = True
            place, _ = np.nonzero(once)
            values = {fixed: nearest[fixed][place], open_: near[open_][once]}
            put(kind + 3, side, values[one] << INDEX_BITS | values[two], place)
    return np.concatenate(keys), np.concatenate(sides), np.concatenate(places)


def _connect(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links of at most four bits that connect whatever such links can connect."""
    links, waiting, rest = [], [], np.unique(prints)
    while len(rest):
        if waiting:
            one = waiting.pop()
        else:
            one, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ one) <= MAX_DIFFERENT_BITS
        if near.any():
            waiting.extend(rest[near])
            links.extend(zip(repeat(one), rest[near]))
            rest = rest[~near]
    return links


def _compare(table: pa.Table) -> pa.Table:
    """Links between the fingerprints of each run of equal keys."""
    order = np.argsort(table["run"].to_numpy(), kind="stable")
    runs, prints = table["run"].to_numpy()[order], table["fingerprint"].to_numpy()[order].view(np.uint64)
    sides = table["side"].to_numpy()[order]
    edges = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1], [True]]))
    sizes = np.diff(edges)
    links = [link for k in np.flatnonzero(sizes >= LONG_RUN) for link in _connect(prints[edges[k] : edges[k + 1]])]
    found = [np.array(links, np.uint64).reshape(-1, 2)]
    short = np.repeat(sizes < LONG_RUN, sizes)
    runs, prints, sides = runs[short], prints[short], sides[short]
    for step in range(1, LONG_RUN):
        meet = runs[step:] == runs[:-step]
        if not meet.any():
            break
        opposite = (sides[step:] & LEFT) * (sides[:-step] & RIGHT) | (sides[step:] & RIGHT) * (sides[:-step] & LEFT)
        near = np.bitwise_count(prints[step:] ^ prints[:-step]) <= MAX_DIFFERENT_BITS
        at = np.flatnonzero(meet & near & (opposite > 0))
        found.append(np.stack([prints[at], prints[at + step]], axis=1))
    pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values with few differing bits."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            keys, sides, places = fuzzy_keys(own.view(np.uint64))
            yield pa.record_batch(
                [pa.array(keys), pa.array(sides), pa.array(own[places])], names=["key", "side", "fingerprint"]
            )

    keyed = prints.mapInArrow(spread, "key long, side byte, fingerprint long")
    counts = keyed.groupBy("key").count()
    # At most one key in PART_ROWS rows, so these are few enough to send to every task.
    frequent = counts.where(F.col("count") > PART_ROWS).select("key", F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)),
    )
    dealt = keyed.join(F.broadcast(frequent), "key", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(others)).alias("run"), "side", "fingerprint"
    )
    buckets = math.ceil(prints.count() * 38 / BUCKET_ROWS) or 1
    return dealt.groupBy(F.pmod(F.xxhash64("run"), F.lit(buckets)).alias("bucket")).applyInArrow(
        lambda table: _compare(table), "a long, b long"
    )


def near_duplicates(docs: DataFrame, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Texts link if their fingerprints over shingles of ``size`` words differ in at most
    four bits. ``component_id`` is the smallest id reachable by links. Texts that are null
    or without words all have fingerprint 0 and link like any others; so do repeated
    rows. No rows give none.
    """
    spark = docs.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(data, size) for data in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    path = fresh_dir(spark, "fingerprints")
    texts.mapInArrow(read, "doc_id long, fingerprint long").write.parquet(path)
    rows = spark.read.schema("doc_id long, fingerprint long").parquet(path)

    path = fresh_dir(spark, "distinct-fingerprints")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("one")).write.parquet(path)
    distinct = spark.read.schema("fingerprint long, one long").parquet(path)
    linked = components(_links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    least = distinct.join(linked, "fingerprint").groupBy("component").agg(F.min("one").alias("component_id"))
    classes = distinct.join(linked.join(least, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "one").alias("component_id")
    )
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of the ``documents`` table by fingerprints over four-word shingles."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

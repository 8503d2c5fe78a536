"""Compression of embedding vectors to a few bytes each, by a codebook for each part.

A vector is cut into parts, and each part is stored as the number of its nearest
codebook entry. Equal parts are compared once, and so are equal beginnings: the
distinct parts of a batch form a trie in lexicographic order. On the way down, every
node adds one component's distances to all entries to those of its parent, so parts
that begin alike share that work. Leaves choose the nearest entry and count as often
as their part occurs.

The codebooks are fitted to all vectors. Each round is one pass over the table that
sends back sums for each entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.vectors import LARGEST_TO_SQUARE, scaled_matrix, usable_vectors
from cohortlens.sources.storage import fresh_dir

CODE_DDL = "key long, label {label}, code string, error long"


class PartTrie:
    """The distinct rows of a matrix as a trie; nodes of each depth lie in depth-first order."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        rows = parts[order]
        fresh = np.ones(rows.shape, bool)
        fresh[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
        #: For each depth, each node's component and the place of its parent above.
        self.levels = []
        parents = np.zeros(len(rows), np.int64)
        for depth in range(rows.shape[1]):
            first = np.flatnonzero(fresh[:, depth])
            self.levels.append((rows[first, depth], parents[first]))
            parents = np.cumsum(fresh[:, depth]) - 1
        self.leaves = rows[fresh[:, -1]]
        self.counts = np.bincount(parents, minlength=len(self.leaves))
        self.leaf_of_row = np.empty(len(rows), np.int64)
        self.leaf_of_row[order] = parents

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf's nearest entry, the first among equals, and the squared distance."""
        distances = np.zeros((1, len(entries)), np.int64)
        for depth, (values, parents) in enumerate(self.levels):
            distances = distances[parents] + (values[:, None] - entries[None, :, depth]) ** 2
        chosen = distances.argmin(axis=1)
        return chosen, distances[np.arange(len(chosen)), chosen]


def _tries(batch: pa.RecordBatch, books: np.ndarray, scale: int) -> list[PartTrie]:
    parts, _, width = books.shape
    values = scaled_matrix(batch.column("vector"), parts * width, scale, LARGEST_TO_SQUARE).astype(np.int64)
    return [PartTrie(values[:, part * width : (part + 1) * width]) for part in range(parts)]


def fit_codebooks(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Entries of each part's codebook, as whole numbers (part, entry, component).

    They begin as the parts of the vectors with the smallest keys. Every round moves
    each entry to the mean, rounded down, of the parts nearest to it.
    """
    first = vectors.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).select("vector").toArrow()
    start = scaled_matrix(first["vector"].combine_chunks(), length, scale, LARGEST_TO_SQUARE).astype(np.int64)
    books = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2).copy()

    for _ in range(rounds):
        current = books

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(current.shape, np.int64)
            counts = np.zeros(current.shape[:2], np.int64)
            for batch in batches:
                for part, trie in enumerate(_tries(batch, current, scale)):
                    chosen, _ = trie.nearest(current[part])
                    np.add.at(sums[part], chosen, trie.leaves * trie.counts[:, None])
                    np.add.at(counts[part], chosen, trie.counts)
            totals = np.concatenate([sums.ravel(), counts.ravel()])
            yield pa.record_batch([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "total"])

        summed = vectors.select("vector").mapInArrow(add_up, "place long, total long")
        found = summed.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()["total"].to_numpy()
        sums, counts = found[: books.size].reshape(books.shape), found[books.size :].reshape(books.shape[:2])
        books = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
    return books


def compress(
    rows: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors of ``rows``, and the codebooks.

    Columns: key, label, code (two hexadecimal digits for each part) and error (squared
    distance between the vector and what its code stands for, in steps of 1 / ``scale``).
    Components beyond 2**26 / ``scale`` in size count as that. Which vectors take no part
    is stated in ``usable_vectors``. Repeated rows are each given their code. With fewer
    vectors than ``entries``, the codebooks are shorter; no vectors give no rows. The
    length of the vectors must be a multiple of ``parts``.
    """
    vectors, length = usable_vectors(rows, key, label, vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    ddl = CODE_DDL.format(label=vectors.schema["label"].dataType.simpleString())
    if not length:
        return rows.sparkSession.createDataFrame([], ddl), np.zeros((parts, 0, 0), np.int64)
    books = fit_codebooks(vectors, length, parts, entries, rounds, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], np.zeros(batch.num_rows, np.int64)
            for part, trie in enumerate(_tries(batch, books, scale)):
                chosen, distances = trie.nearest(books[part])
                codes.append(chosen[trie.leaf_of_row].astype(np.uint8))
                errors += distances[trie.leaf_of_row]
            texts = [row.tobytes().hex() for row in np.stack(codes, axis=1)]
            yield pa.record_batch(
                [batch.column("key"), batch.column("label"), pa.array(texts, pa.string()), pa.array(errors)],
                names=["key", "label", "code", "error"],
            )

    return vectors.mapInArrow(encode, ddl), books


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the error of each vector and of each label."""
    path = fresh_dir(spark, "vector-codes")
    codes, books = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes.write.parquet(path)
    written = spark.read.schema(codes.schema).parquet(path)
    by_label = written.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return written.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

"""Token ids in bit-packed files, in document order.

Every id takes the few bits that the vocabulary needs. A row of the files is a
block of consecutive documents: their packed ids and the place where each document
ends. As the width is fixed, the bits of any range of ids are known without reading
what is before them, and numpy unpacks a range in one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ID_TYPE, encoder, vocabulary_path
from cohortlens.sources.storage import fresh_dir

BLOCK_DDL = "part int, start long, bits int, doc_ids array<long>, ends array<long>, packed binary"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, highest bit first."""
    as_bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(as_bits[:, 32 - bits :]).tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of what ``pack_bits`` returned."""
    first, last = start * bits, end * bits
    data = np.frombuffer(packed, np.uint8)[first // 8 : (last + 7) // 8]
    as_bits = np.unpackbits(data)[first % 8 : first % 8 + last - first].reshape(-1, bits)
    full = np.zeros((end - start, 32), np.uint8)
    full[:, 32 - bits :] = as_bits
    return np.packbits(full, axis=1).view(">u4").ravel().astype(ID_TYPE)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str | None = None,
    end_id: int = 2,
    block_ids: int = 1 << 18,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of all texts below ``path``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Repeated ids are ordered by text, null ids come first, and an empty input
    writes an empty table. A block holds about ``block_ids`` ids, or one longer
    document. ``part`` numbers the ranges of documents in order, and ``start``
    counts the ids before a block in its part.
    """
    vocabulary = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = encoder(vocabulary), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        found: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(ids) for ids in found])
            row = {
                "part": part,
                "start": start,
                "bits": words.bits,
                "doc_ids": keys,
                "ends": ends.tolist(),
                "packed": pack_bits(np.concatenate(found), words.bits),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for key, data in zip(batch.column(0), batch.column(1)):
                ids = words.encode(data.as_py(), end_id)
                if found and size + len(ids) > block_ids:
                    yield block()
                    start, size, keys, found = start + size, 0, [], []
                keys.append(key.as_py())
                found.append(ids)
                size += len(ids)
        if found:
            yield block()

    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("start", pa.int64()),
            ("bits", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())),
            ("ends", pa.list_(pa.int64())),
            ("packed", pa.binary()),
        ]
    )
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                starts = [0, *row["ends"][:-1]]
                ids = [unpack_bits(row["packed"], row["bits"], a, b) for a, b in zip(starts, row["ends"])]
                yield pa.record_batch(
                    [
                        pa.array([row["part"]] * len(ids), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["start"] + start for start in starts], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    names=["part", "doc_id", "start_in_part", "ids"],
                )

    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    docs = blocks.mapInArrow(decode, "part int, doc_id long, start_in_part long, ids binary")
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "ids"
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of the ``documents`` table and list what the files hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )

"""Training sequences without padding, by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two, longest
first. A piece is a sequence of its own, so no sequence crosses documents and none
is padded; batches are drawn from sequences of one length. Documents are cut where
they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tokens import encoder, vocabulary_path
from cohortlens.sources.storage import fresh_dir

PIECE_DDL = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(n: int, longest: int) -> Iterator[int]:
    """Powers of two that add up to ``n``, none over ``longest`` (a power of two)."""
    yield from [longest] * (n // longest)
    rest = n % longest
    yield from (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1)


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    longest: int = 2048,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per sequence of the texts of ``docs``.

    Columns: doc_id; start (ids of the document before this piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens (ids of the whole document),
    sequence_id (unique, not dense) and offset (place in the sequence, always 0).
    A null or empty text is one sequence that holds ``end_id``; a repeated row gives
    its sequences again; no rows give none.
    """
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                columns: list[list] = [[] for _ in range(5)]
                for key, data in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = words.encode(data, end_id)
                    start = 0
                    for length in piece_lengths(len(ids), longest):
                        piece = ids[start : start + length].tobytes()
                        for column, value in zip(columns, (key, start, length, piece, len(ids))):
                            column.append(value)
                        start += length
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.record_batch(
                    [pa.array(column, kind) for column, kind in zip(columns, types)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(cut, PIECE_DDL).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences so that those of one length lie in one folder, in files of even size."""
    sequences.hint("rebalance", "length").write.partitionBy("length").option("compression", "zstd").parquet(path)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sequences of the ``documents`` table and list them with a checksum."""
    path = fresh_dir(spark, "sequences")
    sequences = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    write_buckets(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

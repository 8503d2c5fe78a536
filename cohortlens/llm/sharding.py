"""Random training shards by a two-pass external shuffle.

The first pass scatters records into buckets by seeded hashes of their key. A
bucket is small enough for one task's memory. The second pass shuffles each
bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. Nothing
needs the order of the whole corpus, so a corpus of any size takes one exchange.

A record's shard depends on its key and the number of shards alone: of all
shards it goes to the one whose seeded hash with the key is largest. One more
shard therefore takes records only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.sources.storage import fresh_dir

RECORD_OVERHEAD_BYTES = 16


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of ``key`` among ``shards`` shards; a null key counts as one more key."""
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(F.xxhash64(F.lit(seed), key, shard), shard.alias("shard")),
    )
    return F.array_max(scores)["shard"]


def record_bytes(text: Column) -> Column:
    """Stored size of a record: its text in UTF-8 (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> None:
    """Write all rows of ``docs`` into ``shards`` shuffled shards below ``path``.

    Files hold shard, bucket, position in the bucket, and the row as the struct
    ``record``, so columns of any name fit. Repeated rows are all kept (rows of
    one key share a shard), null texts are records without text, and an empty
    input writes an empty table. ``bucket_bytes`` is the mean text size of a
    bucket, which a task holds in memory; only a longer text or many equal rows
    can overfill one.
    """
    total = docs.agg(F.sum(record_bytes(F.col(text)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = docs.select(
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)), F.lit(buckets)).alias("bucket"),
        F.struct("*").alias("record"),
    ).repartition(shards * buckets, "shard", "bucket")
    shuffled = (
        scattered.groupBy("shard", "bucket")
        .agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
        .select("shard", "bucket", F.posexplode("records").alias("position", "record"))
    )
    (
        shuffled.sortWithinPartitions("shard", "bucket", "position")
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """Rows of ``write_shards`` as shard, slot and record; slots count from 0 in each shard.

    ``record`` is the schema of the rows written, as an empty table leaves no file to take it from.
    """
    schema = StructType().add("bucket", "long").add("position", "integer").add("record", record).add("shard", "integer")
    rows = spark.read.schema(schema).parquet(path)
    sizes = rows.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot")
    )
    return rows.join(offsets, ["shard", "bucket"]).select(
        "shard", (F.col("first_slot") + F.col("position")).alias("slot"), "record"
    )


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Shard the ``documents`` table and list where each document went.

    ``grown_shard`` is the document's shard if there were one more.
    """
    path = fresh_dir(spark, "shards")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_shards(docs, path, shards)
    doc_id, text = F.col("record.doc_id"), F.col("record.text")
    return read_shards(spark, path, docs.schema).select(
        doc_id,
        record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        shard_of(doc_id, shards + 1).alias("grown_shard"),
    )

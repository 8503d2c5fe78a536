"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it kept, as a written table, and returns the
columns of ``documents``; the last returns sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, jaccard_join, packing, personal_data, quality
from cohortlens.sources.storage import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules together reject."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Rows of one id are one document, which goes or stays; a repeated row is kept once.
    """
    path = fresh_dir(spark, "near-duplicate-groups")
    jaccard_join.near_duplicates(docs).write.parquet(path)
    groups = spark.read.parquet(path)
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    often = groups.groupBy(F.col("doc_id").alias("often")).count().where("count > 1").select("often")
    if often.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("often"))
    once = kept.join(often, same, "left_anti")
    return once.union(kept.join(often, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    clean = personal_data.redact_texts(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining texts into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; sequences of one length lie together."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        result = stage(spark, docs, sf_dir)
        if stage is pack_sequences:
            packing.write_buckets(result, path)
        else:
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path).select(result.columns)
    return docs

"""Structured Streaming versions of the loading job and the yearly KPIs.

Raw survey exports arrive as Parquet files in a folder per survey. Each stream
reads its folder with the survey's fixed schema, harmonises rows with the same
projection as the batch job, and unions the three surveys.

* ``stream_unified_table`` appends harmonised rows to a Parquet table through
  the file sink, whose commit log and the checkpoint make a restart resume
  exactly where it stopped: no row is lost or written twice.
* ``stream_yearly_kpis`` keeps running counts and sums per (year, country) in
  the state store and rewrites the small result table after every micro-batch.
  Rows are grouped by survey year, not by arrival time, so no watermark is set
  and a late row still updates its year; state holds one row per (year,
  country), so it stays small without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators.harmonize import (
    drop_incomplete,
    harmonize_adult,
    harmonize_canada,
    harmonize_pakistan,
    union_sources,
)
from cohortlens.plans.unified import over_unified, read_unified
from cohortlens.sources.storage import fresh_dir, latest, new_version, publish
from cohortlens.sources.tables import RAW_SCHEMAS, table_path, without_nan

SURVEYS = {
    "adult_survey": harmonize_adult,
    "school_survey_ca": harmonize_canada,
    "school_survey_pk": harmonize_pakistan,
}
KPI_DDL = (
    "year int, country string, total_records bigint, risk_sum double, high_risk_count bigint, "
    "anxiety_count bigint, help_count bigint, avg_risk_score double"
)


def source_paths(data_dir: str) -> dict[str, str]:
    """Stream sources for the one-file-per-table layout of a data folder.

    A file source needs a folder or a pattern, so each single file is given as a
    pattern that matches it."""
    return {name: table_path(data_dir, name) + "*" for name in SURVEYS}


def harmonized_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    frames = []
    for name, harmonize in SURVEYS.items():
        reader = spark.readStream.schema(RAW_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames.append(harmonize(without_nan(reader.parquet(sources[name]))))
    return drop_incomplete(union_sources(*frames))


def run_unified_stream(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process everything available now, appending to ``out``; resumable from ``checkpoint``."""
    query = (
        harmonized_stream(spark, sources, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def kpi_aggregate(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("year").isNotNull() & F.col("country").isNotNull())
    return kept.groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum(F.col(P.SCORE).cast("decimal(30,2)")).alias("_risk_sum"),
        F.sum("high_risk").cast("long").alias("high_risk_count"),
        F.sum("anxiety_diagnosis").cast("long").alias("anxiety_count"),
        F.sum("sought_help").cast("long").alias("help_count"),
    )


def finish_kpis(agg: DataFrame) -> DataFrame:
    risk_sum = F.col("_risk_sum").cast("double")
    return agg.select(
        "year", "country", F.col("total_records").cast("long").alias("total_records"),
        risk_sum.alias("risk_sum"), "high_risk_count", "anxiety_count", "help_count",
        (risk_sum / F.col("total_records")).alias("avg_risk_score"),
    )


def run_kpi_stream(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Update the KPI table with everything available now; resumable from ``checkpoint``.

    Complete mode hands every micro-batch the whole (small) result, which is
    written as a new version of ``out`` and published; replaying a batch after a
    failure publishes the same table again. Read the result with ``current_kpis``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = new_version(out)
        finish_kpis(batch).coalesce(1).write.mode("errorifexists").parquet(version)
        publish(batch.sparkSession, out, version)

    query = (
        kpi_aggregate(harmonized_stream(spark, sources, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_unified_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw exports of a data folder into a unified table and return it."""
    base = out_dir or fresh_dir(spark, "stream-unified")
    run_unified_stream(spark, source_paths(data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_unified(spark, f"{base}/table")


def stream_yearly_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw exports of a data folder into per-(year, country) KPIs and return them."""
    base = out_dir or fresh_dir(spark, "stream-kpis")
    run_kpi_stream(spark, source_paths(data_dir), f"{base}/kpis", f"{base}/checkpoint")
    return current_kpis(spark, f"{base}/kpis")


def current_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The newest published KPI table of a KPI stream's output folder."""
    version = latest(spark, out)
    if version is None:
        return spark.createDataFrame([], KPI_DDL)
    return spark.read.schema(KPI_DDL).parquet(version)



STREAM_YEARLY_KPIS_SQL = over_unified(f"""
SELECT year, country, count(*)::BIGINT AS total_records,
       sum(CAST({P.SCORE} AS DECIMAL(30,2)))::DOUBLE AS risk_sum,
       sum(high_risk)::BIGINT AS high_risk_count, sum(anxiety_diagnosis)::BIGINT AS anxiety_count,
       sum(sought_help)::BIGINT AS help_count,
       sum(CAST({P.SCORE} AS DECIMAL(30,2)))::DOUBLE / count(*) AS avg_risk_score
FROM unified WHERE year IS NOT NULL AND country IS NOT NULL GROUP BY year, country
""")

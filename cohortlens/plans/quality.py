"""Table-level reports on the unified table: summaries, profile, health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import round_half_even
from cohortlens.operators.moments import count_values, mean, variance
from cohortlens.operators.aggregates import contingency
from cohortlens.operators.describe import describe
from cohortlens.operators.quantiles import approx_quantiles
from cohortlens.plans.sqltext import mean_sql, r_sql
from cohortlens.plans.unified import over_unified, unified_table


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact interpolated quartiles and max of each numeric column."""
    return describe(unified_table(spark, data_dir), P.NUMERIC_SUMMARY_COLUMNS, scales=P.COLUMN_SCALE, exact=True)


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """As summary_stats, with quartiles from a mergeable sketch (rank error 1e-4)."""
    return describe(unified_table(spark, data_dir), P.NUMERIC_SUMMARY_COLUMNS, scales=P.COLUMN_SCALE, exact=False)


def approx_median_scores_of(unified: DataFrame) -> DataFrame:
    keys = ["country", "year"]
    kept = unified.where(F.col("country").isNotNull() & F.col("year").isNotNull())
    sizes = kept.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))
    medians = approx_quantiles(_score_values(kept), [0.5], keys=keys)
    return sizes.join(medians.select(*keys, F.col("quantile").alias("median_score")), on=keys, how="left").orderBy(*keys)


def _score_values(kept: DataFrame) -> DataFrame:
    return kept.select("country", "year", F.lit(P.SCORE).alias("column_name"),
                       F.col(P.SCORE).alias("value")).where(F.col("value").isNotNull())


def approx_median_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median risk score per country and year (rank error at most 1e-4 of n)."""
    return approx_median_scores_of(unified_table(spark, data_dir))


def dataset_profile_of(unified: DataFrame) -> DataFrame:
    return unified.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("country").cast("long").alias("n_countries"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.sort_array(F.collect_set("age_group")).alias("age_groups"),
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, countries, year range and the distinct labels offered as dashboard filters."""
    return dataset_profile_of(unified_table(spark, data_dir))


QUALITY_CHECKS = ["row_count_floor", "null_score", "null_high_risk", "null_year", "null_country",
                  "score_out_of_range", "target_not_binary"]


def quality_checks_of(unified: DataFrame, min_rows: int = 50_000) -> DataFrame:
    score = F.col(P.SCORE)
    counts = unified.agg(
        F.when(F.count(F.lit(1)) <= min_rows, 1).otherwise(0).cast("long").alias("row_count_floor"),
        F.count_if(score.isNull()).alias("null_score"),
        F.count_if(F.col("high_risk").isNull()).alias("null_high_risk"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if((score < 0) | (score > 100)).alias("score_out_of_range"),
        F.count_if(~F.col("high_risk").isin(0, 1)).alias("target_not_binary"),
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("failing")) for c in QUALITY_CHECKS
    ])
    return counts.select(F.inline(rows)).withColumn("passed", F.col("failing") == 0)


def quality_checks(spark: SparkSession, data_dir: str, min_rows: int = 50_000) -> DataFrame:
    """Health report: row-count floor, nulls in key columns, score range, binary target."""
    return quality_checks_of(unified_table(spark, data_dir), min_rows)


def help_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by high-risk flag x help-seeking, every observed pair present."""
    return contingency(unified_table(spark, data_dir), "high_risk", "sought_help").orderBy("high_risk", "sought_help")


def group_moments_of(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        round_half_even(mean(unified, P.SCORE, scale=2), 3).alias("mean"),
        round_half_even(F.sqrt(variance(unified, P.SCORE)), 3).alias("std"),
        count_values(unified, P.SCORE).cast("long").alias("count"),
    ).orderBy("age_group")


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and count of the risk score per age group."""
    return group_moments_of(unified_table(spark, data_dir))


# Reference SQL ---------------------------------------------------------------


def _describe_sql(source: str, columns, scales=None) -> str:
    scales = scales or {}
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        parts.append(f"""
SELECT '{c}' AS column_name, count({v})::BIGINT AS count,
  {r_sql(mean_sql(v, scales.get(c)), 3)} AS mean, {r_sql(f"stddev_samp({v})", 3)} AS std,
  {r_sql(f"min({v})", 3)} AS min, {r_sql(f"quantile_cont({v}, 0.25)", 3)} AS q25,
  {r_sql(f"quantile_cont({v}, 0.5)", 3)} AS q50, {r_sql(f"quantile_cont({v}, 0.75)", 3)} AS q75,
  {r_sql(f"max({v})", 3)} AS max
FROM {source}""")
    return " UNION ALL ".join(parts)


SUMMARY_STATS_SQL = over_unified(_describe_sql("unified", P.NUMERIC_SUMMARY_COLUMNS, P.COLUMN_SCALE))

DATASET_PROFILE_SQL = over_unified("""
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT country)::BIGINT AS n_countries,
       min(year) AS min_year, max(year) AS max_year,
       list_sort(list_distinct(list(country))) AS countries,
       list_sort(list_distinct(list(gender))) AS genders,
       list_sort(list_distinct(list(age_group))) AS age_groups
FROM unified
""")

QUALITY_CHECKS_SQL = over_unified("""
SELECT "check", failing, failing = 0 AS passed FROM (
  SELECT 'row_count_floor' AS "check", (CASE WHEN count(*) <= 50000 THEN 1 ELSE 0 END)::BIGINT AS failing FROM unified
  UNION ALL SELECT 'null_score', count(*) FILTER (WHERE mental_health_risk_score IS NULL) FROM unified
  UNION ALL SELECT 'null_high_risk', count(*) FILTER (WHERE high_risk IS NULL) FROM unified
  UNION ALL SELECT 'null_year', count(*) FILTER (WHERE year IS NULL) FROM unified
  UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM unified
  UNION ALL SELECT 'score_out_of_range', count(*) FILTER (WHERE mental_health_risk_score < 0 OR mental_health_risk_score > 100) FROM unified
  UNION ALL SELECT 'target_not_binary', count(*) FILTER (WHERE high_risk NOT IN (0, 1)) FROM unified
) AS c
""")

HELP_CONTINGENCY_SQL = over_unified("""
WITH kept AS (SELECT high_risk, sought_help FROM unified WHERE high_risk IS NOT NULL AND sought_help IS NOT NULL),
counts AS (SELECT high_risk, sought_help, count(*) AS n FROM kept GROUP BY ALL)
SELECT h.high_risk, s.sought_help, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT high_risk FROM kept) h CROSS JOIN (SELECT DISTINCT sought_help FROM kept) s
LEFT JOIN counts c ON c.high_risk = h.high_risk AND c.sought_help = s.sought_help
""")

GROUP_MOMENTS_SQL = over_unified(f"""
SELECT age_group, {r_sql(mean_sql(P.SCORE), 3)} AS mean, {r_sql("stddev_samp(mental_health_risk_score)", 3)} AS std,
       count(mental_health_risk_score)::BIGINT AS count
FROM unified WHERE age_group IS NOT NULL GROUP BY age_group
""")

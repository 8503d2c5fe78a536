"""Queries behind the interactive dashboard: a cohort filter, then small aggregates.

Every query takes an optional ``Cohort``; the default selects every row with a
year. The filter is a plain predicate that reaches the Parquet scan, and each
result is a few rows computed from partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import exact_mean, pct_string, position_in, round_half_even
from cohortlens.operators.aggregates import equal_width_histogram, grid_means, grouped_means
from cohortlens.operators.cohort import Cohort, cohort_filter as _filter
from cohortlens.plans.profiles import banded_profile
from cohortlens.plans.sqltext import list_sql, mean_sql, position_sql, r_sql
from cohortlens.plans.unified import over_unified, unified_table


def cohort_rows(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    return _filter(unified_table(spark, data_dir), cohort)


def cohort_filter(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Unified rows of the cohort a dashboard user selects (default: every row with a year)."""
    return cohort_rows(spark, data_dir, cohort)


def _pct(column: str) -> F.Column:
    return exact_mean(column) * F.lit(100.0)


def headline_kpis_of(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        _pct("high_risk").alias("high_risk_pct"),
        _pct("anxiety_diagnosis").alias("anxiety_pct"),
        _pct("depression_diagnosis").alias("depression_pct"),
        _pct("sought_help").alias("help_seeking_pct"),
    )


def headline_kpis(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Record count and high-risk, anxiety, depression and help-seeking percentages."""
    return headline_kpis_of(cohort_rows(spark, data_dir, cohort))


def cohort_gaps_of(rows: DataFrame) -> DataFrame:
    score = F.col(P.SCORE)
    youth = F.col("age_group").isin(P.DASHBOARD_YOUTH_AGE_GROUPS)

    def mean_where(cond, col=score, scale=2):
        return exact_mean(F.when(cond, col), scale)

    return rows.agg(
        mean_where(youth).alias("youth_mean_score"),
        mean_where(~F.coalesce(youth, F.lit(False))).alias("adult_mean_score"),
        mean_where(F.col("sleep_hours") < 5).alias("short_sleep_mean_score"),
        mean_where(F.col("sleep_hours") >= 7).alias("good_sleep_mean_score"),
        mean_where(F.col("country") == "Pakistan").alias("pakistan_mean_score"),
        mean_where(F.col("country") == "USA").alias("usa_mean_score"),
        (mean_where(F.col("high_risk") == 1, F.col("sought_help"), None) * 100.0).alias("high_risk_help_pct"),
        (mean_where(F.col("high_risk") == 0, F.col("sought_help"), None) * 100.0).alias("low_risk_help_pct"),
    )


def cohort_gaps(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Row-weighted mean risk of contrasting cohorts and help-seeking by risk status."""
    return cohort_gaps_of(cohort_rows(spark, data_dir, cohort))


SCORECARD_RATES = {
    "high_risk_pct": "high_risk", "anxiety_pct": "anxiety_diagnosis",
    "depression_pct": "depression_diagnosis", "help_seeking_pct": "sought_help",
}


def country_scorecard_of(rows: DataFrame) -> DataFrame:
    means = grouped_means(
        rows, ["country"],
        {"_risk": P.SCORE, **{f"_{k}": v for k, v in SCORECARD_RATES.items()},
         "_sleep": "sleep_hours", "_activity": "activity_days_per_week"},
        scales=P.COLUMN_SCALE, digits=3, count_name="records", count_of="year",
    )
    return means.select(
        "country", "records",
        round_half_even("_risk", 1).alias("avg_risk"),
        *[pct_string(F.col(f"_{k}") * 100.0, 1).alias(k) for k in SCORECARD_RATES],
        round_half_even("_sleep", 1).alias("avg_sleep"),
        F.col("_activity").alias("avg_activity"),
    ).orderBy("country")


def country_scorecard(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Per country: records, mean risk and sleep (1 decimal), activity, and rates as '16.9%' strings."""
    return country_scorecard_of(cohort_rows(spark, data_dir, cohort))


def risk_rate_by(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        round_half_even(_pct("high_risk"), 1).alias("high_risk_pct")
    ).orderBy(key)


def risk_rate_by_country(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """High-risk percentage (1 decimal) per country of the cohort."""
    return risk_rate_by(cohort_rows(spark, data_dir, cohort), "country")


def risk_rate_by_gender(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """High-risk percentage (1 decimal) per gender label of the cohort."""
    return risk_rate_by(cohort_rows(spark, data_dir, cohort), "gender")


def score_histogram(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Counts of risk scores in 40 equal-width bins over 0..100 (every bin present)."""
    lo, hi = P.HISTOGRAM_RANGE
    return equal_width_histogram(cohort_rows(spark, data_dir, cohort), P.SCORE, P.HISTOGRAM_BINS, lo, hi).orderBy("bin")


def age_year_heatmap_of(rows: DataFrame) -> DataFrame:
    grid = grid_means(rows, "age_group", "year", "high_risk", "high_risk_pct", scale=100.0,
                      row_labels=P.DASHBOARD_AGE_ORDER)
    return grid.select(
        "age_group", position_in("age_group", P.DASHBOARD_AGE_ORDER).cast("int").alias("age_order"),
        "year", "high_risk_pct",
    ).orderBy("age_order", "year")


def age_year_heatmap(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """High-risk percentage for every listed age group x year of the cohort; empty cells null."""
    return age_year_heatmap_of(cohort_rows(spark, data_dir, cohort))


def cohort_year_series(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Per year: unrounded mean risk, anxiety, depression and help-seeking for trend charts."""
    return grouped_means(
        cohort_rows(spark, data_dir, cohort), ["year"],
        {"avg_risk": P.SCORE, "anxiety_rate": "anxiety_diagnosis",
         "depression_rate": "depression_diagnosis", "help_rate": "sought_help"},
        scales=P.COLUMN_SCALE,
    ).orderBy("year")


def cohort_sleep_series(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Per sleep band: unrounded mean risk and high-risk rate."""
    rows = cohort_rows(spark, data_dir, cohort)
    out = banded_profile(rows, "sleep_hours", P.SLEEP_EDGES, P.SLEEP_LABELS, "sleep_bucket",
                         ["avg_risk_score", "high_risk_rate"], digits=None, count_name=None)
    return out.withColumnRenamed("avg_risk_score", "avg_risk")


def cohort_country_year_scores(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Per year and country: unrounded mean risk."""
    return grouped_means(cohort_rows(spark, data_dir, cohort), ["year", "country"], {"avg_risk": P.SCORE},
                         scales=P.COLUMN_SCALE).orderBy("year", "country")


def cohort_age_scores(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Per age group, in dashboard age order: unrounded mean risk."""
    out = grouped_means(cohort_rows(spark, data_dir, cohort), ["age_group"], {"avg_risk": P.SCORE},
                        scales=P.COLUMN_SCALE)
    return out.select(
        "age_group", position_in("age_group", P.DASHBOARD_AGE_ORDER).cast("int").alias("age_order"), "avg_risk"
    ).orderBy(F.col("age_order").asc_nulls_last(), "age_group")


def cohort_support_scores(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Per social-support level, Never to Always: unrounded mean risk."""
    out = grouped_means(cohort_rows(spark, data_dir, cohort), ["social_support"], {"avg_risk": P.SCORE},
                        scales=P.COLUMN_SCALE)
    return out.select(
        "social_support", position_in("social_support", P.SUPPORT_ORDER).cast("int").alias("support_order"),
        "avg_risk",
    ).orderBy(F.col("support_order").asc_nulls_last(), "social_support")


# Reference SQL (default cohort: every row with a year) ------------------------

COHORT_SQL = "(SELECT * FROM unified WHERE year IS NOT NULL)"


def _over_cohort(body: str) -> str:
    return over_unified(body.replace("FROM cohort", f"FROM {COHORT_SQL} AS cohort"))


def _pct_sql(col: str) -> str:
    return f"({mean_sql(col)} * 100.0)"


COHORT_FILTER_SQL = _over_cohort("SELECT * FROM cohort")

HEADLINE_KPIS_SQL = _over_cohort(f"""
SELECT count(*)::BIGINT AS total_records, {_pct_sql("high_risk")} AS high_risk_pct,
       {_pct_sql("anxiety_diagnosis")} AS anxiety_pct, {_pct_sql("depression_diagnosis")} AS depression_pct,
       {_pct_sql("sought_help")} AS help_seeking_pct
FROM cohort
""")


def _mean_where_sql(cond: str, col: str = P.SCORE) -> str:
    return mean_sql(f"(CASE WHEN {cond} THEN {col} END)", P.COLUMN_SCALE.get(col))


COHORT_GAPS_SQL = _over_cohort(f"""
SELECT {_mean_where_sql(f"age_group IN ({list_sql(P.DASHBOARD_YOUTH_AGE_GROUPS)})")} AS youth_mean_score,
       {_mean_where_sql(f"NOT coalesce(age_group IN ({list_sql(P.DASHBOARD_YOUTH_AGE_GROUPS)}), false)")} AS adult_mean_score,
       {_mean_where_sql("sleep_hours < 5")} AS short_sleep_mean_score,
       {_mean_where_sql("sleep_hours >= 7")} AS good_sleep_mean_score,
       {_mean_where_sql("country = 'Pakistan'")} AS pakistan_mean_score,
       {_mean_where_sql("country = 'USA'")} AS usa_mean_score,
       {_mean_where_sql("high_risk = 1", "sought_help")} * 100.0 AS high_risk_help_pct,
       {_mean_where_sql("high_risk = 0", "sought_help")} * 100.0 AS low_risk_help_pct
FROM cohort
""")


def _pct_str_sql(expr: str) -> str:
    return f"(CASE WHEN ({expr}) IS NULL THEN NULL ELSE printf('%.1f', {r_sql(expr, 1)}) || '%' END)"


COUNTRY_SCORECARD_SQL = _over_cohort(f"""
SELECT country, records, {r_sql("_risk", 1)} AS avg_risk,
       {_pct_str_sql("_hr * 100.0")} AS high_risk_pct, {_pct_str_sql("_anx * 100.0")} AS anxiety_pct,
       {_pct_str_sql("_dep * 100.0")} AS depression_pct, {_pct_str_sql("_help * 100.0")} AS help_seeking_pct,
       {r_sql("_sleep", 1)} AS avg_sleep, _act AS avg_activity
FROM (
  SELECT country, count(year)::BIGINT AS records,
         {r_sql(mean_sql(P.SCORE), 3)} AS _risk, {r_sql(mean_sql("high_risk"), 3)} AS _hr,
         {r_sql(mean_sql("anxiety_diagnosis"), 3)} AS _anx, {r_sql(mean_sql("depression_diagnosis"), 3)} AS _dep,
         {r_sql(mean_sql("sought_help"), 3)} AS _help, {r_sql(mean_sql("sleep_hours"), 3)} AS _sleep,
         {r_sql(mean_sql("activity_days_per_week"), 3)} AS _act
  FROM cohort WHERE country IS NOT NULL GROUP BY country
) AS m
""")

RISK_RATE_BY_COUNTRY_SQL = _over_cohort(f"""
SELECT country, {r_sql(_pct_sql("high_risk"), 1)} AS high_risk_pct
FROM cohort WHERE country IS NOT NULL GROUP BY country
""")

RISK_RATE_BY_GENDER_SQL = _over_cohort(f"""
SELECT gender, {r_sql(_pct_sql("high_risk"), 1)} AS high_risk_pct
FROM cohort WHERE gender IS NOT NULL GROUP BY gender
""")

SCORE_HISTOGRAM_SQL = _over_cohort("""
SELECT b.bin::INTEGER AS bin, ((b.bin - 1) * 2.5)::DOUBLE AS bin_start, (b.bin * 2.5)::DOUBLE AS bin_end,
       coalesce(c.n, 0)::BIGINT AS n
FROM range(1, 41) AS b(bin)
LEFT JOIN (
  SELECT least(floor(mental_health_risk_score / 2.5)::BIGINT + 1, 40) AS bin, count(*) AS n
  FROM cohort WHERE mental_health_risk_score BETWEEN 0 AND 100 GROUP BY 1
) AS c ON c.bin = b.bin
""")

AGE_YEAR_HEATMAP_SQL = _over_cohort(f"""
WITH cells AS (
  SELECT age_group, year, sum(high_risk)::DOUBLE / nullif(count(high_risk), 0) * 100.0 AS high_risk_pct
  FROM cohort WHERE age_group IS NOT NULL GROUP BY age_group, year
), ages AS (SELECT DISTINCT age_group FROM cells WHERE age_group IN ({list_sql(P.DASHBOARD_AGE_ORDER)})),
years AS (SELECT DISTINCT year FROM cells)
SELECT a.age_group, {position_sql("a.age_group", P.DASHBOARD_AGE_ORDER)}::INTEGER AS age_order, y.year,
       c.high_risk_pct
FROM ages a CROSS JOIN years y LEFT JOIN cells c ON c.age_group = a.age_group AND c.year = y.year
""")

COHORT_YEAR_SERIES_SQL = _over_cohort(f"""
SELECT year, {mean_sql(P.SCORE)} AS avg_risk, {mean_sql("anxiety_diagnosis")} AS anxiety_rate,
       {mean_sql("depression_diagnosis")} AS depression_rate, {mean_sql("sought_help")} AS help_rate
FROM cohort GROUP BY year
""")

COHORT_COUNTRY_YEAR_SCORES_SQL = _over_cohort(f"""
SELECT year, country, {mean_sql(P.SCORE)} AS avg_risk FROM cohort WHERE country IS NOT NULL GROUP BY year, country
""")

COHORT_AGE_SCORES_SQL = _over_cohort(f"""
SELECT age_group, {position_sql("age_group", P.DASHBOARD_AGE_ORDER)}::INTEGER AS age_order,
       {mean_sql(P.SCORE)} AS avg_risk
FROM cohort WHERE age_group IS NOT NULL GROUP BY age_group
""")

COHORT_SUPPORT_SCORES_SQL = _over_cohort(f"""
SELECT social_support, {position_sql("social_support", P.SUPPORT_ORDER)}::INTEGER AS support_order,
       {mean_sql(P.SCORE)} AS avg_risk
FROM cohort WHERE social_support IS NOT NULL GROUP BY social_support
""")


def _cohort_sleep_sql() -> str:
    from cohortlens.plans.profiles import band_sql

    return _over_cohort(f"""
SELECT sleep_bucket, {position_sql("sleep_bucket", P.SLEEP_LABELS)}::INTEGER AS bucket_order,
       {mean_sql(P.SCORE)} AS avg_risk, {mean_sql("high_risk")} AS high_risk_rate
FROM (SELECT *, {band_sql("sleep_hours", P.SLEEP_EDGES, P.SLEEP_LABELS)} AS sleep_bucket FROM cohort) AS b
WHERE sleep_bucket IS NOT NULL GROUP BY sleep_bucket
""")


COHORT_SLEEP_SERIES_SQL = _cohort_sleep_sql()

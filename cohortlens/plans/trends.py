"""Trend tables over the unified survey table.

Each is one grouped aggregate over a handful of low-cardinality keys (year,
country, age group, gender). ``trend_bundle`` computes all of them from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import exact_mean, position_in, round_half_even
from cohortlens.operators.aggregates import grouped_means
from cohortlens.plans.moments import BY_AGE, BY_COUNTRY, BY_GENDER, analysis_moments
from cohortlens.plans.sqltext import list_sql, measures_sql, position_sql, r_sql
from cohortlens.plans.unified import over_unified, unified_table

CORE_FOUR = ["avg_risk_score", "high_risk_rate", "anxiety_rate", "depression_rate"]
YEARLY_MEASURES = CORE_FOUR + ["help_seeking_rate", "avg_sleep_hours", "avg_activity_days"]
COUNTRY_MEASURES = ["avg_risk_score", "high_risk_rate", "anxiety_rate", "help_seeking_rate"]
AGE_TREND_MEASURES = ["avg_risk_score", "high_risk_rate", "anxiety_rate"]
AGE_SUMMARY_MEASURES = CORE_FOUR + ["help_seeking_rate", "avg_sleep"]


def _measures(names):
    return {n: P.MEASURE_COLUMNS[n] for n in names}


def with_period_change(yearly: DataFrame, value: str, out: str, digits: int = 4) -> DataFrame:
    """Change of ``value`` from the previous row in year order (null for the first).

    The window runs over the aggregated table (one row per year), not over records.
    """
    w = Window.orderBy("year")
    return yearly.withColumn(out, round_half_even(F.col(value) - F.lag(value).over(w), digits))


def yearly_trends_of(unified: DataFrame) -> DataFrame:
    yearly = grouped_means(
        unified, ["year"], _measures(YEARLY_MEASURES), scales=P.COLUMN_SCALE, digits=4,
        count_name="total_records",
    )
    return with_period_change(yearly, "avg_risk_score", "risk_score_yoy_change").orderBy("year")


def trends_by_country_of(unified: DataFrame) -> DataFrame:
    return grouped_means(
        unified, ["year", "country"], _measures(COUNTRY_MEASURES), scales=P.COLUMN_SCALE, digits=4
    ).orderBy("year", "country")


def trends_by_age_group_of(unified: DataFrame) -> DataFrame:
    youth = unified.where(F.col("age_group").isin(P.YOUTH_AGE_GROUPS))
    return grouped_means(
        youth, ["year", "age_group"], _measures(AGE_TREND_MEASURES), scales=P.COLUMN_SCALE, digits=4
    ).orderBy("year", "age_group")


def age_group_summary_of(unified: DataFrame) -> DataFrame:
    summary = grouped_means(
        unified, ["age_group"], _measures(AGE_SUMMARY_MEASURES), scales=P.COLUMN_SCALE, digits=4,
        count_name="count", count_of="year",
    )
    return summary.select(
        "age_group",
        position_in("age_group", P.ANALYSIS_AGE_ORDER).cast("int").alias("age_order"),
        "count", *AGE_SUMMARY_MEASURES,
    ).orderBy(F.col("age_order").asc_nulls_last(), "age_group")


def gender_trends_of(unified: DataFrame) -> DataFrame:
    return grouped_means(
        unified, ["year", "gender"], _measures(CORE_FOUR), scales=P.COLUMN_SCALE, digits=4
    ).orderBy("year", "gender")


def gender_mean_of_years_of(gender_trends: DataFrame) -> DataFrame:
    """Unweighted mean over years of each gender's rounded yearly mean risk."""
    return gender_trends.groupBy("gender").agg(
        round_half_even(exact_mean("avg_risk_score", 4), 3).alias("avg_risk")
    ).orderBy("gender")


def trend_bundle_of(m: dict[tuple[str, ...], DataFrame]) -> dict[str, DataFrame]:
    """All trend tables from moments of the unified table."""
    by_gender = gender_trends_of(m[BY_GENDER])
    return {
        "yearly_trends": yearly_trends_of(m[BY_COUNTRY]),
        "trends_by_country": trends_by_country_of(m[BY_COUNTRY]),
        "trends_by_age_group": trends_by_age_group_of(m[BY_AGE]),
        "age_group_summary": age_group_summary_of(m[BY_AGE]),
        "gender_trends": by_gender,
        "gender_mean_of_years": gender_mean_of_years_of(by_gender),
    }


# Queries over a data folder -------------------------------------------------


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: record count, mean risk, diagnosis, help-seeking, sleep and activity
    levels (4 decimals) and the change in mean risk from the previous year present."""
    return yearly_trends_of(unified_table(spark, data_dir))


def trends_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and country: mean risk, high-risk, anxiety and help-seeking levels."""
    return trends_by_country_of(unified_table(spark, data_dir))


def trends_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and youth age group (12-13 to 18-24): mean risk, high-risk and anxiety levels."""
    return trends_by_age_group_of(unified_table(spark, data_dir))


def age_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age group, in age order: size, risk, diagnoses, help-seeking and sleep."""
    return age_group_summary_of(unified_table(spark, data_dir))


def gender_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and gender label: mean risk, high-risk, anxiety and depression levels."""
    return gender_trends_of(unified_table(spark, data_dir))


def gender_mean_of_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: the unweighted mean of its yearly mean risk scores."""
    return gender_mean_of_years_of(gender_trends_of(unified_table(spark, data_dir)))


def trend_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trend tables from one pass, stacked in one long table."""
    from cohortlens.plans.bundles import stack_tables

    return stack_tables(trend_bundle_of(analysis_moments(unified_table(spark, data_dir), BY_COUNTRY, BY_AGE, BY_GENDER)))


# Reference SQL ---------------------------------------------------------------

YEARLY_TRENDS_SQL = over_unified(f"""
SELECT year, total_records, avg_risk_score, high_risk_rate, anxiety_rate, depression_rate,
       help_seeking_rate, avg_sleep_hours, avg_activity_days,
       {r_sql("avg_risk_score - lag(avg_risk_score) OVER (ORDER BY year)", 4)} AS risk_score_yoy_change
FROM (
  SELECT year, count(*)::BIGINT AS total_records, {measures_sql(YEARLY_MEASURES)}
  FROM unified WHERE year IS NOT NULL GROUP BY year
) AS y
""")

TRENDS_BY_COUNTRY_SQL = over_unified(f"""
SELECT year, country, {measures_sql(COUNTRY_MEASURES)}
FROM unified WHERE year IS NOT NULL AND country IS NOT NULL GROUP BY year, country
""")

TRENDS_BY_AGE_GROUP_SQL = over_unified(f"""
SELECT year, age_group, {measures_sql(AGE_TREND_MEASURES)}
FROM unified WHERE year IS NOT NULL AND age_group IN ({list_sql(P.YOUTH_AGE_GROUPS)})
GROUP BY year, age_group
""")

AGE_GROUP_SUMMARY_SQL = over_unified(f"""
SELECT age_group, {position_sql("age_group", P.ANALYSIS_AGE_ORDER)}::INTEGER AS age_order,
       count(year)::BIGINT AS count, {measures_sql(AGE_SUMMARY_MEASURES)}
FROM unified WHERE age_group IS NOT NULL GROUP BY age_group
""")

GENDER_TRENDS_SQL = over_unified(f"""
SELECT year, gender, {measures_sql(CORE_FOUR)}
FROM unified WHERE year IS NOT NULL AND gender IS NOT NULL GROUP BY year, gender
""")

GENDER_MEAN_OF_YEARS_SQL = over_unified(f"""
SELECT gender, {r_sql("avg(avg_risk_score)", 3)} AS avg_risk
FROM (
  SELECT year, gender, {measures_sql(["avg_risk_score"])}
  FROM unified WHERE year IS NOT NULL AND gender IS NOT NULL GROUP BY year, gender
) AS g GROUP BY gender
""")


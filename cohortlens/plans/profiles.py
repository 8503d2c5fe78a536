"""Risk profiles by sleep band, activity band, social support and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import position_in, right_closed_bucket
from cohortlens.operators.aggregates import grouped_means
from cohortlens.plans.sqltext import measures_sql, position_sql
from cohortlens.plans.unified import over_unified, unified_table

SLEEP_MEASURES = ["avg_risk_score", "high_risk_rate", "anxiety_rate"]
ACTIVITY_MEASURES = ["avg_risk_score", "high_risk_rate"]
SUPPORT_MEASURES = ["avg_risk_score", "high_risk_rate", "anxiety_rate", "depression_rate"]
COUNTRY_MEASURES = ["avg_risk_score", "high_risk_rate", "anxiety_rate", "depression_rate",
                    "help_seeking_rate", "avg_sleep"]


def _m(names):
    return {n: P.MEASURE_COLUMNS[n] for n in names}


def banded_profile(df: DataFrame, column: str, edges, labels, name: str, measures, digits=4,
                   count_name: str | None = "count") -> DataFrame:
    """Measures per right-closed band of ``column``; rows outside every band are left out."""
    banded = df.withColumn(name, right_closed_bucket(column, edges, labels))
    out = grouped_means(banded, [name], _m(measures), scales=P.COLUMN_SCALE, digits=digits,
                        count_name=count_name)
    return out.select(
        name, position_in(name, labels).cast("int").alias("bucket_order"),
        *([count_name] if count_name else []), *measures,
    ).orderBy("bucket_order")


def sleep_profile_of(unified: DataFrame) -> DataFrame:
    return banded_profile(unified, "sleep_hours", P.SLEEP_EDGES, P.SLEEP_LABELS, "sleep_bucket", SLEEP_MEASURES)


def activity_profile_of(unified: DataFrame) -> DataFrame:
    return banded_profile(unified, "activity_days_per_week", P.ACTIVITY_EDGES, P.ACTIVITY_LABELS,
                          "activity_bucket", ACTIVITY_MEASURES)


def support_profile_of(unified: DataFrame) -> DataFrame:
    out = grouped_means(unified, ["social_support"], _m(SUPPORT_MEASURES), scales=P.COLUMN_SCALE,
                        digits=4, count_name="count")
    return out.select(
        "social_support", position_in("social_support", P.SUPPORT_ORDER).cast("int").alias("support_order"),
        "count", *SUPPORT_MEASURES,
    ).orderBy(F.col("support_order").asc_nulls_last(), "social_support")


def country_summary_of(unified: DataFrame) -> DataFrame:
    return grouped_means(unified, ["country"], _m(COUNTRY_MEASURES), scales=P.COLUMN_SCALE, digits=4,
                         count_name="count", count_of=P.SCORE).orderBy("country")


def sleep_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, high-risk and anxiety levels per sleep band (0,5] .. (9,12]."""
    return sleep_profile_of(unified_table(spark, data_dir))


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and high-risk levels per band of weekly active days."""
    return activity_profile_of(unified_table(spark, data_dir))


def support_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, high-risk, anxiety and depression levels per social-support level, Never to Always."""
    return support_profile_of(unified_table(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: size, risk, diagnoses, help-seeking and sleep."""
    return country_summary_of(unified_table(spark, data_dir))


def band_sql(col: str, edges, labels) -> str:
    whens = " ".join(
        f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{label}'"
        for lo, hi, label in zip(edges[:-1], edges[1:], labels)
    )
    return f"(CASE {whens} ELSE NULL END)"


def banded_sql(col, edges, labels, name, measures, with_count=True, digits=4) -> str:
    count = "count(*)::BIGINT AS count, " if with_count else ""
    return over_unified(f"""
SELECT {name}, {position_sql(name, labels)}::INTEGER AS bucket_order, {count}{measures_sql(measures, digits)}
FROM (SELECT *, {band_sql(col, edges, labels)} AS {name} FROM unified) AS b
WHERE {name} IS NOT NULL GROUP BY {name}
""")


SLEEP_PROFILE_SQL = banded_sql("sleep_hours", P.SLEEP_EDGES, P.SLEEP_LABELS, "sleep_bucket", SLEEP_MEASURES)
ACTIVITY_PROFILE_SQL = banded_sql("activity_days_per_week", P.ACTIVITY_EDGES, P.ACTIVITY_LABELS,
                                  "activity_bucket", ACTIVITY_MEASURES)
SUPPORT_PROFILE_SQL = over_unified(f"""
SELECT social_support, {position_sql("social_support", P.SUPPORT_ORDER)}::INTEGER AS support_order,
       count(*)::BIGINT AS count, {measures_sql(SUPPORT_MEASURES)}
FROM unified WHERE social_support IS NOT NULL GROUP BY social_support
""")
COUNTRY_SUMMARY_SQL = over_unified(f"""
SELECT country, count(mental_health_risk_score)::BIGINT AS count, {measures_sql(COUNTRY_MEASURES)}
FROM unified WHERE country IS NOT NULL GROUP BY country
""")

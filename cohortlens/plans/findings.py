"""Headline findings computed from the (already rounded) reports.

Each finding is one row (position, category, severity, value_1..3, title,
description). The numbers and severity follow fixed rules; the sentences are
built from the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import exact_mean
from cohortlens.plans.moments import BY_AGE, BY_COUNTRY, BY_GENDER, BY_HELP, BY_SLEEP, analysis_moments
from cohortlens.plans.profiles import sleep_profile_of
from cohortlens.plans.significance import country_test_of, gender_test_of, help_chi_square_of
from cohortlens.plans.trends import age_group_summary_of, yearly_trends_of
from cohortlens.plans.unified import unified_table

FINDING_COLUMNS = ["position", "category", "severity", "value_1", "value_2", "value_3", "title", "description"]


def _row(df: DataFrame, position: int, category: str, severity: Column, v1, v2, v3,
         title: Column, description: Column) -> DataFrame:
    return df.select(
        F.lit(position).cast("int").alias("position"), F.lit(category).alias("category"),
        severity.alias("severity"),
        v1.cast("double").alias("value_1"), v2.cast("double").alias("value_2"), v3.cast("double").alias("value_3"),
        title.alias("title"), description.alias("description"),
    )


def finding_trend_of(yearly: DataFrame) -> DataFrame:
    ends = yearly.where(F.col("avg_risk_score").isNotNull()).agg(
        F.min("year").alias("y0"), F.max("year").alias("y1"),
        F.min_by("avg_risk_score", "year").alias("first"), F.max_by("avg_risk_score", "year").alias("last"),
    ).where(F.col("y0").isNotNull())
    change = F.when(F.col("first") != 0, (F.col("last") - F.col("first")) / F.col("first") * 100.0)
    severity = F.when(change > 5, "high").when(change > 0, "medium").otherwise("low")
    title = F.when(change > 0, F.lit("Mean risk rose over the survey years")).otherwise(
        F.lit("Mean risk did not rise over the survey years"))
    desc = F.format_string("Mean risk score changed by %+.1f%% from %d to %d.",
                           F.coalesce(change, F.lit(0.0)), F.col("y0"), F.col("y1"))
    return _row(ends, 1, "trend", severity, change, F.col("y0"), F.col("y1"), title, desc)


def finding_youth_of(age_summary: DataFrame) -> DataFrame:
    youth = F.col("age_group").isin(P.YOUTH_AGE_GROUPS)
    # The group means are already rounded to 4 decimals; summing them as decimals
    # makes the result independent of row order.
    means = age_summary.agg(
        exact_mean(F.when(youth, F.col("avg_risk_score")), 4).alias("youth"),
        exact_mean(F.when(~youth, F.col("avg_risk_score")), 4).alias("adult"),
    )
    higher = F.coalesce(F.col("youth") > F.col("adult"), F.lit(False))
    severity = F.when(higher, "high").otherwise("low")
    title = F.when(higher, F.lit("Young people carry higher risk")).otherwise(F.lit("Young people do not carry higher risk"))
    desc = F.format_string("Mean risk of youth age groups is %.1f against %.1f for other groups.",
                           F.col("youth"), F.col("adult"))
    return _row(means, 2, "age", severity, F.col("youth"), F.col("adult"), F.lit(None), title, desc)


def finding_sleep_of(sleep: DataFrame) -> DataFrame:
    bands = sleep.agg(
        F.max(F.when(F.col("sleep_bucket") == "<5h", F.col("avg_risk_score"))).alias("short"),
        F.max(F.when(F.col("sleep_bucket") == "7-8h", F.col("avg_risk_score"))).alias("good"),
        F.count_if(F.col("sleep_bucket") == "<5h").alias("has_short"),
        F.count_if(F.col("sleep_bucket") == "7-8h").alias("has_good"),
    ).where((F.col("has_short") > 0) & (F.col("has_good") > 0))
    gap = F.col("short") - F.col("good")
    severity = F.when(gap > 15, "high").otherwise("medium")
    title = F.lit("Short sleep goes with higher risk")
    desc = F.format_string("Sleeping under 5 hours: mean risk %.1f; 7 to 8 hours: %.1f (gap %.1f points).",
                           F.col("short"), F.col("good"), gap)
    return _row(bands, 3, "lifestyle", severity, gap, F.col("short"), F.col("good"), title, desc)


def finding_gender_of(gender: DataFrame) -> DataFrame:
    gap = F.abs(F.col("female_mean") - F.col("male_mean"))
    severity = F.when(F.col("significant"), "medium").otherwise("low")
    title = F.when(F.col("significant"), F.lit("Risk differs between women and men")).otherwise(
        F.lit("No significant risk gap between women and men"))
    desc = F.format_string("Mean risk: female %.3f, male %.3f; effect size %s.",
                           F.col("female_mean"), F.col("male_mean"), F.coalesce(F.col("effect_size"), F.lit("undefined")))
    return _row(gender, 4, "gender", severity, gap, F.col("female_mean"), F.col("male_mean"), title, desc)


def finding_help_of(chi: DataFrame) -> DataFrame:
    hi = F.col("high_risk_help_rate") * 100.0
    lo = F.col("low_risk_help_rate") * 100.0
    title = F.lit("Help-seeking among people at high risk")
    desc = F.format_string("%.0f%% of high-risk people sought help against %.0f%% of others.", hi, lo)
    return _row(chi, 5, "intervention", F.lit("high"), hi, lo, F.abs(hi - lo), title, desc)


def finding_country_of(country: DataFrame) -> DataFrame:
    title = F.lit("USA and Canada compared")
    desc = F.format_string("Mean risk: USA %.3f, Canada %.3f; the difference is %s.",
                           F.col("usa_mean"), F.col("canada_mean"),
                           F.when(F.col("significant"), F.lit("significant")).otherwise(F.lit("not significant")))
    return _row(country, 6, "geography", F.lit("low"), F.col("usa_mean"), F.col("canada_mean"),
                F.when(F.col("significant"), 1.0).otherwise(0.0), title, desc)


def key_findings_of(m: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """The six findings from moments of the unified table."""
    parts = [
        finding_trend_of(yearly_trends_of(m[BY_COUNTRY])),
        finding_youth_of(age_group_summary_of(m[BY_AGE])),
        finding_sleep_of(sleep_profile_of(m[BY_SLEEP])),
        finding_gender_of(gender_test_of(m[BY_GENDER])),
        finding_help_of(help_chi_square_of(m[BY_HELP])),
        finding_country_of(country_test_of(m[BY_COUNTRY])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("position")


def _u(spark, data_dir):
    return unified_table(spark, data_dir)


def finding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of mean risk from the first to the last survey year."""
    return finding_trend_of(yearly_trends_of(_u(spark, data_dir)))


def finding_youth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk of youth age groups against other groups, each group weighted equally."""
    return finding_youth_of(age_group_summary_of(_u(spark, data_dir)))


def finding_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk gap between the under-5-hours and the 7-to-8-hours sleep bands."""
    return finding_sleep_of(sleep_profile_of(_u(spark, data_dir)))


def finding_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute female-male gap in mean risk, rated by significance."""
    return finding_gender_of(gender_test_of(_u(spark, data_dir)))


def finding_help(spark: SparkSession, data_dir: str) -> DataFrame:
    """Help-seeking of high-risk against low-risk people, in percent and points."""
    return finding_help_of(help_chi_square_of(_u(spark, data_dir)))


def finding_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """USA against Canada mean risk and whether the difference is significant."""
    return finding_country_of(country_test_of(_u(spark, data_dir)))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline findings in order, from one scan of the unified table."""
    return key_findings_of(analysis_moments(_u(spark, data_dir), BY_COUNTRY, BY_AGE, BY_SLEEP, BY_GENDER, BY_HELP))

"""Score each survey and map it onto the unified schema.

Each function is one narrow projection (no shuffle). Labels are copied byte for
byte: no trimming or case folding, so dirty labels stay visible downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import clip, flag, nan_to_null, recode, round_half_even


def risk_flag(score: Column) -> Column:
    """1 when the (already rounded) score reaches the threshold; 0 otherwise, also for null."""
    return flag(score >= F.lit(P.HIGH_RISK_THRESHOLD))


def finish_score(raw: Column) -> Column:
    """Clip a raw composite score to 0..100 and round it half to even to 2 decimals."""
    return round_half_even(clip(raw, 0.0, 100.0), 2)


def conform(df: DataFrame, columns: dict[str, Column], keep: Sequence[Column] = ()) -> DataFrame:
    """Project to the unified column order with the given expressions, cast to its types;
    ``keep`` are further columns of ``df`` that stay."""
    types = dict(item.split(" ", 1) for item in (s.strip() for s in P.UNIFIED_DDL.split(",")))
    return df.select(*[columns[name].cast(types[name]).alias(name) for name in P.UNIFIED_COLUMNS], *keep)


def adult_score(df: DataFrame) -> Column:
    d = F.col("poor_mental_health_days")
    s = nan_to_null("sleep_hours")
    raw = (
        d / F.lit(30) * F.lit(40)
        + F.col("anxiety_diagnosis") * F.lit(25)
        + F.col("depression_diagnosis") * F.lit(25)
        + (F.lit(8) - clip(s, 4.0, 8.0)) / F.lit(4) * F.lit(10)
    )
    return finish_score(raw)


def harmonize_adult(df: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Adult survey -> unified rows. Poor-mental-health day codes are used as given."""
    score = adult_score(df)
    return conform(df, {
        "record_id": F.col("response_id"),
        "year": F.col("year"),
        "country": F.col("country"),
        "age_group": F.col("age_group"),
        "gender": F.col("gender"),
        "sleep_hours": nan_to_null("sleep_hours"),
        "activity_days_per_week": F.col("physical_activity_days"),
        "anxiety_diagnosis": F.col("anxiety_diagnosis"),
        "depression_diagnosis": F.col("depression_diagnosis"),
        "sought_help": F.col("sought_treatment"),
        P.SCORE: score,
        "high_risk": risk_flag(score),
        "social_support": F.col("social_support"),
        "source": F.lit(P.SOURCE_ADULT),
    }, keep)


def canada_score(df: DataFrame) -> Column:
    base = recode("self_rated_mental_health", P.SELF_RATING_BASE, P.CANADA_BASE_DEFAULT)
    raw = (
        base * F.lit(0.4)
        + F.col("high_psychological_distress") * F.lit(25)
        + F.col("anxiety_symptoms") * F.lit(20)
        + F.col("depression_symptoms") * F.lit(15)
    )
    return finish_score(raw)


def harmonize_canada(df: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Canadian school survey -> unified rows; close friends become a support level."""
    score = canada_score(df)
    return conform(df, {
        "record_id": F.col("response_id"),
        "year": F.col("year"),
        "country": F.col("country"),
        "age_group": F.col("age_group"),
        "gender": F.col("gender"),
        "sleep_hours": nan_to_null("sleep_hours_school_night"),
        "activity_days_per_week": F.col("physical_activity_days_per_week"),
        "anxiety_diagnosis": F.col("anxiety_symptoms"),
        "depression_diagnosis": F.col("depression_symptoms"),
        "sought_help": F.col("sought_help"),
        P.SCORE: score,
        "high_risk": risk_flag(score),
        "social_support": recode("close_friends", P.CLOSE_FRIENDS_SUPPORT, P.CLOSE_FRIENDS_DEFAULT),
        "source": F.lit(P.SOURCE_CANADA),
    }, keep)


def pakistan_score(df: DataFrame) -> Column:
    base = recode("self_rated_mental_health", P.SELF_RATING_BASE, P.PAKISTAN_BASE_DEFAULT)
    s = nan_to_null("sleep_hours_school_night")
    raw = (
        base * F.lit(0.35)
        + F.col("anxiety_symptoms") * F.lit(30)
        + F.col("depression_symptoms") * F.lit(25)
        + (F.lit(7) - clip(s, 4.0, 7.0)) / F.lit(3) * F.lit(10)
    )
    return finish_score(raw)


def harmonize_pakistan(df: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Pakistani school survey -> unified rows."""
    score = pakistan_score(df)
    return conform(df, {
        "record_id": F.col("response_id"),
        "year": F.col("year"),
        "country": F.col("country"),
        "age_group": F.col("age_group"),
        "gender": F.col("gender"),
        "sleep_hours": nan_to_null("sleep_hours_school_night"),
        "activity_days_per_week": F.col("physical_activity_days_per_week"),
        "anxiety_diagnosis": F.col("anxiety_symptoms"),
        "depression_diagnosis": F.col("depression_symptoms"),
        "sought_help": F.col("sought_help"),
        P.SCORE: score,
        "high_risk": risk_flag(score),
        "social_support": F.col("social_support"),
        "source": F.lit(P.SOURCE_PAKISTAN),
    }, keep)


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates stay and absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def drop_incomplete(df: DataFrame, required=(P.SCORE, "age_group")) -> DataFrame:
    """Drop rows that cannot be analysed: a null score or a null age group."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return df.where(cond)

"""Model features: fixed encodings, interaction flags, median imputation, vectors.

Encodings use fixed lookup tables rather than indexers fitted to the data, so a
code means the same thing in every run and at scoring time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import flag, recode
from cohortlens.operators.quantiles import exact_quantiles, value_brackets

# Features copied from the input, which can therefore be null; all others are
# derived with a default and never are.
NULLABLE_FEATURES = ["sleep_hours", "activity_days_per_week", "anxiety_diagnosis",
                     "depression_diagnosis", "sought_help"]
FEATURE_TYPES = {
    "age_numeric": "double", "sleep_hours": "double",
}


def encode_features(df: DataFrame, age_map: Mapping[str, float] = P.AGE_NUMERIC,
                    label: str | None = P.TARGET, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """The 17 model features (and ``label`` when given) for every input row.

    Labels match exactly and case-sensitively; flags derived from a null input are 0.
    """
    age = recode("age_group", age_map, P.AGE_NUMERIC_DEFAULT).cast("double")
    sleep = F.col("sleep_hours").cast("double")
    activity = F.col("activity_days_per_week")
    support = recode("social_support", P.SUPPORT_CODES, P.SUPPORT_DEFAULT)
    is_youth = flag(age < P.YOUTH_AGE_LIMIT)
    sleep_deprived = flag(sleep < 6)
    low_activity = flag(activity <= 1)
    features = {
        "age_numeric": age,
        "gender_encoded": recode("gender", P.GENDER_CODES, P.GENDER_DEFAULT),
        "country_encoded": recode("country", P.COUNTRY_CODES, P.COUNTRY_DEFAULT),
        "is_youth": is_youth,
        "sleep_hours": sleep,
        "sleep_deprived": sleep_deprived,
        "severely_sleep_deprived": flag(sleep < 5),
        "activity_days_per_week": activity,
        "low_activity": low_activity,
        "anxiety_diagnosis": F.col("anxiety_diagnosis"),
        "depression_diagnosis": F.col("depression_diagnosis"),
        "sought_help": F.col("sought_help"),
        "comorbid": flag((F.col("anxiety_diagnosis") == 1) & (F.col("depression_diagnosis") == 1)),
        "social_support_encoded": support,
        "socially_isolated": flag(support <= 1),
        "lifestyle_risk": sleep_deprived * low_activity,
        "youth_sleep_deprived": is_youth * sleep_deprived,
    }
    cols = [F.col(k) for k in keep]
    cols += [features[name].cast(FEATURE_TYPES.get(name, "int")).alias(name) for name in P.FEATURE_COLUMNS]
    if label:
        cols.append(F.col(label).cast("int").alias("label"))
    return df.select(*cols)


def feature_medians(features: DataFrame, columns: Sequence[str] = NULLABLE_FEATURES) -> dict[str, float]:
    """The exact median of each column that has values."""
    brackets = features.agg(value_brackets(columns, [0.5]).alias("found")).first().found
    return {row.column_name: row.quantiles[0] for row in exact_quantiles(features, columns, [0.5], brackets).collect()}


def median_impute(features: DataFrame, columns: Sequence[str] = NULLABLE_FEATURES,
                  population: DataFrame | None = None) -> DataFrame:
    """Replace nulls by each column's exact median over all rows, or those of ``population``.

    The medians, one number a column, are found at once, so the result is a plain
    projection of its input. Only the copied features can be null, so only they are
    imputed; every other value is unchanged. The imputed columns are doubles, as a
    median can lie halfway between two integers.
    """
    medians = feature_medians(features if population is None else population, columns)
    return features.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")) for c in columns
    })


def fill_missing(features: DataFrame, value: float = 0.0, columns: Sequence[str] = NULLABLE_FEATURES) -> DataFrame:
    """Replace nulls by a constant (scoring requests use 0, not a median)."""
    types = dict(features.dtypes)
    return features.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in columns})


def feature_array(features: DataFrame) -> DataFrame:
    """(record_id, features array<double> in model order, label)."""
    return features.select(
        "record_id",
        F.array(*[F.col(c).cast("double") for c in P.FEATURE_COLUMNS]).alias("features"),
        "label",
    )

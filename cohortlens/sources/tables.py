"""Readers for the raw survey exports and the other input tables.

Each known table is read with a fixed schema instead of inferring one, and NaN
doubles are turned into nulls at the scan so that no NaN reaches a comparison or
an aggregate. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortlens.sources.csv_lines import read_csv

ADULT_SURVEY_DDL = (
    "response_id bigint, year int, state string, age_group string, gender string, "
    "poor_mental_health_days int, sleep_hours double, physical_activity_days int, "
    "social_support string, anxiety_diagnosis int, depression_diagnosis int, "
    "sought_treatment int, country string, collected_at timestamp, interviewer_note string"
)
CANADA_SURVEY_DDL = (
    "response_id bigint, year int, province string, grade string, gender string, "
    "self_rated_mental_health string, high_psychological_distress int, anxiety_symptoms int, "
    "depression_symptoms int, sleep_hours_school_night double, screen_time_hours double, "
    "physical_activity_days_per_week int, close_friends int, sought_help int, country string, "
    "age_group string, submitted_at timestamp"
)
PAKISTAN_SURVEY_DDL = (
    "response_id bigint, year int, province string, grade string, gender string, "
    "anxiety_symptoms int, depression_symptoms int, sleep_hours_school_night double, "
    "physical_activity_days_per_week int, social_support string, sought_help int, "
    "self_rated_mental_health string, country string, age_group string, submitted_at timestamp"
)
SCORE_REQUESTS_DDL = (
    "request_id bigint, requested_at timestamp, age_group string, gender string, "
    "country string, sleep_hours double, activity_days_per_week int, anxiety_diagnosis int, "
    "depression_diagnosis int, sought_help int, social_support string"
)

RAW_SCHEMAS = {
    "adult_survey": ADULT_SURVEY_DDL,
    "school_survey_ca": CANADA_SURVEY_DDL,
    "school_survey_pk": PAKISTAN_SURVEY_DDL,
    "score_requests": SCORE_REQUESTS_DDL,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table; known survey tables get their fixed schema.

    ``fmt`` is "parquet" (one ``<name>.parquet`` file or folder) or "csv" (a
    ``<name>.csv`` file or folder of CSV parts with a header line). CSV exports
    need the fixed schema: empty fields and the text NaN become null. Free-text
    fields may hold quoted line breaks; large files are still shared by many tasks.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    if fmt == "csv":
        if name not in RAW_SCHEMAS:
            raise ValueError(f"CSV input needs a fixed schema; none is known for {name!r}")
        # Doubles are read as text and cast, which accepts NaN in any letter case.
        fields = [item.strip().split(" ", 1) for item in RAW_SCHEMAS[name].split(",")]
        text_ddl = ", ".join(f"{c} {'string' if t == 'double' else t}" for c, t in fields)
        raw = read_csv(spark, table_path(data_dir, name, "csv"), text_ddl)
        typed = raw.select(*[F.col(c).cast(t).alias(c) if t == "double" else F.col(c) for c, t in fields])
        return without_nan(typed)
    return without_nan(reader.parquet(table_path(data_dir, name)))

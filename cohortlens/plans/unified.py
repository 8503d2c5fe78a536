"""The unified survey table: three raw exports scored, conformed and stacked.

``unified_table`` is the lazy plan every analysis starts from: three Parquet
scans, one projection each and a union, with no shuffle. ``build_unified_table``
is the loading job that writes it (replacing an earlier version) together with
its summary statistics.

The ``*_SQL`` constants state the same tables in DuckDB SQL over views named
like the raw tables; the tests compare the Spark plans with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import presets as P
from cohortlens.operators.describe import describe
from cohortlens.operators.harmonize import (
    drop_incomplete,
    harmonize_adult,
    harmonize_canada,
    harmonize_pakistan,
    union_sources,
)
from cohortlens.sources.storage import file_states, latest, new_version, output_dir, publish, write_text
from cohortlens.sources.tables import read_table, table_path

_BASE_CASE = (
    "CASE self_rated_mental_health WHEN 'Excellent' THEN 0 WHEN 'Very Good' THEN 10 "
    "WHEN 'Good' THEN 25 WHEN 'Fair' THEN 50 WHEN 'Poor' THEN 80 ELSE {default} END"
)


def _clip_sql(x: str, lo: int, hi: int) -> str:
    return f"(CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END)"


def _finish_sql(raw: str) -> str:
    return f"(round_even({_clip_sql(raw, 0, 100)} * 100, 0) / 100 + 0.0)"


HARMONIZE_ADULT_SQL = f"""
SELECT record_id, year, country, age_group, gender, sleep_hours, activity_days_per_week,
       anxiety_diagnosis, depression_diagnosis, sought_help, mental_health_risk_score,
       CASE WHEN mental_health_risk_score >= 50 THEN 1 ELSE 0 END AS high_risk,
       social_support, source
FROM (
  SELECT response_id AS record_id, year, country, age_group, gender,
         CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours,
         physical_activity_days AS activity_days_per_week, anxiety_diagnosis,
         depression_diagnosis, sought_treatment AS sought_help,
         {_finish_sql("poor_mental_health_days / 30 * 40 + anxiety_diagnosis * 25 + depression_diagnosis * 25 + (8 - " + _clip_sql("(CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END)", 4, 8) + ") / 4 * 10")}
           AS mental_health_risk_score,
         social_support, 'CDC_BRFSS' AS source
  FROM adult_survey
) AS scored
"""

HARMONIZE_CANADA_SQL = f"""
SELECT record_id, year, country, age_group, gender, sleep_hours, activity_days_per_week,
       anxiety_diagnosis, depression_diagnosis, sought_help, mental_health_risk_score,
       CASE WHEN mental_health_risk_score >= 50 THEN 1 ELSE 0 END AS high_risk,
       social_support, source
FROM (
  SELECT response_id AS record_id, year, country, age_group, gender,
         CASE WHEN isnan(sleep_hours_school_night) THEN NULL ELSE sleep_hours_school_night END AS sleep_hours,
         physical_activity_days_per_week AS activity_days_per_week,
         anxiety_symptoms AS anxiety_diagnosis, depression_symptoms AS depression_diagnosis,
         sought_help,
         {_finish_sql("(" + _BASE_CASE.format(default=25) + ") * 4e-1 + high_psychological_distress * 25 + anxiety_symptoms * 20 + depression_symptoms * 15")}
           AS mental_health_risk_score,
         CASE close_friends WHEN 0 THEN 'Never' WHEN 1 THEN 'Rarely' WHEN 2 THEN 'Sometimes'
              WHEN 3 THEN 'Usually' WHEN 4 THEN 'Always' WHEN 5 THEN 'Always'
              ELSE 'Sometimes' END AS social_support,
         'CAMH_OSDUHS' AS source
  FROM school_survey_ca
) AS scored
"""

HARMONIZE_PAKISTAN_SQL = f"""
SELECT record_id, year, country, age_group, gender, sleep_hours, activity_days_per_week,
       anxiety_diagnosis, depression_diagnosis, sought_help, mental_health_risk_score,
       CASE WHEN mental_health_risk_score >= 50 THEN 1 ELSE 0 END AS high_risk,
       social_support, source
FROM (
  SELECT response_id AS record_id, year, country, age_group, gender,
         CASE WHEN isnan(sleep_hours_school_night) THEN NULL ELSE sleep_hours_school_night END AS sleep_hours,
         physical_activity_days_per_week AS activity_days_per_week,
         anxiety_symptoms AS anxiety_diagnosis, depression_symptoms AS depression_diagnosis,
         sought_help,
         {_finish_sql("(" + _BASE_CASE.format(default=30) + ") * 35e-2 + anxiety_symptoms * 30 + depression_symptoms * 25 + (7 - " + _clip_sql("(CASE WHEN isnan(sleep_hours_school_night) THEN NULL ELSE sleep_hours_school_night END)", 4, 7) + ") / 3 * 10")}
           AS mental_health_risk_score,
         social_support, 'Pakistan_NPMS_GSHS' AS source
  FROM school_survey_pk
) AS scored
"""

UNIFIED_TABLE_SQL = f"""
SELECT * FROM (
  {HARMONIZE_ADULT_SQL}
  UNION ALL BY NAME
  {HARMONIZE_CANADA_SQL}
  UNION ALL BY NAME
  {HARMONIZE_PAKISTAN_SQL}
) AS stacked
WHERE mental_health_risk_score IS NOT NULL AND age_group IS NOT NULL
"""


def over_unified(body: str) -> str:
    """Wrap a query over the view ``unified`` so it runs on the raw tables."""
    return f"WITH unified AS ({UNIFIED_TABLE_SQL}) SELECT * FROM ({body}) AS result"


def harmonized_adult(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Adult survey scored and mapped to the unified schema (every row kept)."""
    return harmonize_adult(read_table(spark, data_dir, "adult_survey", fmt))


def harmonized_canada(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Canadian school survey scored, friends recoded to support, mapped to the unified schema."""
    return harmonize_canada(read_table(spark, data_dir, "school_survey_ca", fmt))


def harmonized_pakistan(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Pakistani school survey scored and mapped to the unified schema."""
    return harmonize_pakistan(read_table(spark, data_dir, "school_survey_pk", fmt))


def unified_table(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Lazy unified table: scored, conformed, stacked, incomplete rows dropped.

    ``fmt`` selects Parquet or CSV raw exports (see ``read_table``).
    """
    stacked = union_sources(
        harmonized_adult(spark, data_dir, fmt),
        harmonized_canada(spark, data_dir, fmt),
        harmonized_pakistan(spark, data_dir, fmt),
    )
    return drop_incomplete(stacked)


def summary_stats(unified: DataFrame) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the numeric unified columns."""
    return describe(unified, P.NUMERIC_SUMMARY_COLUMNS, scales=P.COLUMN_SCALE, exact=True)


def read_unified(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(P.UNIFIED_DDL).parquet(path).select(*P.UNIFIED_COLUMNS)


def write_unified(unified: DataFrame, path: str) -> None:
    """Write the table to a new folder, partitioned by country and year.

    Rows are dealt out by the partition columns, where Spark splits large partitions
    and joins small ones, so the number of files follows the data and not the tasks.
    They are sorted inside each task, which keeps one file open at a time, and cohort
    queries prune whole folders by country and year.
    """
    (
        unified.hint("rebalance", "country", "year")
        .sortWithinPartitions("country", "year")
        .write.mode("errorifexists")
        .partitionBy("country", "year")
        .parquet(path)
    )


def survey_state(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and times of the survey files, which change when rows do."""
    tables = ("adult_survey", "school_survey_ca", "school_survey_pk")
    return "\n".join(line for name in tables for line in file_states(spark, table_path(data_dir, name)))


def build_unified_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loading job: build and write the unified table and its summary statistics.

    Each run writes a new version under ``out_dir`` (default: the workspace) and
    publishes it when both parts are written, which replaces the earlier version
    for every reader. Returns the written table as read back from storage.
    """
    base = out_dir or output_dir(spark, data_dir, "unified_table")
    version = new_version(base)
    state = survey_state(spark, data_dir)
    write_unified(unified_table(spark, data_dir), f"{version}/table")
    written = read_unified(spark, f"{version}/table")
    summary_stats(written).coalesce(1).write.mode("errorifexists").parquet(f"{version}/summary_stats")
    write_text(spark, f"{version}/survey_state.txt", state)
    publish(spark, base, version)
    return written


def current_unified(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the current unified table of a data folder, or None."""
    return latest(spark, output_dir(spark, data_dir, "unified_table"))


def stored_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified table of a data folder, built first if none was published."""
    version = current_unified(spark, data_dir)
    if version is None:
        return build_unified_table(spark, data_dir)
    return read_unified(spark, f"{version}/table")

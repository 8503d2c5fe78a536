"""Jobs that produce several reports over the unified table together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.moments import BY_AGE, analysis_moments
from cohortlens.plans.unified import unified_table

#: Columns that name a row of each report; reports of one row have none.
TABLE_KEYS = {
    "yearly_trends": ["year"],
    "trends_by_country": ["year", "country"],
    "trends_by_age_group": ["year", "age_group"],
    "age_group_summary": ["age_group"],
    "gender_trends": ["year", "gender"],
    "gender_mean_of_years": ["gender"],
    "sleep_profile": ["sleep_bucket"],
    "activity_profile": ["activity_bucket"],
    "support_profile": ["social_support"],
    "country_summary": ["country"],
    "group_moments": ["age_group"],
    "significance_bundle": ["test"],
    "key_findings": ["category"],
}
SENTENCES = ("title", "description", "hypothesis", "conclusion")


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack named reports into one long table with a row for each of their values.

    ``row_key`` joins the values of the report's key columns by ``|``. Numbers and
    flags (1 or 0) stand in ``value``, labels in ``label`` and whole sentences in
    ``note``; a missing result keeps its row.
    """
    frames = []
    for name, df in tables.items():
        keys = TABLE_KEYS.get(name, [])
        cells = []
        for column, kind in df.dtypes:
            if column in keys:
                continue
            place = "note" if column in SENTENCES else "label" if kind == "string" else "value"
            cells.append(F.struct(
                F.lit(column).alias("measure"),
                *[(F.col(column) if place == x else F.lit(None)).cast("double" if x == "value" else "string").alias(x)
                  for x in ("value", "label", "note")],
            ))
        frames.append(df.select(
            F.lit(name).alias("table_name"), F.concat_ws("|", *keys).alias("row_key"), F.inline(F.array(*cells))
        ))
    return reduce(DataFrame.unionByName, frames)


def full_analysis_tables(u: DataFrame) -> dict[str, DataFrame]:
    """All reports by name, from one scan of the unified table."""
    from cohortlens.plans.findings import key_findings_of
    from cohortlens.plans.quality import group_moments_of
    from cohortlens.plans.significance import (
        correlation_bundle_of,
        significance_bundle_of,
        significance_tables_of,
    )
    from cohortlens.plans.trends import trend_bundle_of

    m = analysis_moments(u)
    tests = significance_tables_of(m)
    tables = {**trend_bundle_of(m), **correlation_bundle_of(m), **tests, "group_moments": group_moments_of(m[BY_AGE])}
    tables["significance_bundle"] = significance_bundle_of(tests)
    tables["key_findings"] = key_findings_of(m)
    return tables


def run_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job: trend tables, correlations, significance tests and key
    findings, stacked in one long table."""
    return stack_tables(full_analysis_tables(unified_table(spark, data_dir)))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full analysis without the averages over years, which follow from its yearly tables."""
    tables = full_analysis_tables(unified_table(spark, data_dir))
    del tables["gender_mean_of_years"]
    return stack_tables(tables)

"""Cohort selection as a dashboard user states it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "All"


@dataclass(frozen=True)
class Cohort:
    """Filter values: one country or All, an inclusive year range, a list of age
    groups (empty means every age) and one gender or All. A missing year bound
    defaults to the table's lowest or highest year."""

    country: str = ALL
    year_from: int | None = None
    year_to: int | None = None
    ages: Sequence[str] = field(default_factory=tuple)
    gender: str = ALL


def cohort_filter(df: DataFrame, cohort: Cohort | None = None) -> DataFrame:
    """Rows of the cohort, unchanged. Matching is exact; a null year never passes.

    Missing year bounds default to the table's lowest and highest year, which
    every non-null year meets, so they need no scan of their own. Every condition
    is a plain predicate that Catalyst pushes down to the Parquet scan.
    """
    cohort = cohort or Cohort()
    out = df
    if cohort.country != ALL:
        out = out.where(F.col("country") == F.lit(cohort.country))
    if cohort.gender != ALL:
        out = out.where(F.col("gender") == F.lit(cohort.gender))
    if cohort.ages:
        out = out.where(F.col("age_group").isin(list(cohort.ages)))
    out = out.where(F.col("year").isNotNull())
    if cohort.year_from is not None:
        out = out.where(F.col("year") >= F.lit(cohort.year_from))
    if cohort.year_to is not None:
        out = out.where(F.col("year") <= F.lit(cohort.year_to))
    return out

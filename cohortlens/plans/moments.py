"""The moments of the unified table from which its reports are made together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens import presets as P
from cohortlens.operators.moments import collect_moments

BY_COUNTRY, BY_AGE, BY_GENDER = ("year", "country"), ("year", "age_group"), ("year", "gender")
BY_SLEEP, BY_ACTIVITY, BY_SUPPORT = ("sleep_hours",), ("activity_days_per_week",), ("social_support",)
BY_HELP = ("high_risk", "sought_help")
ALL_SETS = (BY_COUNTRY, BY_AGE, BY_GENDER, BY_SLEEP, BY_ACTIVITY, BY_SUPPORT, BY_HELP)


def analysis_moments(unified: DataFrame, *sets: tuple[str, ...]) -> dict[tuple[str, ...], DataFrame]:
    """One table per set of keys (default: all), computed over one read of the unified table."""
    columns = ["year", *dict.fromkeys(P.MEASURE_COLUMNS.values())]
    scales = {column: P.COLUMN_SCALE.get(column) for column in columns}
    return collect_moments(unified, sets or ALL_SETS, scales, squared=[P.SCORE])

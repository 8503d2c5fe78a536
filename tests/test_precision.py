"""Means, quotas and variances keep their digits, and reports see new files."""

import shutil

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import exact_mean
from cohortlens.operators.split import test_quotas as quotas_of
from cohortlens.operators.stats import one_way_anova
from cohortlens.plans import trends


def test_mean_keeps_digits_beyond_the_usual_scale(spark):
    df = spark.createDataFrame([(7.25,), (7.25,), (None,)], "x double")
    assert df.select(exact_mean("x", 1)).first()[0] == 7.25


@pytest.mark.parametrize("partitions", [1, 2, 4, 16])
def test_anova_of_a_tiny_effect_on_a_large_offset(spark, partitions):
    rows = spark.range(0, 40_000, 1, partitions).select(
        (F.col("id") % 2).alias("g"), (1e6 + (F.col("id") / 2).cast("long") % 2 + F.col("id") % 2 * 1e-4).alias("v")
    )
    # Group means differ by 1e-4 and the variance in a group is 1/4.
    expected = 40_000 * (0.5e-4) ** 2 / (40_000 * 0.25 / (40_000 - 2))
    assert one_way_anova(rows, "v", "g").first().f_statistic == pytest.approx(expected, rel=1e-3)


def test_quotas_add_up(spark):
    df = spark.createDataFrame([(0,)] * 7 + [(1,)] * 4, "label int")
    found = {row.label: row.test_quota for row in quotas_of(df, "label", 0.2).collect()}
    assert found == {0: 2, 1: 1}


def test_trend_tables_see_a_file_that_arrives_later(spark, small_dir, mid_dir, tmp_path):
    for name in ("adult_survey", "school_survey_ca", "school_survey_pk"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet" / "one.parquet")
    before = trends.trend_bundle(spark, str(tmp_path)).collect()
    shutil.copy(f"{mid_dir}/adult_survey.parquet", tmp_path / "adult_survey.parquet" / "two.parquet")
    assert trends.trend_bundle(spark, str(tmp_path)).collect() != before

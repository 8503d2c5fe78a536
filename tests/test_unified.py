import pytest
from pyspark.sql import functions as F

from cohortlens.operators.harmonize import harmonize_adult, harmonize_canada, harmonize_pakistan
from cohortlens.plans import trends, unified
from cohortlens.plans.moments import analysis_moments
from cohortlens.sources.tables import ADULT_SURVEY_DDL, CANADA_SURVEY_DDL, PAKISTAN_SURVEY_DDL
from oracle import assert_same_rows, run_sql


def _adult(spark, rows):
    # Respondent rows made up for the test.
    full = [
        (i, 2020, "R01", "25-34", "Male", d, s, 3, "Always", a, p, 0, "USA", None, None)
        for i, (d, a, p, s) in enumerate(rows)
    ]
    return spark.createDataFrame(full, ADULT_SURVEY_DDL)


def test_adult_scores_by_hand(spark):
    rows = [(0, 0, 0, 9.0), (10, 1, 0, 6.5), (0, 1, 1, 8.0), (30, 1, 1, 3.0), (5, 0, 0, None),
            (99, 0, 0, 7.0), (0, 0, 0, float("nan"))]
    out = harmonize_adult(_adult(spark, rows)).orderBy("record_id").collect()
    scores = [r.mental_health_risk_score for r in out]
    flags = [r.high_risk for r in out]
    # 99 is a survey code for "refused"; it is scored as given and clipped at 100.
    assert scores == [0.0, 42.08, 50.0, 100.0, None, 100.0, None]
    assert flags == [0, 0, 1, 1, 0, 1, 0]
    assert out[6].sleep_hours is None


def test_canada_scores_by_hand(spark):
    # Respondent rows made up for the test.
    base = (2020, "P1", "Grade 9", "Female")
    rows = [
        (1, *base, "Poor", 1, 1, 1, 7.0, 3.0, 2, 0, 1, "Canada", "14-15", None),
        (2, *base, "Good", 1, 0, 1, 7.0, 3.0, 2, 3, 1, "Canada", "14-15", None),
        (3, *base, "Not sure", 0, 1, 0, None, 3.0, 2, 9, 1, "Canada", "14-15", None),
        (4, *base, "Good", None, 0, 1, 7.0, 3.0, 2, None, 1, "Canada", "14-15", None),
        (5, *base, "poor", 0, 0, 0, 7.0, 3.0, 2, 5, 1, "Canada", "14-15", None),
    ]
    df = spark.createDataFrame(rows, CANADA_SURVEY_DDL)
    out = harmonize_canada(df).orderBy("record_id").collect()
    assert [r.mental_health_risk_score for r in out] == [92.0, 50.0, 30.0, None, 10.0]
    assert [r.high_risk for r in out] == [1, 1, 0, 0, 0]
    assert [r.social_support for r in out] == ["Never", "Usually", "Sometimes", "Sometimes", "Always"]


def test_pakistan_scores_by_hand(spark):
    # Respondent rows made up for the test.
    base = (2020, "P1", "Grade 9", "Female")
    rows = [
        (1, *base, 1, 1, 3.0, 0, "Never", 0, "Poor", "Pakistan", "14-15", None),
        (2, *base, 1, 0, 6.0, 0, "Never", 0, "Fair", "Pakistan", "14-15", None),
        (3, *base, 0, 0, 8.0, 0, "Never", 0, "Prefer not to say", "Pakistan", "14-15", None),
        (4, *base, 0, 0, None, 0, "Never", 0, "Good", "Pakistan", "14-15", None),
    ]
    df = spark.createDataFrame(rows, PAKISTAN_SURVEY_DDL)
    out = harmonize_pakistan(df).orderBy("record_id").collect()
    assert [r.mental_health_risk_score for r in out] == [93.0, 50.83, 10.5, None]
    assert [r.high_risk for r in out] == [1, 1, 0, 0]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unified_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(unified.unified_table(spark, d), run_sql(d, unified.UNIFIED_TABLE_SQL))


@pytest.mark.parametrize("name,sql", [
    ("harmonized_adult", unified.HARMONIZE_ADULT_SQL),
    ("harmonized_canada", unified.HARMONIZE_CANADA_SQL),
    ("harmonized_pakistan", unified.HARMONIZE_PAKISTAN_SQL),
])
def test_harmonize_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(unified, name)(spark, odd_dir), run_sql(odd_dir, sql))


def test_unified_laws(spark, odd_dir):
    u = unified.unified_table(spark, odd_dir)
    bad = u.where(
        (F.col("mental_health_risk_score") < 0) | (F.col("mental_health_risk_score") > 100)
        | ((F.col("mental_health_risk_score") >= 50) != (F.col("high_risk") == 1))
        | F.col("age_group").isNull()
    ).count()
    assert bad == 0
    assert u.select("source", "country").distinct().groupBy("source").count().where("count > 1").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", [
    "yearly_trends", "trends_by_country", "trends_by_age_group", "age_group_summary",
    "gender_trends", "gender_mean_of_years",
])
def test_trends_match_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    sql = getattr(trends, name.upper() + "_SQL")
    assert_same_rows(getattr(trends, name)(spark, d), run_sql(d, sql), atol=1.01e-4)


def test_trend_bundle_equals_single_tables(spark, odd_dir):
    u = unified.unified_table(spark, odd_dir)
    bundle = trends.trend_bundle_of(analysis_moments(u))
    for name in ["yearly_trends", "trends_by_country", "trends_by_age_group", "age_group_summary",
                 "gender_trends", "gender_mean_of_years"]:
        if name == "gender_mean_of_years":
            single = trends.gender_mean_of_years_of(trends.gender_trends_of(u))
        else:
            single = getattr(trends, name + "_of")(u)
        assert sorted(map(tuple, bundle[name].collect())) == sorted(map(tuple, single.select(*bundle[name].columns).collect())), name


def test_raw_csv_exports_load_like_parquet(spark, odd_dir, tmp_path):
    import pandas as pd

    for name in ["adult_survey", "school_survey_ca", "school_survey_pk"]:
        table = pd.read_parquet(f"{odd_dir}/{name}.parquet", dtype_backend="numpy_nullable")
        table.to_csv(tmp_path / f"{name}.csv", index=False)
    from_csv = unified.unified_table(spark, str(tmp_path), fmt="csv")
    assert_same_rows(from_csv, run_sql(odd_dir, unified.UNIFIED_TABLE_SQL))

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.cohort import Cohort
from cohortlens.plans import dashboard, profiles, quality, unified
from oracle import assert_same_rows, run_sql

CASES = [
    (profiles, "sleep_profile", 1.01e-4, ["sleep_bucket"]),
    (profiles, "activity_profile", 1.01e-4, ["activity_bucket"]),
    (profiles, "support_profile", 1.01e-4, ["social_support"]),
    (profiles, "country_summary", 1.01e-4, ["country"]),
    (dashboard, "cohort_filter", 0, None),
    (dashboard, "headline_kpis", 1e-9, None),
    (dashboard, "cohort_gaps", 1e-9, None),
    (dashboard, "country_scorecard", 1.01e-3, ["country"]),
    (dashboard, "risk_rate_by_country", 1.01e-1, ["country"]),
    (dashboard, "risk_rate_by_gender", 1.01e-1, ["gender"]),
    (dashboard, "score_histogram", 0, ["bin"]),
    (dashboard, "age_year_heatmap", 1e-9, ["age_group", "year"]),
    (dashboard, "cohort_year_series", 1e-9, ["year"]),
    (dashboard, "cohort_sleep_series", 1e-9, ["sleep_bucket"]),
    (dashboard, "cohort_country_year_scores", 1e-9, ["year", "country"]),
    (dashboard, "cohort_age_scores", 1e-9, ["age_group"]),
    (dashboard, "cohort_support_scores", 1e-9, ["social_support"]),
    (quality, "summary_stats", 1.01e-3, ["column_name"]),
    (quality, "dataset_profile", 0, None),
    (quality, "quality_checks", 0, ["check"]),
    (quality, "help_contingency", 0, ["high_risk", "sought_help"]),
    (quality, "group_moments", 1.01e-3, ["age_group"]),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,name,atol,keys", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, request, which, module, name, atol, keys):
    d = request.getfixturevalue(which)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, d), run_sql(d, sql), atol=atol, keys=keys)


def test_cohort_filter_parameters(spark, odd_dir):
    u = unified.unified_table(spark, odd_dir)
    cohort = Cohort(country="Canada", year_from=2017, year_to=2019, ages=("14-15", "15-16"), gender="Female")
    got = dashboard.cohort_filter(spark, odd_dir, cohort).count()
    want = u.where(
        (F.col("country") == "Canada") & F.col("year").between(2017, 2019)
        & F.col("age_group").isin("14-15", "15-16") & (F.col("gender") == "Female")
    ).count()
    assert got == want > 0
    # An empty age list keeps every age; null years never pass.
    assert dashboard.cohort_filter(spark, odd_dir, Cohort(ages=())).count() == u.where("year is not null").count()


def test_empty_cohort_kpis(spark, small_dir):
    row = dashboard.headline_kpis(spark, small_dir, Cohort(country="Nowhere")).collect()[0]
    assert row.total_records == 0 and row.high_risk_pct is None


def test_histogram_counts_every_row(spark, odd_dir):
    hist = dashboard.score_histogram(spark, odd_dir).collect()
    assert len(hist) == 40
    assert sum(r.n for r in hist) == dashboard.cohort_filter(spark, odd_dir).count()


def test_approx_summary_within_rank_error(spark, odd_dir):
    approx = {r.column_name: r for r in quality.approx_summary_stats(spark, odd_dir).collect()}
    exact = {r.column_name: r for r in quality.summary_stats(spark, odd_dir).collect()}
    u = unified.unified_table(spark, odd_dir)
    for name, row in approx.items():
        assert row["count"] == exact[name]["count"] and row.mean == exact[name].mean
        vals = [v[0] for v in u.select(name).where(F.col(name).isNotNull()).collect()]
        n = len(vals)
        for q, v in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            below = sum(1 for x in vals if x < v - 1e-9)
            at_or_below = sum(1 for x in vals if x <= v + 1e-9)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (name, q, v)


def test_approx_median_scores_rank_error(spark, odd_dir):
    u = unified.unified_table(spark, odd_dir).where("country is not null and year is not null")
    groups = {}
    for r in u.select("country", "year", "mental_health_risk_score").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = quality.approx_median_scores(spark, odd_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.country, r.year)]
        n = len(vals)
        assert r.n == n
        below = sum(1 for x in vals if x < r.median_score)
        at_or_below = sum(1 for x in vals if x <= r.median_score)
        assert below <= n / 2 + 0.01 * n and at_or_below >= n / 2 - 0.01 * n


def test_quartiles_take_one_more_scan(spark, small_dir):
    found = quality.summary_stats(spark, small_dir)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 3  # one for each survey


def test_rows_that_fall_alike_are_taken_apart_once(spark):
    from cohortlens.operators.quantiles import exact_quantiles, value_brackets

    df = spark.range(0, 40_000, 1, 4).select((F.col("id") % 2).alias("a"), (F.col("id") % 4).alias("b")).checkpoint()
    probs = [0.25, 0.5, 0.75]
    found = exact_quantiles(df, ["a", "b"], probs, df.agg(value_brackets(["a", "b"], probs).alias("x")).first().x)
    assert {r.column_name: r.quantiles for r in found.collect()} == {"a": [0.0, 0.5, 1.0], "b": [0.75, 1.5, 2.25]}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.rindex("Generate inline"):]  # below it, rows are already counted

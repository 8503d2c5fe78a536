import pytest
from pyspark.sql import functions as F

from cohortlens.operators.stats import (
    chi_square_independence,
    one_way_anova,
    pearson_test,
    two_sample_ttest,
)
from cohortlens.plans import bundles, findings, profiles, significance, trends, unified
from oracle import assert_same_rows, run_sql

CASES = [
    ("sleep_correlation", "SLEEP_CORRELATION_SQL", 1.01e-4, None),
    ("activity_correlation", "ACTIVITY_CORRELATION_SQL", 1.01e-4, None),
    ("correlation_matrix_query", "CORRELATION_MATRIX_SQL", 1.01e-3, ["var_x", "var_y"]),
    ("gender_test", "GENDER_TEST_SQL", 1.01e-4, None),
    ("sleep_test", "SLEEP_TEST_SQL", 1.01e-4, None),
    ("country_test", "COUNTRY_TEST_SQL", 1.01e-4, None),
    ("age_anova", "AGE_ANOVA_SQL", 1.01e-4, None),
    ("help_chi_square", "HELP_CHI_SQUARE_SQL", 1.01e-4, None),
    ("test_battery", "TEST_BATTERY_SQL", 1.01e-3, ["test"]),
    ("orders_price_anova", "ORDERS_PRICE_ANOVA_SQL", 1.01e-4, None),
    ("lineitem_correlation_matrix", "LINEITEM_CORRELATION_MATRIX_SQL", 1.01e-3, ["var_x", "var_y"]),
    ("events_value_ttest", "EVENTS_VALUE_TTEST_SQL", 1.01e-4, None),
    ("orders_status_priority_chi_square", "ORDERS_STATUS_PRIORITY_CHI_SQUARE_SQL", 1.01e-4, None),
    ("lineitem_summary_stats", "LINEITEM_SUMMARY_STATS_SQL", 1.01e-3, ["column_name"]),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql,atol,keys", CASES, ids=[c[0] for c in CASES])
def test_statistic_matches_sql(spark, request, which, name, sql, atol, keys):
    d = request.getfixturevalue(which)
    got = getattr(significance, name)(spark, d)
    assert_same_rows(got, run_sql(d, getattr(significance, sql)), atol=atol, keys=keys)


def _groups(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, v double")


def test_ttest_by_hand(spark):
    df = _groups(spark, {"a": [1, 2, 3, 4, 5], "b": [2, 4, 6, 8, 10, 12]})
    row = two_sample_ttest(df, "v", F.col("g") == "a", F.col("g") == "b").collect()[0]
    assert round(row.t, 4) == -2.2156 and row.dof == 9
    assert round(row.p_value, 6) == 0.053946
    assert round(row.cohens_d, 4) == -1.3416


def test_ttest_undefined_cases(spark):
    df = _groups(spark, {"a": [1.0], "b": [2.0, 3.0], "c": [5.0, 5.0], "d": [5.0, 5.0, 5.0]})
    one_side = two_sample_ttest(df, "v", F.col("g") == "a", F.col("g") == "b").collect()[0]
    assert one_side.t is None and one_side.p_value is None and one_side.cohens_d == 0
    constant = two_sample_ttest(df, "v", F.col("g") == "c", F.col("g") == "d").collect()[0]
    assert constant.t is None and constant.p_value is None and constant.cohens_d == 0.0
    empty = two_sample_ttest(df, "v", F.col("g") == "x", F.col("g") == "b").collect()[0]
    assert empty.n1 == 0 and empty.t is None


def test_anova_by_hand_and_equals_t_squared(spark):
    df = _groups(spark, {"a": [1, 2, 3, 4, 5], "b": [2, 4, 6, 8, 10, 12], "c": [5, 7, 9]})
    row = one_way_anova(df, "v", "g").collect()[0]
    assert (row.n_groups, row.n) == (3, 14)
    assert round(row.f_statistic, 4) == 3.2143 and round(row.p_value, 6) == 0.079565
    two = df.where("g != 'c'")
    f = one_way_anova(two, "v", "g").collect()[0]
    t = two_sample_ttest(two, "v", F.col("g") == "a", F.col("g") == "b").collect()[0]
    assert abs(f.f_statistic - t.t ** 2) < 1e-9 and abs(f.p_value - t.p_value) < 1e-9


def test_anova_degenerate(spark):
    one = one_way_anova(_groups(spark, {"a": [1, 2, 3]}), "v", "g").collect()[0]
    assert one.n_groups == 1 and one.f_statistic is None and one.p_value is None
    flat = one_way_anova(_groups(spark, {"a": [1, 1], "b": [2, 2]}), "v", "g").collect()[0]
    assert flat.f_statistic is None


def test_pearson_by_hand(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 1.0, 4.0, 3.0, 7.0])), "x double, y double")
    row = pearson_test(df, "x", "y").collect()[0]
    assert round(row.r, 4) == 0.8242 and round(row.p_value, 6) == 0.086139
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert pearson_test(const, "x", "y").collect()[0].r is None


def test_chi_square_by_hand(spark):
    rows = [(0, 0)] * 30 + [(0, 1)] * 10 + [(1, 0)] * 15 + [(1, 1)] * 25
    df = spark.createDataFrame(rows, "a int, b int")
    row = chi_square_independence(df, "a", "b").collect()[0]
    assert round(row.chi2_statistic, 4) == 9.9556 and row.degrees_of_freedom == 1
    assert round(row.p_value, 6) == 0.001604
    plain = chi_square_independence(df, "a", "b", yates=False).collect()[0]
    assert round(plain.chi2_statistic, 4) == 11.4286


def test_chi_square_single_level(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 1)], "a int, b int")
    row = chi_square_independence(df, "a", "b").collect()[0]
    assert row.degrees_of_freedom == 0 and row.chi2_statistic == 0.0 and row.p_value == 1.0


def test_correlation_matrix_symmetric(spark, odd_dir):
    m = {(r.var_x, r.var_y): r.corr for r in significance.correlation_matrix_query(spark, odd_dir).collect()}
    assert len(m) == 36
    for (x, y), v in m.items():
        assert v == m[(y, x)]


def test_significance_bundle_repeats_the_tests(spark, odd_dir):
    b = {r.test: r for r in significance.significance_bundle(spark, odd_dir).collect()}
    g = significance.gender_test(spark, odd_dir).collect()[0]
    a = significance.age_anova(spark, odd_dir).collect()[0]
    s = significance.sleep_test(spark, odd_dir).collect()[0]
    c = significance.help_chi_square(spark, odd_dir).collect()[0]
    assert (b["gender"].statistic, b["gender"].p_value, b["gender"].significant) == (g.t_statistic, g.p_value, g.significant)
    assert (b["age_groups"].statistic, b["age_groups"].p_value) == (a.f_statistic, a.p_value)
    assert (b["sleep"].statistic, b["sleep"].p_value) == (s.t_statistic, s.p_value)
    assert (b["help_seeking"].statistic, b["help_seeking"].p_value) == (c.chi2_statistic, c.p_value)
    assert [b[k].position for k in ["gender", "age_groups", "sleep", "help_seeking"]] == [1, 2, 3, 4]


def test_findings_follow_their_inputs(spark, odd_dir):
    u = unified.unified_table(spark, odd_dir)
    rows = {r.category: r for r in findings.key_findings(spark, odd_dir).collect()}
    assert [rows[c].position for c in ["trend", "age", "lifestyle", "gender", "intervention", "geography"]] == [1, 2, 3, 4, 5, 6]
    yearly = sorted((r.year, r.avg_risk_score) for r in trends.yearly_trends_of(u).collect())
    first, last = yearly[0][1], yearly[-1][1]
    assert abs(rows["trend"].value_1 - (last - first) / first * 100) < 1e-9
    assert (rows["trend"].value_2, rows["trend"].value_3) == (yearly[0][0], yearly[-1][0])
    sleep = {r.sleep_bucket: r.avg_risk_score for r in profiles.sleep_profile_of(u).collect()}
    assert abs(rows["lifestyle"].value_1 - (sleep["<5h"] - sleep["7-8h"])) < 1e-9
    g = significance.gender_test(spark, odd_dir).collect()[0]
    assert rows["gender"].value_2 == g.female_mean and rows["gender"].value_3 == g.male_mean
    c = significance.country_test(spark, odd_dir).collect()[0]
    assert rows["geography"].value_1 == c.usa_mean and rows["geography"].severity == "low"
    h = significance.help_chi_square(spark, odd_dir).collect()[0]
    assert abs(rows["intervention"].value_1 - 100 * h.high_risk_help_rate) < 1e-9
    ages = {r.age_group: r.avg_risk_score for r in trends.age_group_summary_of(u).collect()}
    youth = [v for k, v in ages.items() if k in ("12-13", "13-14", "14-15", "15-16", "16-17", "17-18", "18-24")]
    other = [v for k, v in ages.items() if k not in ("12-13", "13-14", "14-15", "15-16", "16-17", "17-18", "18-24")]
    assert abs(rows["age"].value_1 - sum(youth) / len(youth)) < 1e-9
    assert abs(rows["age"].value_2 - sum(other) / len(other)) < 1e-9


def test_sleep_finding_absent_without_both_bands(spark):
    from cohortlens.plans.findings import finding_sleep_of

    only_short = spark.createDataFrame([("<5h", 1, 10, 40.0, 0.5, 0.5)],
                                       "sleep_bucket string, bucket_order int, count long, avg_risk_score double, high_risk_rate double, anxiety_rate double")
    assert finding_sleep_of(only_short).count() == 0


def test_full_analysis_runs(spark, small_dir):
    out = bundles.run_full_analysis(spark, small_dir)
    names = {r.table_name for r in out.select("table_name").distinct().collect()}
    assert {"yearly_trends", "sleep_correlation", "significance_bundle", "key_findings"} <= names
    # The findings built from reused report tables equal the standalone findings.
    got = {(r.row_key, r.measure): r.value for r in out.where("table_name = 'key_findings'").collect()}
    for f in findings.key_findings(spark, small_dir).collect():
        key = f.category
        for m in ("position", "value_1", "value_2", "value_3"):
            want = None if f[m] is None else float(f[m])
            assert got.get((key, m)) == want, (f.category, m)
    labels = {(r.row_key, r.measure): (r.label, r.note) for r in out.where("table_name = 'key_findings'").collect()}
    for f in findings.key_findings(spark, small_dir).collect():
        assert labels[(f.category, "severity")] == (f.severity, None)
        assert labels[(f.category, "title")] == (None, f.title)


def test_correlation_bundle_equals_its_parts(spark, odd_dir):
    out = significance.correlation_bundle(spark, odd_dir)
    got = {(r.table_name, r.row_key, r.measure): r.value for r in out.collect()}
    sleep = significance.sleep_correlation(spark, odd_dir).collect()[0]
    assert got[("sleep_correlation", "", "correlation")] == sleep.correlation
    assert got[("sleep_correlation", "", "p_value")] == sleep.p_value
    country = significance.country_test(spark, odd_dir).collect()[0]
    assert got[("country_test", "", "t_statistic")] == country.t_statistic
    support = {r.social_support: r.avg_risk_score for r in profiles.support_profile(spark, odd_dir).collect()}
    for label, value in support.items():
        assert got[("support_profile", label, "avg_risk_score")] == value


def test_battery_omits_tests_without_both_sides(spark, odd_dir):
    from cohortlens.operators.cohort import Cohort

    rows = significance.test_battery(spark, odd_dir, Cohort(country="USA", ages=("25-34",))).collect()
    assert [r.test for r in rows] == ["gender", "sleep"]
    assert all(r.method == "t-test" and r.n_groups is None for r in rows)

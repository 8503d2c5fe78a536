"""Significance tests over the unified table, the dashboard battery, and the
same operators applied to non-survey tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import exact_mean, round_half_even as r
from cohortlens.operators.cohort import Cohort
from cohortlens.operators.describe import describe
from cohortlens.operators.aggregates import contingency
from cohortlens.operators.stats import (
    anova_from_moments,
    chi_square_from_cells,
    chi_square_independence,
    correlation_matrix,
    effect_size,
    finish_ttest,
    one_way_anova,
    pearson_test,
    significant,
    two_sample_ttest,
)
from cohortlens.plans.dashboard import cohort_rows
from cohortlens.plans.moments import (
    BY_ACTIVITY, BY_AGE, BY_COUNTRY, BY_GENDER, BY_HELP, BY_SLEEP, BY_SUPPORT, analysis_moments,
)
from cohortlens.plans.sqltext import (
    anova_sql, chi_square_sql, corr_matrix_sql, mean_sql, pearson_sql, r_sql, ttest_sql,
)
from cohortlens.plans.unified import over_unified, unified_table
from cohortlens.sources.storage import checkpointed
from cohortlens.sources.tables import read_table


def _strength(rv: Column) -> Column:
    a = F.abs(rv)
    return F.when(rv.isNull(), F.lit(None).cast("string")).when(a > 0.5, "strong").when(a > 0.3, "moderate").otherwise("weak")


def _direction(rv: Column) -> Column:
    return F.when(rv.isNull(), F.lit(None).cast("string")).when(rv < 0, "negative").otherwise("positive")


def correlation_report(df: DataFrame, x: str, y: str, labels: bool) -> DataFrame:
    t = pearson_test(df, x, y)
    rv = F.when(F.col("n") >= 3, F.col("r"))
    p = F.when(F.col("n") >= 3, F.col("p_value"))
    cols = [F.col("n"), r(rv, 4).alias("correlation"), r(p, 6).alias("p_value"), significant(p).alias("significant")]
    if labels:
        cols += [_strength(rv).alias("strength"), _direction(rv).alias("direction")]
    return t.select(*cols)


def sleep_correlation_of(u: DataFrame) -> DataFrame:
    return correlation_report(u, "sleep_hours", P.SCORE, labels=True)


def activity_correlation_of(u: DataFrame) -> DataFrame:
    return correlation_report(u, "activity_days_per_week", P.SCORE, labels=False)


def correlation_matrix_report(df: DataFrame, columns) -> DataFrame:
    return correlation_matrix(df, columns).select("var_x", "var_y", r("corr", 3).alias("corr"))


def gender_test_of(u: DataFrame) -> DataFrame:
    t = two_sample_ttest(u, P.SCORE, F.col("gender") == "Male", F.col("gender") == "Female", scale=2)
    return t.select(
        r("mean_1", 3).alias("male_mean"), r("mean_2", 3).alias("female_mean"),
        r("t", 4).alias("t_statistic"), r("p_value", 6).alias("p_value"),
        significant(F.col("p_value")).alias("significant"),
        r(-F.col("cohens_d"), 4).alias("cohens_d"), effect_size(F.col("cohens_d")).alias("effect_size"),
    )


def sleep_test_of(u: DataFrame) -> DataFrame:
    t = two_sample_ttest(u, P.SCORE, F.col("sleep_hours") < 6, F.col("sleep_hours") >= 7, scale=2)
    return t.select(
        r("mean_1", 3).alias("low_sleep_mean"), r("mean_2", 3).alias("good_sleep_mean"),
        F.col("n1").cast("long").alias("low_sleep_n"), F.col("n2").cast("long").alias("good_sleep_n"),
        r("t", 4).alias("t_statistic"), r("p_value", 6).alias("p_value"),
        significant(F.col("p_value")).alias("significant"),
        r("cohens_d", 4).alias("cohens_d"), effect_size(F.col("cohens_d")).alias("effect_size"),
    )


def country_test_of(u: DataFrame) -> DataFrame:
    t = two_sample_ttest(u, P.SCORE, F.col("country") == "USA", F.col("country") == "Canada", scale=2)
    return t.select(
        r("mean_1", 3).alias("usa_mean"), r("mean_2", 3).alias("canada_mean"),
        r("t", 4).alias("t_statistic"), r("p_value", 6).alias("p_value"),
        significant(F.col("p_value")).alias("significant"),
    )


def anova_report(df: DataFrame, value, group, origin: float | None = None) -> DataFrame:
    a = one_way_anova(df, value, group, origin)
    return a.select(
        "n_groups", "n", r("f_statistic", 4).alias("f_statistic"), r("p_value", 6).alias("p_value"),
        significant(F.col("p_value")).alias("significant"),
    )


def age_anova_of(u: DataFrame) -> DataFrame:
    return anova_report(u, P.SCORE, "age_group", origin=P.HIGH_RISK_THRESHOLD)


def chi_square_report(df: DataFrame, row: str, col: str, with_n: bool) -> DataFrame:
    c = chi_square_independence(df, row, col)
    cols = [r("chi2_statistic", 4).alias("chi2_statistic"), r("p_value", 6).alias("p_value"),
            "degrees_of_freedom"]
    if with_n:
        cols.append("n")
    cols.append(significant(F.col("p_value")).alias("significant"))
    return c.select(*cols)


def help_chi_square_of(u: DataFrame) -> DataFrame:
    """The test and both help rates, all from the counts of the four cells."""

    def rate(high_risk: int) -> Column:
        people = F.when(F.col("high_risk") == high_risk, F.col("o"))
        return F.try_divide(F.sum(people * F.col("sought_help")).cast("double"), F.sum(people).cast("double"))

    chi = chi_square_from_cells(
        contingency(u, "high_risk", "sought_help", "o"), "high_risk", "sought_help",
        also=[rate(1).alias("high"), rate(0).alias("low")],
    )
    return chi.select(
        r("chi2_statistic", 4).alias("chi2_statistic"), r("p_value", 6).alias("p_value"), "degrees_of_freedom",
        significant(F.col("p_value")).alias("significant"),
        r("high", 4).alias("high_risk_help_rate"), r("low", 4).alias("low_risk_help_rate"),
    )


# Dashboard battery ------------------------------------------------------------

def battery_contrasts():
    """(test, position, side 1, side 2): each t-test is side 1 minus side 2."""
    return [
        ("gender", 1, F.col("gender") == "Female", F.col("gender") == "Male"),
        ("pakistan_vs_usa", 2, F.col("country") == "Pakistan", F.col("country") == "USA"),
        ("canada_vs_usa", 3, F.col("country") == "Canada", F.col("country") == "USA"),
        ("sleep", 4, F.col("sleep_hours") < 6, F.col("sleep_hours") >= 7),
    ]


def test_battery_of(rows: DataFrame) -> DataFrame:
    """Up to five rows: four pooled t-tests and an ANOVA over age groups.

    One grouping-sets aggregate over the cohort gives the moments of all four
    contrasts (grand total) and the score moments per age group; a t-test row is
    left out when either side is empty, the ANOVA row when there are fewer than
    two age groups.
    """
    score = F.col(P.SCORE)
    contrasts = battery_contrasts()
    aggs = [F.grouping_id("age_group").alias("_gid"), F.count(score).alias("ng"), F.var_pop(score).alias("vg"),
            exact_mean(score, 2).alias("mg")]
    with_age = F.when(F.col("age_group").isNotNull(), score)
    aggs += [F.count(with_age).alias("_ng_all"), F.var_pop(with_age).alias("_vg_all"), exact_mean(with_age, 2).alias("_mg_all")]
    for name, _, g1, g2 in contrasts:
        a, b = F.when(g1, score), F.when(g2, score)
        aggs += [
            F.count(a).alias(f"{name}__n1"), F.count(b).alias(f"{name}__n2"),
            exact_mean(a, 2).alias(f"{name}__mean_1"), exact_mean(b, 2).alias(f"{name}__mean_2"),
            F.var_samp(a).alias(f"{name}__var_1"), F.var_samp(b).alias(f"{name}__var_2"),
        ]
    moments = checkpointed(rows.groupingSets([["age_group"], []], "age_group").agg(*aggs))
    total = moments.where(F.col("_gid") == 1)
    structs = [
        F.struct(
            F.lit(name).alias("test"), F.lit(pos).alias("position"),
            *[F.col(f"{name}__{k}").alias(k) for k in ("n1", "n2", "mean_1", "mean_2", "var_1", "var_2")],
        )
        for name, pos, _, _ in contrasts
    ]
    long = finish_ttest(total.select(F.inline(F.array(*structs))))
    ttests = long.where((F.col("n1") > 0) & (F.col("n2") > 0)).select(
        "test", F.col("position").cast("int").alias("position"), F.lit("t-test").alias("method"),
        r("t", 3).alias("statistic"), F.col("p_value"), significant(F.col("p_value")).alias("significant"),
        F.col("mean_1"), F.col("mean_2"), F.lit(None).cast("long").alias("n_groups"),
    )
    groups = moments.where((F.col("_gid") == 0) & F.col("age_group").isNotNull() & (F.col("ng") > 0)).select(
        F.lit(0).alias("_all"), "ng", "vg", "mg")
    everything = total.select(F.lit(1).alias("_all"), F.col("_ng_all").alias("ng"), F.col("_vg_all").alias("vg"),
                              F.col("_mg_all").alias("mg"))
    anova = anova_from_moments(groups.unionByName(everything)).where(F.col("n_groups") >= 2).select(
        F.lit("age_groups").alias("test"), F.lit(5).alias("position"), F.lit("ANOVA").alias("method"),
        r("f_statistic", 3).alias("statistic"), F.col("p_value"), significant(F.col("p_value")).alias("significant"),
        F.lit(None).cast("double").alias("mean_1"), F.lit(None).cast("double").alias("mean_2"),
        F.col("n_groups"),
    )
    return ttests.unionByName(anova).orderBy("position")


# Bundles ----------------------------------------------------------------------

HYPOTHESES = {
    "gender": "Mean risk scores of male and female respondents are equal.",
    "age_groups": "Mean risk scores are equal across all age groups.",
    "sleep": "People sleeping under 6 hours and 7 hours or more have equal mean risk.",
    "help_seeking": "High-risk status and seeking help are independent.",
}


def significance_tables_of(m: dict[tuple[str, ...], DataFrame]) -> dict[str, DataFrame]:
    """The gender, age, sleep and help-seeking tests from moments of the unified table."""
    return {
        "gender_test": gender_test_of(m[BY_GENDER]), "age_anova": age_anova_of(m[BY_AGE]),
        "sleep_test": sleep_test_of(m[BY_SLEEP]), "help_chi_square": help_chi_square_of(m[BY_HELP]),
    }


def significance_bundle_of(tests: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tests["gender_test"].select(F.lit("gender").alias("test"), F.lit(1).alias("position"),
                                    F.lit("t").alias("statistic_name"), F.col("t_statistic").alias("statistic"),
                                    "p_value", "significant"),
        tests["age_anova"].select(F.lit("age_groups").alias("test"), F.lit(2).alias("position"),
                                  F.lit("F").alias("statistic_name"), F.col("f_statistic").alias("statistic"),
                                  "p_value", "significant"),
        tests["sleep_test"].select(F.lit("sleep").alias("test"), F.lit(3).alias("position"),
                                   F.lit("t").alias("statistic_name"), F.col("t_statistic").alias("statistic"),
                                   "p_value", "significant"),
        tests["help_chi_square"].select(F.lit("help_seeking").alias("test"), F.lit(4).alias("position"),
                                        F.lit("chi2").alias("statistic_name"),
                                        F.col("chi2_statistic").alias("statistic"), "p_value", "significant"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    hypothesis = F.create_map(*[F.lit(x) for kv in HYPOTHESES.items() for x in kv])[F.col("test")]
    conclusion = F.when(
        F.col("significant"),
        F.format_string("Rejected at the 5%% level (p = %.6f).", F.col("p_value")),
    ).otherwise(F.format_string("Not rejected at the 5%% level (p = %s).", F.col("p_value").cast("string")))
    return out.select(
        "test", F.col("position").cast("int").alias("position"), "statistic_name", "statistic",
        "p_value", "significant", hypothesis.alias("hypothesis"), conclusion.alias("conclusion"),
    ).orderBy("position")


def correlation_bundle_of(m: dict[tuple[str, ...], DataFrame]) -> dict[str, DataFrame]:
    from cohortlens.plans.profiles import (
        activity_profile_of, country_summary_of, sleep_profile_of, support_profile_of,
    )

    return {
        "sleep_correlation": sleep_correlation_of(m[BY_SLEEP]),
        "sleep_profile": sleep_profile_of(m[BY_SLEEP]),
        "activity_correlation": activity_correlation_of(m[BY_ACTIVITY]),
        "activity_profile": activity_profile_of(m[BY_ACTIVITY]),
        "support_profile": support_profile_of(m[BY_SUPPORT]),
        "country_test": country_test_of(m[BY_COUNTRY]),
        "country_summary": country_summary_of(m[BY_COUNTRY]),
    }


# Queries over a data folder -------------------------------------------------


def sleep_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of sleep hours with the risk score, its p-value and a strength label."""
    return sleep_correlation_of(unified_table(spark, data_dir))


def activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of weekly active days with the risk score and its p-value."""
    return activity_correlation_of(unified_table(spark, data_dir))


def correlation_matrix_query(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """6 x 6 pairwise-complete Pearson matrix of score, sleep, activity, diagnoses and help-seeking."""
    return correlation_matrix_report(cohort_rows(spark, data_dir, cohort), P.CORRELATION_COLUMNS)


def gender_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test of male vs female risk scores with Cohen's d (female minus male)."""
    return gender_test_of(unified_table(spark, data_dir))


def sleep_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test of risk for sleep under 6 hours vs 7 hours or more, with Cohen's d."""
    return sleep_test_of(unified_table(spark, data_dir))


def country_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test of USA vs Canada risk scores."""
    return country_test_of(unified_table(spark, data_dir))


def age_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of the risk score across all age groups."""
    return age_anova_of(unified_table(spark, data_dir))


def help_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test (Yates-corrected on 2x2) of high-risk status vs help-seeking, with both help rates."""
    return help_chi_square_of(unified_table(spark, data_dir))


def test_battery(spark: SparkSession, data_dir: str, cohort: Cohort | None = None) -> DataFrame:
    """Dashboard battery for a cohort: gender, two country contrasts, sleep, and an age ANOVA."""
    return test_battery_of(cohort_rows(spark, data_dir, cohort))


def significance_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The significance report: gender t, age ANOVA, sleep t and help chi-square, one row each."""
    m = analysis_moments(unified_table(spark, data_dir), BY_GENDER, BY_AGE, BY_SLEEP, BY_HELP)
    return significance_bundle_of(significance_tables_of(m))


def correlation_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep and activity correlations and bands, support profile, country summary and
    USA-Canada test, stacked in one long table."""
    from cohortlens.plans.bundles import stack_tables

    m = analysis_moments(unified_table(spark, data_dir), BY_SLEEP, BY_ACTIVITY, BY_SUPPORT, BY_COUNTRY)
    return stack_tables(correlation_bundle_of(m))


def orders_price_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of order total price across order priorities."""
    orders = read_table(spark, data_dir, "orders")
    return anova_report(orders, "o_totalprice", "o_orderpriority")


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of line-item quantity, price, discount and tax."""
    return correlation_matrix_report(read_table(spark, data_dir, "lineitem"), LINEITEM_MEASURES)


def events_value_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test of event value, purchases vs views, with Cohen's d."""
    events = read_table(spark, data_dir, "events")
    t = two_sample_ttest(events, "value", F.col("event_type") == "purchase", F.col("event_type") == "view")
    return t.select(
        F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"),
        r("mean_1", 3).alias("mean_1"), r("mean_2", 3).alias("mean_2"),
        r("t", 4).alias("t_statistic"), r("p_value", 6).alias("p_value"),
        significant(F.col("p_value")).alias("significant"),
        r("cohens_d", 4).alias("cohens_d"), effect_size(F.col("cohens_d")).alias("effect_size"),
    )


def orders_status_priority_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of order status and order priority."""
    return chi_square_report(read_table(spark, data_dir, "orders"), "o_orderstatus", "o_orderpriority", with_n=True)


def lineitem_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of line-item measures."""
    return describe(read_table(spark, data_dir, "lineitem"), LINEITEM_MEASURES, exact=True)


# Reference SQL ---------------------------------------------------------------


_COHORT = "(SELECT * FROM unified WHERE year IS NOT NULL) AS cohort"


def _strength_sql(rv: str) -> str:
    return (f"CASE WHEN {rv} IS NULL THEN NULL WHEN abs({rv}) > 0.5 THEN 'strong' "
            f"WHEN abs({rv}) > 0.3 THEN 'moderate' ELSE 'weak' END")


def _effect_sql(d: str) -> str:
    return (f"CASE WHEN {d} IS NULL THEN NULL WHEN abs({d}) < 0.2 THEN 'negligible' WHEN abs({d}) < 0.5 THEN 'small' "
            f"WHEN abs({d}) < 0.8 THEN 'medium' ELSE 'large' END")


def _sig(p: str) -> str:
    return f"coalesce({p} < 0.05, false)"


SLEEP_CORRELATION_SQL = over_unified(f"""
SELECT n, {r_sql("CASE WHEN n >= 3 THEN r END", 4)} AS correlation, {r_sql("p_value", 6)} AS p_value,
       {_sig("p_value")} AS significant, {_strength_sql("CASE WHEN n >= 3 THEN r END")} AS strength,
       CASE WHEN n < 3 OR r IS NULL THEN NULL WHEN r < 0 THEN 'negative' ELSE 'positive' END AS direction
FROM ({pearson_sql("unified", "sleep_hours", P.SCORE)}) AS t
""")

ACTIVITY_CORRELATION_SQL = over_unified(f"""
SELECT n, {r_sql("CASE WHEN n >= 3 THEN r END", 4)} AS correlation, {r_sql("p_value", 6)} AS p_value,
       {_sig("p_value")} AS significant
FROM ({pearson_sql("unified", "activity_days_per_week", P.SCORE)}) AS t
""")

CORRELATION_MATRIX_SQL = over_unified(corr_matrix_sql(_COHORT, P.CORRELATION_COLUMNS))

GENDER_TEST_SQL = over_unified(f"""
SELECT {r_sql("mean_1", 3)} AS male_mean, {r_sql("mean_2", 3)} AS female_mean, {r_sql("t", 4)} AS t_statistic,
       {r_sql("p_value", 6)} AS p_value, {_sig("p_value")} AS significant,
       {r_sql("-cohens_d", 4)} AS cohens_d, {_effect_sql("cohens_d")} AS effect_size
FROM ({ttest_sql("unified", P.SCORE, "gender = 'Male'", "gender = 'Female'", 2)}) AS t
""")

SLEEP_TEST_SQL = over_unified(f"""
SELECT {r_sql("mean_1", 3)} AS low_sleep_mean, {r_sql("mean_2", 3)} AS good_sleep_mean,
       n1 AS low_sleep_n, n2 AS good_sleep_n, {r_sql("t", 4)} AS t_statistic,
       {r_sql("p_value", 6)} AS p_value, {_sig("p_value")} AS significant,
       {r_sql("cohens_d", 4)} AS cohens_d, {_effect_sql("cohens_d")} AS effect_size
FROM ({ttest_sql("unified", P.SCORE, "sleep_hours < 6", "sleep_hours >= 7", 2)}) AS t
""")

COUNTRY_TEST_SQL = over_unified(f"""
SELECT {r_sql("mean_1", 3)} AS usa_mean, {r_sql("mean_2", 3)} AS canada_mean, {r_sql("t", 4)} AS t_statistic,
       {r_sql("p_value", 6)} AS p_value, {_sig("p_value")} AS significant
FROM ({ttest_sql("unified", P.SCORE, "country = 'USA'", "country = 'Canada'", 2)}) AS t
""")

AGE_ANOVA_SQL = over_unified(f"""
SELECT n_groups, n, {r_sql("f", 4)} AS f_statistic, {r_sql("p_value", 6)} AS p_value, {_sig("p_value")} AS significant
FROM ({anova_sql("unified", P.SCORE, "age_group")}) AS a
""")

HELP_CHI_SQUARE_SQL = over_unified(f"""
SELECT {r_sql("chi2", 4)} AS chi2_statistic, {r_sql("p_value", 6)} AS p_value, dof AS degrees_of_freedom,
       {_sig("p_value")} AS significant,
       (SELECT {r_sql(mean_sql("CASE WHEN high_risk = 1 THEN sought_help END"), 4)} FROM unified) AS high_risk_help_rate,
       (SELECT {r_sql(mean_sql("CASE WHEN high_risk = 0 THEN sought_help END"), 4)} FROM unified) AS low_risk_help_rate
FROM ({chi_square_sql("unified", "high_risk", "sought_help")}) AS c
""")


def _battery_row(name, pos, c1, c2) -> str:
    return f"""
SELECT '{name}' AS test, {pos} AS position, 't-test' AS method, {r_sql("t", 3)} AS statistic, p_value,
       {_sig("p_value")} AS significant, mean_1, mean_2, NULL::BIGINT AS n_groups
FROM ({ttest_sql(_COHORT, P.SCORE, c1, c2, 2)}) AS t WHERE n1 > 0 AND n2 > 0"""


TEST_BATTERY_SQL = over_unified(" UNION ALL ".join([
    _battery_row("gender", 1, "gender = 'Female'", "gender = 'Male'"),
    _battery_row("pakistan_vs_usa", 2, "country = 'Pakistan'", "country = 'USA'"),
    _battery_row("canada_vs_usa", 3, "country = 'Canada'", "country = 'USA'"),
    _battery_row("sleep", 4, "sleep_hours < 6", "sleep_hours >= 7"),
    f"""
SELECT 'age_groups' AS test, 5 AS position, 'ANOVA' AS method, {r_sql("f", 3)} AS statistic, p_value,
       {_sig("p_value")} AS significant, NULL::DOUBLE AS mean_1, NULL::DOUBLE AS mean_2, n_groups
FROM ({anova_sql(_COHORT, P.SCORE, "age_group")}) AS a WHERE n_groups >= 2""",
]))

ORDERS_PRICE_ANOVA_SQL = f"""
SELECT n_groups, n, {r_sql("f", 4)} AS f_statistic, {r_sql("p_value", 6)} AS p_value, {_sig("p_value")} AS significant
FROM ({anova_sql("orders", "o_totalprice", "o_orderpriority")}) AS a
"""

LINEITEM_CORRELATION_MATRIX_SQL = corr_matrix_sql("lineitem", LINEITEM_MEASURES)

EVENTS_VALUE_TTEST_SQL = f"""
SELECT n1, n2, {r_sql("mean_1", 3)} AS mean_1, {r_sql("mean_2", 3)} AS mean_2, {r_sql("t", 4)} AS t_statistic,
       {r_sql("p_value", 6)} AS p_value, {_sig("p_value")} AS significant,
       {r_sql("cohens_d", 4)} AS cohens_d, {_effect_sql("cohens_d")} AS effect_size
FROM ({ttest_sql("events", "value", "event_type = 'purchase'", "event_type = 'view'")}) AS t
"""

ORDERS_STATUS_PRIORITY_CHI_SQUARE_SQL = f"""
SELECT {r_sql("chi2", 4)} AS chi2_statistic, {r_sql("p_value", 6)} AS p_value, dof AS degrees_of_freedom, n,
       {_sig("p_value")} AS significant
FROM ({chi_square_sql("orders", "o_orderstatus", "o_orderpriority")}) AS c
"""


def _lineitem_summary_sql() -> str:
    from cohortlens.plans.quality import _describe_sql

    return _describe_sql("lineitem", LINEITEM_MEASURES)


LINEITEM_SUMMARY_STATS_SQL = _lineitem_summary_sql()

"""Significance tests as aggregates.

Each test reduces its input to counts and moments with built-in aggregates
(partial aggregation, so no sample is gathered anywhere) and finishes with
column expressions on a one-row result. p-values come from
``cohortlens.functions.distributions``. Undefined statistics are null and then
``significant`` is false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import col_of, effect_size_label, exact_mean
from cohortlens.functions.distributions import (
    chi2_upper_tail,
    f_upper_tail,
    pearson_two_sided,
    student_t_two_sided,
)
from cohortlens.operators.aggregates import contingency
from cohortlens.operators.moments import count_values, is_merged, mean, variance


def significant(p: Column) -> Column:
    return F.coalesce(p < F.lit(P.SIGNIFICANCE_LEVEL), F.lit(False))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c.cast("double")), c)


def two_sample_ttest(
    df: DataFrame, value: str | Column, group1: Column, group2: Column, scale: int | None = None
) -> DataFrame:
    """Student's t-test with pooled variance for ``group1`` minus ``group2``.

    Returns one row: n1, n2, mean_1, mean_2, var_1, var_2, t, dof, p_value, cohens_d.
    ``df`` holds rows or the moments of the column ``value``. Only non-null (and non-NaN) values count. t and p are null when a side has fewer
    than two values or the pooled variance is 0; d is then 0.
    """
    if is_merged(df):
        return finish_ttest(df.agg(*[
            measure(df, value, group).alias(f"{name}{k}")
            for k, group in (("1", group1), ("2", group2))
            for name, measure in (("n", count_values), ("mean_", mean), ("var_", variance))
        ]))
    v = _finite(col_of(value))
    a = F.when(group1, v)
    b = F.when(group2, v)
    moments = df.agg(
        F.count(a).alias("n1"), F.count(b).alias("n2"),
        exact_mean(a, scale).alias("mean_1"), exact_mean(b, scale).alias("mean_2"),
        F.var_samp(a.cast("double")).alias("var_1"), F.var_samp(b.cast("double")).alias("var_2"),
    )
    return finish_ttest(moments)


def finish_ttest(m: DataFrame) -> DataFrame:
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    defined = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    dof = n1 + n2 - 2.0
    pooled_var = ((n1 - 1.0) * F.col("var_1") + (n2 - 1.0) * F.col("var_2")) / dof
    sp = F.sqrt(pooled_var)
    diff = F.col("mean_1") - F.col("mean_2")
    t = F.when(defined & (pooled_var > 0), diff / (sp * F.sqrt(1.0 / n1 + 1.0 / n2)))
    d = F.when(defined & (pooled_var > 0), diff / sp).otherwise(F.lit(0.0))
    out = m.withColumn("dof", F.when(defined, dof)).withColumn("t", t).withColumn("cohens_d", d)
    return out.withColumn("p_value", student_t_two_sided(F.col("t"), F.col("dof")))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of complete (x, y) pairs with its two-sided p-value.

    ``df`` holds rows, or the moments of ``y`` for each ``x``. One row: n, r, p_value. r is
    null when n < 2 or a side is constant; the p-value also needs n >= 3 and is 0 when |r| = 1.
    """
    if is_merged(df):
        xs, own = F.col(x).cast("double"), df.where(F.col(x).isNotNull())
        n, sum_x, sum_y = F.sum(f"{y}__n"), F.sum(xs * F.col(f"{y}__n")), F.sum(f"{y}__sum").cast("double")
        stats = own.agg(
            F.coalesce(n, F.lit(0)).alias("n"),
            (F.sum(xs * xs * F.col(f"{y}__n")) - sum_x * sum_x / F.nullif(n, F.lit(0))).alias("sxx"),
            (F.sum(f"{y}__squares") - sum_y * sum_y / F.nullif(n, F.lit(0))).alias("syy"),
            (F.sum(xs * F.col(f"{y}__sum").cast("double")) - sum_x * sum_y / F.nullif(n, F.lit(0))).alias("sxy"),
        )
    else:
        xs, ys = _finite(F.col(x)).cast("double"), _finite(F.col(y)).cast("double")
        stats = df.agg(
            F.regr_count(ys, xs).alias("n"),
            F.regr_sxx(ys, xs).alias("sxx"), F.regr_syy(ys, xs).alias("syy"), F.regr_sxy(ys, xs).alias("sxy"),
        )
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               _bounded(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    out = stats.select(F.col("n").cast("long").alias("n"), r.alias("r"))
    return out.withColumn("p_value", pearson_two_sided(F.col("r"), F.col("n")))


def _bounded(r: Column) -> Column:
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations for every ordered pair, from one aggregate.

    Returns (var_x, var_y, corr, n); corr is null with fewer than two pairs or a
    constant side. The matrix is symmetric by construction.
    """
    cols = list(columns)
    vals = {c: _finite(F.col(c)).cast("double") for c in cols}
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = vals[cols[i]], vals[cols[j]]
        aggs += [
            F.regr_count(b, a).alias(f"n_{i}_{j}"), F.regr_sxx(b, a).alias(f"sxx_{i}_{j}"),
            F.regr_syy(b, a).alias(f"syy_{i}_{j}"), F.regr_sxy(b, a).alias(f"sxy_{i}_{j}"),
        ]
    wide = df.agg(*aggs)
    cells = []
    for i, j in pairs:
        n, sxx, syy, sxy = (F.col(f"{k}_{i}_{j}") for k in ("n", "sxx", "syy", "sxy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), _bounded(sxy / F.sqrt(sxx * syy)))
        if i == j:
            r = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
        for x_name, y_name in {(cols[i], cols[j]), (cols[j], cols[i])}:
            cells.append(F.struct(F.lit(x_name).alias("var_x"), F.lit(y_name).alias("var_y"),
                                  r.alias("corr"), n.cast("long").alias("n")))
    return wide.select(F.inline(F.array(*cells)))


def one_way_anova(df: DataFrame, value: str | Column, group: str | Column, origin: float | None = None) -> DataFrame:
    """One-way ANOVA of ``value`` across the non-null labels of ``group``, from rows or moments.

    One grouping-sets aggregate gives the moments of every group and of all
    values together (partial aggregation, so a hot group costs nothing extra);
    a second aggregate over that small table finishes. Values are taken as distances
    to ``origin``, which should lie among them and is one of them if not given, so a
    large common offset costs no digits and the result does not depend on how rows are
    dealt out. One row: n_groups, n, f_statistic, df_between, df_within,
    p_value. F and p are null when there are fewer than two groups, n <= k, or
    the within-group sum of squares is 0.
    """
    if is_merged(df):
        own = df.where(F.col(group).isNotNull() & (F.col(f"{value}__n") > 0))
        return anova_from_moments(own.groupingSets([[group], []], group).agg(
            F.grouping_id(group).alias("_all"), count_values(own, value).alias("ng"),
            variance(own, value, sample=False).alias("vg"), mean(own, value).alias("mg"),
        ))
    v = _finite(col_of(value)).cast("double")
    g = col_of(group)
    kept = df.select(g.alias("_g"), v.alias("_v")).where(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    distance = F.col("_v") - (kept.select("_v").limit(1).scalar() if origin is None else F.lit(origin))
    moments = kept.withColumn("_v", distance).groupingSets([["_g"], []], "_g").agg(
        F.grouping_id("_g").alias("_all"),
        F.count("_v").alias("ng"),
        F.var_pop("_v").alias("vg"),
        F.avg("_v").alias("mg"),
    )
    return anova_from_moments(moments)


def chi_square_independence(df: DataFrame, row: str, col: str, yates: bool = True) -> DataFrame:
    """Chi-square test of independence on the contingency table of two columns.

    Yates' continuity correction (0.5) applies when there is one degree of
    freedom and ``yates`` is set. One row: chi2_statistic, degrees_of_freedom, n,
    p_value. The table has one cell per pair of observed labels, so the work after
    the first aggregate is bounded by rows x columns of the table.
    """
    return chi_square_from_cells(contingency(df, row, col, "o"), row, col, "o", yates)


def chi_square_from_cells(cells: DataFrame, row: str, col: str, count: str = "o", yates: bool = True,
                          also: Sequence[Column] = ()) -> DataFrame:
    """The chi-square test from a full grid of cell counts (absent pairs as 0).

    ``also`` are further aggregates over the cells, whose count is named ``o`` here.
    """
    # Margins and shape come from windows over the small cell table, which is read once.
    everything = Window.partitionBy(F.lit(0))
    full = cells.select(row, col, F.col(count).alias("o")).withColumns({
        "_r": F.sum("o").over(Window.partitionBy(row)),
        "_c": F.sum("o").over(Window.partitionBy(col)),
        "_nr": F.size(F.collect_set(row).over(everything)),
        "_nc": F.size(F.collect_set(col).over(everything)),
        "_n": F.sum("o").over(everything),
    })
    dof = (F.col("_nr") - 1) * (F.col("_nc") - 1)
    expected = F.col("_r").cast("double") * F.col("_c").cast("double") / F.col("_n").cast("double")
    corr = F.when(dof == 1, F.lit(0.5 if yates else 0.0)).otherwise(F.lit(0.0))
    dev = F.greatest(F.abs(F.col("o") - expected) - corr, F.lit(0.0))
    contrib = dev * dev / expected
    stat = full.agg(
        F.first("_nr").alias("_nr"), F.first("_nc").alias("_nc"), F.first("_n").alias("_n"),
        F.sum(contrib).alias("_chi2"), *also,
    )
    further = [c for c in stat.columns if c not in ("_nr", "_nc", "_n", "_chi2")]
    dof = (F.col("_nr") - 1) * (F.col("_nc") - 1)
    stat = stat.select(
        F.when(dof == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("_chi2"), F.lit(0.0))).alias("chi2_statistic"),
        F.coalesce(dof, F.lit(0)).cast("long").alias("degrees_of_freedom"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"), *further,
    )
    return stat.withColumn("p_value", chi2_upper_tail(F.col("chi2_statistic"), F.col("degrees_of_freedom")))


def anova_from_moments(moments: DataFrame) -> DataFrame:
    """The one-way ANOVA from per-group rows (``_all`` = 0) and one all-values row
    (``_all`` = 1), each with count ``ng``, population variance ``vg`` and mean ``mg``.

    Means should be distances to a value inside the range of the data: the sum of squares
    between groups is a difference of sums, which would lose digits to a large offset."""
    is_group = F.col("_all") == 0
    out = moments.agg(
        F.count_if(is_group).alias("k"),
        F.max(F.when(~is_group, F.col("ng"))).alias("n"),
        F.sum(F.when(is_group, F.col("ng") * F.col("vg"))).alias("ssw"),
        (F.sum(F.when(is_group, F.col("ng") * F.col("mg") * F.col("mg")))
         - F.max(F.when(~is_group, F.col("ng") * F.col("mg") * F.col("mg")))).alias("ssb"),
    )
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    out = out.withColumn("df_between", k - 1.0).withColumn("df_within", n - k)
    defined = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") > 0)
    f = F.when(defined, (F.greatest(F.col("ssb"), F.lit(0.0)) / F.col("df_between")) / (F.col("ssw") / F.col("df_within")))
    out = out.withColumn("f_statistic", f)
    return out.select(
        F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("n_groups"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "f_statistic", "df_between", "df_within",
        f_upper_tail(F.col("f_statistic"), F.col("df_between"), F.col("df_within")).alias("p_value"),
    )


def effect_size(d: Column) -> Column:
    return effect_size_label(d, P.EFFECT_SIZE_BANDS, P.EFFECT_SIZE_TOP)


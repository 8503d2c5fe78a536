"""Helpers that write the reference SQL (DuckDB dialect) used by the tests."""

from __future__ import annotations

from cohortlens import presets as P


def r_sql(expr: str, digits: int) -> str:
    """Half-to-even rounding in the same scaled form as ``round_half_even``."""
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def mean_sql(col: str, scale: int | None = None) -> str:
    """Null-skipping mean; fixed-precision doubles are summed as decimals."""
    if scale is None:
        scale = P.COLUMN_SCALE.get(col)
    if scale is not None:
        return f"(sum(CAST({col} AS DECIMAL(30,{scale})))::DOUBLE / nullif(count({col}), 0))"
    return f"(sum({col})::DOUBLE / nullif(count({col}), 0))"


def measures_sql(names: list[str], digits: int | None = 4) -> str:
    parts = []
    for name in names:
        m = mean_sql(P.MEASURE_COLUMNS[name])
        parts.append(f"{r_sql(m, digits) if digits is not None else m} AS {name}")
    return ", ".join(parts)


def list_sql(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def position_sql(col: str, labels) -> str:
    whens = " ".join(
        f"WHEN {col} = '{label}' THEN {i + 1}" for i, label in enumerate(labels)
    )
    return f"(CASE {whens} ELSE NULL END)"


# p-values from series that need only lgamma, so the SQL does not depend on the
# special functions used by the Spark plans.
SERIES_TERMS = 20000


def ibeta_sql(x: str, a: str, b: str, terms: int = SERIES_TERMS) -> str:
    """Regularised incomplete beta I_x(a, b)."""
    series = (
        f"(SELECT sum(exp(lgamma(({a}) + ({b}) + _series._j) - lgamma({a}) - lgamma(({b}) + _series._j + 1)"
        f" + ({a}) * ln({x}) + (({b}) + _series._j) * ln(1 - ({x})))) FROM range({terms}) AS _series(_j))"
    )
    return (
        f"(CASE WHEN ({x}) IS NULL OR ({a}) IS NULL OR ({b}) IS NULL THEN NULL"
        f" WHEN ({x}) >= 1 THEN 1.0 WHEN ({x}) <= 0 THEN 0.0"
        f" ELSE greatest(0.0, least(1.0, 1.0 - {series})) END)"
    )


def gamma_q_sql(a: str, x: str, terms: int = SERIES_TERMS) -> str:
    """Regularised upper incomplete gamma Q(a, x)."""
    series = (
        f"(SELECT sum(exp((({a}) + _series._j) * ln({x}) - ({x}) - lgamma(({a}) + _series._j + 1))) FROM range({terms}) AS _series(_j))"
    )
    return (
        f"(CASE WHEN ({x}) IS NULL OR ({a}) IS NULL THEN NULL WHEN ({x}) <= 0 THEN 1.0"
        f" ELSE greatest(0.0, least(1.0, 1.0 - {series})) END)"
    )


def ttest_sql(source: str, value: str, cond1: str, cond2: str, scale: int | None = None) -> str:
    """One row: n1, n2, mean_1, mean_2, t, dof, cohens_d, p_value (pooled variance)."""
    v = f"(CASE WHEN isnan(({value})::DOUBLE) THEN NULL ELSE {value} END)"
    a = f"(CASE WHEN {cond1} THEN {v} END)"
    b = f"(CASE WHEN {cond2} THEN {v} END)"
    return f"""
SELECT n1, n2, mean_1, mean_2, t, dof, cohens_d,
       {ibeta_sql("dof / (dof + t * t)", "dof / 2.0", "0.5")} AS p_value
FROM (
  SELECT *, CASE WHEN n1 >= 2 AND n2 >= 2 AND pv > 0 THEN (mean_1 - mean_2) / (sqrt(pv) * sqrt(1.0 / n1 + 1.0 / n2)) END AS t,
         CASE WHEN n1 >= 2 AND n2 >= 2 AND pv > 0 THEN (mean_1 - mean_2) / sqrt(pv) ELSE 0.0 END AS cohens_d,
         CASE WHEN n1 >= 2 AND n2 >= 2 THEN (n1 + n2 - 2)::DOUBLE END AS dof
  FROM (
    SELECT *, ((n1 - 1) * var_1 + (n2 - 1) * var_2) / nullif(n1 + n2 - 2, 0) AS pv
    FROM (
      SELECT count({a})::BIGINT AS n1, count({b})::BIGINT AS n2,
             {mean_sql(a, scale)} AS mean_1, {mean_sql(b, scale)} AS mean_2,
             var_samp({a}::DOUBLE) AS var_1, var_samp({b}::DOUBLE) AS var_2
      FROM {source}
    ) AS m
  ) AS pooled
) AS t
"""


def anova_sql(source: str, value: str, group: str) -> str:
    """One row: n_groups, n, f, p_value."""
    v = f"(CASE WHEN isnan(({value})::DOUBLE) THEN NULL ELSE ({value})::DOUBLE END)"
    return f"""
WITH g AS (
  SELECT {group} AS grp, count({v}) AS ng, avg({v}) AS mg, var_pop({v}) AS vg
  FROM {source} WHERE {group} IS NOT NULL AND {v} IS NOT NULL GROUP BY {group}
), tot AS (
  SELECT count(*) AS k, sum(ng) AS n, sum(ng * vg) AS ssw, sum(ng * mg) / sum(ng) AS grand FROM g
), ss AS (
  SELECT tot.*, (SELECT sum(ng * (mg - tot.grand) * (mg - tot.grand)) FROM g) AS ssb FROM tot
), f AS (
  SELECT *, CASE WHEN k >= 2 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f FROM ss
)
SELECT coalesce(k, 0)::BIGINT AS n_groups, coalesce(n, 0)::BIGINT AS n, f,
       {ibeta_sql("(n - k) / ((n - k) + (k - 1) * f)", "(n - k) / 2.0", "(k - 1) / 2.0")} AS p_value
FROM f
"""


def chi_square_sql(source: str, row: str, col: str) -> str:
    """One row: chi2, dof, n, p_value (Yates' correction at one degree of freedom)."""
    return f"""
WITH c AS (
  SELECT {row} AS a, {col} AS b, count(*) AS o FROM {source}
  WHERE {row} IS NOT NULL AND {col} IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT ra.a, cb.b, coalesce(c.o, 0) AS o
  FROM (SELECT DISTINCT a FROM c) ra CROSS JOIN (SELECT DISTINCT b FROM c) cb LEFT JOIN c USING (a, b)
), m AS (
  SELECT o, sum(o) OVER (PARTITION BY a) AS rt, sum(o) OVER (PARTITION BY b) AS ct, sum(o) OVER () AS n FROM grid
), shape AS (
  SELECT count(DISTINCT a) AS nr, count(DISTINCT b) AS nc FROM grid
), s AS (
  SELECT (nr - 1) * (nc - 1) AS dof, any_value(n) AS n,
         sum(power(greatest(abs(o - rt * ct / n) - (CASE WHEN (nr - 1) * (nc - 1) = 1 THEN 0.5 ELSE 0.0 END), 0), 2)
             / (rt * ct / n)) AS chi2
  FROM m, shape GROUP BY nr, nc
)
SELECT CASE WHEN dof = 0 THEN 0.0 ELSE chi2 END AS chi2, dof::BIGINT AS dof, n::BIGINT AS n,
       CASE WHEN dof = 0 THEN 1.0 ELSE {gamma_q_sql("dof / 2.0", "chi2 / 2.0")} END AS p_value
FROM s
"""


def pearson_sql(source: str, x: str, y: str) -> str:
    """One row: n, r, p_value over complete pairs."""
    xs = f"(CASE WHEN isnan(({x})::DOUBLE) THEN NULL ELSE ({x})::DOUBLE END)"
    ys = f"(CASE WHEN isnan(({y})::DOUBLE) THEN NULL ELSE ({y})::DOUBLE END)"
    return f"""
SELECT n, r, CASE WHEN n < 3 OR r IS NULL THEN NULL WHEN abs(r) >= 1 THEN 0.0
                  ELSE {ibeta_sql("1 - r * r", "(n - 2) / 2.0", "0.5")} END AS p_value
FROM (
  SELECT n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM (SELECT regr_count({ys}, {xs})::BIGINT AS n, regr_sxx({ys}, {xs}) AS sxx, regr_syy({ys}, {xs}) AS syy,
               regr_sxy({ys}, {xs}) AS sxy FROM {source}) AS a
) AS b
"""


def corr_matrix_sql(source: str, columns) -> str:
    parts = []
    for x in columns:
        for y in columns:
            xs = f"(CASE WHEN isnan({x}::DOUBLE) THEN NULL ELSE {x}::DOUBLE END)"
            ys = f"(CASE WHEN isnan({y}::DOUBLE) THEN NULL ELSE {y}::DOUBLE END)"
            if x == y:
                cell = f"CASE WHEN regr_count({ys}, {xs}) >= 2 AND regr_sxx({ys}, {xs}) > 0 THEN 1.0 END"
            else:
                cell = (f"CASE WHEN regr_count({ys}, {xs}) >= 2 AND regr_sxx({ys}, {xs}) > 0 AND regr_syy({ys}, {xs}) > 0 "
                        f"THEN greatest(-1.0, least(1.0, regr_sxy({ys}, {xs}) / sqrt(regr_sxx({ys}, {xs}) * regr_syy({ys}, {xs})))) END")
            parts.append(f"SELECT '{x}' AS var_x, '{y}' AS var_y, {r_sql(cell, 3)} AS corr FROM {source}")
    return " UNION ALL ".join(parts)

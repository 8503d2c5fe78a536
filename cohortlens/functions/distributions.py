"""Tail probabilities of the t, F and chi-square distributions as column expressions.

They call the regularised incomplete beta and gamma functions of Apache Commons
Math, which ships on Spark's classpath, through ``try_reflect``. The expression is
evaluated on the executors like any other column, so a test result stays a lazy
one-row DataFrame; ``try_reflect`` gives null instead of failing on a null argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.columns import col_of

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _d(c) -> Column:
    return col_of(c).cast("double") if not isinstance(c, (int, float)) else F.lit(float(c))


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b)."""
    return F.call_function(
        "try_reflect", F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)
    ).cast("double")


def regularized_gamma_q(a, x) -> Column:
    """Q(a, x), the upper regularised incomplete gamma function."""
    return F.call_function(
        "try_reflect", F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x)
    ).cast("double")


def student_t_two_sided(t, dof) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    t, dof = _d(t), _d(dof)
    return F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(
        regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5))
    )


def f_upper_tail(f, d1, d2) -> Column:
    """P(F >= f) for the F distribution on (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return F.when(f.isNull() | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double")).otherwise(
        regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
    )


def chi2_upper_tail(x, dof) -> Column:
    """P(X >= x) for chi-square on ``dof`` degrees of freedom; 1 when dof is 0."""
    x, dof = _d(x), _d(dof)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(dof <= 0, F.lit(1.0))
        .when(x <= 0, F.lit(1.0))
        .otherwise(regularized_gamma_q(dof / 2.0, x / 2.0))
    )


def pearson_two_sided(r, n) -> Column:
    """Two-sided p-value of a Pearson r on n pairs; 0 when |r| = 1."""
    r, n = _d(r), _d(n)
    return (
        F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(regularized_beta(F.lit(1.0) - r * r, (n - 2.0) / 2.0, F.lit(0.5)))
    )

"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10**d) / 10**d``.

    Spark's ``round`` and ``bround`` work on the decimal expansion of the double and
    disagree with this scaled rounding on a few values; the scaled form is the
    convention of the survey reports. ``+ 0.0`` turns a ``-0.0`` into ``0.0``.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; a null stays null (unlike ``least``/``greatest``)."""
    x = col_of(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def recode(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Map values through a literal table; unknown values and nulls take ``default``.

    The lookup is an exact, case-sensitive match.
    """
    x = col_of(c)
    lookup = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    hit = F.when(x.isNotNull(), F.try_element_at(lookup, x))
    return hit if default is None else F.coalesce(hit, F.lit(default))


def position_in(c: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of the value in ``labels``; null when absent."""
    return recode(c, {label: i + 1 for i, label in enumerate(labels)})


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def right_closed_bucket(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin (lo, hi] holding the value; null outside every bin."""
    x = col_of(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def effect_size_label(d: str | Column, bands, top: str) -> Column:
    """Band |d| by exclusive upper bounds; null stays null."""
    x = F.abs(col_of(d))
    out = None
    for bound, label in bands:
        out = F.when(x < bound, F.lit(label)) if out is None else out.when(x < bound, F.lit(label))
    return F.when(col_of(d).isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(top)))


def level_from_floor(p: str | Column, levels, default: str) -> Column:
    """First level whose lower bound the value reaches, checked from the highest."""
    x = col_of(p)
    out = None
    for bound, label in levels:
        out = F.when(x >= bound, F.lit(label)) if out is None else out.when(x >= bound, F.lit(label))
    return out.otherwise(F.lit(default))


def exact_mean(c: str | Column, scale: int | None = None) -> Column:
    """Mean that skips nulls; null when there are no values.

    For a column that usually has ``scale`` decimals the sum is taken as a decimal
    of ten or more, so longer values keep their digits and the result does not
    depend on summation order across partitions.
    Integer columns sum exactly as longs.
    """
    x = col_of(c)
    if scale is not None:
        total = F.sum(x.cast(f"decimal(28,{max(scale, 10)})")).cast("double")
    else:
        total = F.sum(x).cast("double")
    return F.try_divide(total, F.count(x).cast("double"))


def pct_string(c: str | Column, digits: int = 1) -> Column:
    """Format a percentage with exactly ``digits`` decimals and a trailing '%'."""
    x = round_half_even(col_of(c), digits)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_string(f"%.{digits}f", x), F.lit("%"))
    )

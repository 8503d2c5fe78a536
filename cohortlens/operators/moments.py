"""Mergeable moments: what reports need of many rows, added up in one pass.

``collect_moments`` reduces rows to a small table for each wanted set of keys. It holds
the number of rows and, for every value column, how many values there are, their sum
and the sum of their squares. Such a table merges into coarser groups, so the operators
of this package take it in place of the rows; the functions below read either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import exact_mean
from cohortlens.sources.storage import checkpointed

ROWS = "_rows"


def collect_moments(
    rows: DataFrame, sets: Sequence[Sequence[str]], scales: Mapping[str, int | None], squared: Sequence[str] = ()
) -> dict[tuple[str, ...], DataFrame]:
    """Moments of the columns in ``scales`` for each set of keys, from one scan of ``rows``.

    A column with a scale has that many decimals as a rule and is summed exactly; others
    are summed as they are. Sums of squares are kept for ``squared``.
    The keys of a set should have few combinations. The result is written once.
    """
    keys = list(dict.fromkeys(key for own in sets for key in own))
    sums, exact = [], []
    for column, scale in scales.items():
        sums.append(F.count(column).alias(f"{column}__n"))
        if scale is None:
            sums.append(F.sum(column).alias(f"{column}__sum"))
            continue
        # Whole steps of the scale add up fast as longs; what is left is mostly nothing.
        steps = F.rint(F.col(column) * 10**scale)
        sums += [F.sum(steps.cast("long")).alias(f"{column}__steps"),
                 F.sum(F.col(column) - steps / 10**scale).alias(f"{column}__rest")]
        total = F.col(f"{column}__steps").cast("decimal(27,0)") * F.lit(10**-scale).cast("decimal(10,10)")
        exact.append((total + F.col(f"{column}__rest").cast("decimal(28,10)")).alias(f"{column}__sum"))
    sums += [F.sum(F.col(c).cast("double") * F.col(c)).alias(f"{c}__squares") for c in squared]
    together = checkpointed(rows.groupingSets([list(own) for own in sets], *keys).agg(
        F.grouping_id(*keys).alias("_set"), F.count(F.lit(1)).alias(ROWS), *sums
    ).select("*", *exact))
    moments = [c for c in together.columns if c not in keys and not c.endswith(("__steps", "__rest")) and c != "_set"]
    found = {}
    for own in sets:
        number = int("".join("0" if key in own else "1" for key in keys), 2)
        # In one partition, what reads this small table needs no further exchange.
        found[tuple(own)] = together.where(F.col("_set") == number).select(*own, *moments).coalesce(1)
    return found


def is_merged(df: DataFrame) -> bool:
    return ROWS in df.columns


def _total(name: str, where: Column | None) -> Column:
    return F.sum(F.col(name) if where is None else F.when(where, F.col(name)))


def _values(column: str, where: Column | None) -> Column:
    return F.col(column) if where is None else F.when(where, F.col(column))


def count_rows(df: DataFrame) -> Column:
    return F.coalesce(_total(ROWS, None), F.lit(0)) if is_merged(df) else F.count(F.lit(1))


def count_values(df: DataFrame, column: str, where: Column | None = None) -> Column:
    if is_merged(df):
        return F.coalesce(_total(f"{column}__n", where), F.lit(0))
    return F.count(_values(column, where))


def mean(df: DataFrame, column: str, where: Column | None = None, scale: int | None = None) -> Column:
    """Mean of the values that there are; null if there are none."""
    if is_merged(df):
        return F.try_divide(_total(f"{column}__sum", where).cast("double"), _total(f"{column}__n", where).cast("double"))
    return exact_mean(_values(column, where), scale)


def variance(df: DataFrame, column: str, where: Column | None = None, sample: bool = True) -> Column:
    """Variance of a sample (null for fewer than two values) or of the values themselves."""
    if not is_merged(df):
        return (F.var_samp if sample else F.var_pop)(_values(column, where).cast("double"))
    n = _total(f"{column}__n", where).cast("double")
    middle = _total(f"{column}__sum", where).cast("double") / n
    return F.when(n > int(sample), F.greatest(
        (_total(f"{column}__squares", where) - n * middle * middle) / F.nullif(n - int(sample), F.lit(0.0)), F.lit(0.0)))

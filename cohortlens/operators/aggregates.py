"""Grouped measures, contingency tables, histograms and grids.

Every aggregate here is algebraic (counts and sums), so Spark combines map-side
before the shuffle: a hot key costs one partial row per task, not a skewed
reducer. Results are small tables keyed by low-cardinality labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import col_of, exact_mean, round_half_even
from cohortlens.operators.moments import count_rows, count_values, mean


def grouped_means(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    scales: Mapping[str, int] | None = None,
    digits: int | None = None,
    count_name: str | None = None,
    count_of: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Means of ``measures`` (output name -> column) per group of non-null ``keys``.

    ``df`` holds rows or their moments. A mean skips nulls and is null for a group
    without values. ``count_name`` adds
    a row count (of non-null ``count_of`` values when given). ``digits`` rounds the
    means half to even.
    """
    scales = scales or {}
    data = df
    for k in keys:
        data = data.where(F.col(k).isNotNull())
    aggs = []
    if count_name:
        counted = count_values(df, count_of) if count_of else count_rows(df)
        aggs.append(counted.cast("long").alias(count_name))
    for name, column in measures.items():
        m = mean(df, column, scale=scales.get(column))
        aggs.append((round_half_even(m, digits) if digits is not None else m).alias(name))
    aggs.extend(extra)
    return data.groupBy(*keys).agg(*aggs) if keys else data.agg(*aggs)


def contingency(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Counts for every pair of observed row and column values; absent pairs count 0.

    ``df`` holds rows or their moments. Rows with a null in either column are left out.
    The grid is generated from the observed labels of the two columns, so its size is
    rows x columns of the table.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(row, col).agg(count_rows(df).alias(count_name))
    return fill_grid(counts, row, col, count_name)


def fill_grid(counts: DataFrame, row: str, col: str, count_name: str) -> DataFrame:
    """Complete a table of observed (row, col, count) cells with 0 for absent pairs."""
    return _all_cells(counts, row, col, F.col(row), count_name).select(
        row, col, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def _all_cells(cells: DataFrame, row: str, col: str, row_label: Column, value: str) -> DataFrame:
    """Every observed row label with every observed column label, and the cell's value or null.

    The table is folded into one map and unfolded from it, so its input is read once.
    """
    folded = cells.agg(
        F.collect_set(row_label).alias("_rows"), F.collect_set(col).alias("_cols"),
        F.map_from_entries(F.collect_list(F.struct(F.struct(row, col), value))).alias("_cells"),
    )
    grid = folded.select(F.explode("_rows").alias(row), "_cols", "_cells").select(
        row, F.explode("_cols").alias(col), "_cells")
    return grid.select(row, col, F.try_element_at("_cells", F.struct(row, col)).alias(value))


def equal_width_histogram(
    df: DataFrame, column: str, bins: int, lo: float, hi: float
) -> DataFrame:
    """Counts in ``bins`` equal-width bins [start, end) over [lo, hi], the last bin closed.

    Every bin is present, with 0 when empty; values outside [lo, hi] are not counted.
    """
    width = (hi - lo) / bins
    x = F.col(column)
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counted = (
        df.where(x.isNotNull() & (x >= lo) & (x <= hi))
        .select(b.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most ``bins`` rows: fold them into one map and unfold every bin from it.
    as_map = counted.agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_m"))
    all_bins = as_map.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_m")
    return all_bins.select(
        "bin",
        ((F.col("bin") - 1) * F.lit(width) + F.lit(lo)).alias("bin_start"),
        (F.col("bin") * F.lit(width) + F.lit(lo)).alias("bin_end"),
        F.coalesce(F.col("_m")[F.col("bin")], F.lit(0)).cast("long").alias("n"),
    )


def grid_means(
    df: DataFrame,
    row: str,
    col: str,
    value: str | Column,
    name: str,
    scale: float = 1.0,
    row_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Mean of ``value`` for every (row, col) cell of the observed labels.

    The grid is every observed row label (restricted to ``row_labels`` when given)
    crossed with every observed column label; a cell without rows has a null mean.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    v = col_of(value)
    cells = kept.groupBy(row, col).agg(
        (exact_mean(v) * F.lit(scale)).alias(name)
    )
    row_label = F.col(row) if row_labels is None else F.when(F.col(row).isin(list(row_labels)), F.col(row))
    return _all_cells(cells, row, col, row_label, name)

"""Exact and approximate quantiles of several numeric columns at once.

``exact_quantiles`` reads its input twice and never gathers or shuffles a column. The
first pass is an aggregate of mergeable sketches (``value_brackets``), which can share
its scan with other aggregates; it gives two values that surely lie around each
wanted rank. They are a few numbers, known before the second pass is planned. That pass counts each distinct value between them, and only the
number of all others. Rows whose columns all fall alike are counted as one before their
columns are taken apart. Values held by many rows cost one row per task. Quantiles
interpolate linearly between the order statistics at position ``(n - 1) * q``, like
NumPy's default.

``approx_quantiles`` takes the sketch's own answer, also by groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.operators.ranking import range_bucket, running_total

APPROX_ACCURACY = 10_000  # relative rank error 1e-4
BRACKET_MARGIN = 2 / APPROX_ACCURACY  # twice the sketch's error
BRACKET_PARTS = 256  # tasks that can share the values of one bracket


def valid_number(column: str) -> Column:
    """A column as double, null instead of NaN."""
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x), x)


def value_brackets(columns: Sequence[str], probs: Sequence[float]) -> Column:
    """Aggregate for ``exact_quantiles``: for each column its number ``n`` of values and
    ``edges``, a lower and an upper bound of each quantile. ``probs`` must ascend.

    Columns of few values have their minimum and maximum as bounds.
    """
    points = [min(max(q + side * BRACKET_MARGIN, 0.0), 1.0) for q in probs for side in (-1, 1)]
    found = []
    for x in map(valid_number, columns):
        edges = F.when(F.count(x) < APPROX_ACCURACY, F.array(*[F.min(x), F.max(x)] * len(probs)))
        edges = edges.otherwise(F.percentile_approx(x, points, APPROX_ACCURACY))
        found.append(F.struct(F.count(x).alias("n"), edges.alias("edges")))
    return F.array(*found)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], brackets: Sequence[Row]) -> DataFrame:
    """(column_name, quantiles) for each column with values; ``quantiles`` has one for each of ``probs``.

    ``brackets`` is the result of ``value_brackets`` over the same rows.
    """
    numbers, places, placed = {}, {}, []
    for i, (name, bracket) in enumerate(zip(columns, brackets)):
        if not bracket.n:
            continue
        x, numbers[f"number_{i}"] = F.col(f"number_{i}"), valid_number(name)
        bucket, value = F.lit(2 * len(probs) * BRACKET_PARTS), F.lit(None).cast("double")
        for k in reversed(range(len(probs))):
            low, high = bracket.edges[2 * k : 2 * k + 2]
            if k and high == bracket.edges[2 * k - 1]:
                continue  # all values up to here fall into an earlier bracket
            part = range_bucket(x, F.lit(low), F.lit(high), BRACKET_PARTS) if low < high else 0
            before, inside = x < low, x <= high
            bucket = F.when(before, 2 * k * BRACKET_PARTS).when(inside, (2 * k + 1) * BRACKET_PARTS + part).otherwise(bucket)
            value = F.when(before, None).when(inside, x).otherwise(value)
        places |= {f"bucket_{i}": F.when(x.isNotNull(), bucket), f"value_{i}": value}
        placed.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(bracket.n).cast("long").alias("n"),
            F.col(f"bucket_{i}").alias("bucket"), F.col(f"value_{i}").alias("value"),
        ))
    if not placed:
        return df.sparkSession.createDataFrame([], "column_name string, quantiles array<double>")
    keys = ["column_name", "n"]
    # Numbers get columns of their own first: spelled out in each comparison, they make code too long to be compiled.
    found = df.select(*[number.alias(key) for key, number in numbers.items()])
    alike = found.select(*[place.alias(key) for key, place in places.items()]).groupBy(*places).agg(F.count("*").alias("rows"))
    counts = alike.select("rows", F.inline(F.array(*placed))).where("bucket IS NOT NULL")
    counts = counts.groupBy(*keys, "bucket", "value").agg(F.sum("rows").alias("rows"))
    ranked = running_total(
        counts, keys, F.col("bucket"), ["value"], weight="rows",
        max_buckets=(2 * len(probs) + 1) * BRACKET_PARTS, max_groups=len(columns),
    )

    def value_at(rank: Column) -> Column:
        value = F.coalesce("value", F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
        return F.max(F.when((F.col("cum_before") <= rank) & (rank < F.col("cum_through")), value))

    found = []
    for q in probs:
        position = (F.col("n") - 1) * F.lit(float(q))
        low, high = value_at(F.floor(position)), value_at(F.ceil(position))
        t = position - F.floor(position)
        found.append(F.when(t >= 0.5, high - (high - low) * (1 - t)).otherwise(low + (high - low) * t))
    return ranked.groupBy(*keys).agg(F.array(*found).alias("quantiles")).drop("n")


def approx_quantiles(
    values: DataFrame,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Quantiles of ``value`` by ``keys`` and ``column_name``, from Spark's mergeable
    percentile sketch (rank error about 1/accuracy)."""
    gk = [*keys, "column_name"]
    sketch = values.groupBy(*gk).agg(
        F.percentile_approx("value", [float(q) for q in probs], accuracy).alias("_qs")
    )
    probs_arr = F.array(*[F.lit(float(q)) for q in probs])
    return sketch.select(*gk, F.posexplode("_qs").alias("_i", "quantile")).select(
        *gk, F.element_at(probs_arr, F.col("_i") + 1).alias("q"), "quantile"
    )

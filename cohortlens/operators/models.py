"""The three candidate risk classifiers as MLlib pipelines, and scoring helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators.split import balanced_weights
from cohortlens.operators.trees import BoostedTreesModel, ForestModel, boosted_trees, forests, parts_of, split_points
from cohortlens.sources.storage import checkpointed

VECTOR = "features_vector"
#: A fit runs hundreds of short jobs: with fewer profiles a task costs more to start than it
#: computes, and with more it holds too much in memory.
PROFILES_PER_TASK = 25_000, 500_000


def profiles_of(rows: DataFrame, *keys: str, features: Sequence[str] = P.FEATURE_COLUMNS) -> DataFrame:
    """Distinct combinations of features, label and ``keys`` with their number of rows, ``n``.

    Features take few values, so the number of profiles stops growing long before that
    of the rows. Models are fitted to profiles, which count as often as they occur.
    """
    return rows.groupBy(*features, "label", *keys).agg(F.count(F.lit(1)).alias("n"))


def merged_profiles(profiles: DataFrame, features: Sequence[str] = P.FEATURE_COLUMNS, fits_at_once: int = 1,
                    subsets: Mapping[str, Column] | None = None) -> DataFrame:
    """Profiles that only further keys, such as the fold, told apart, made one again and stored for a fit.

    ``fits_at_once`` fits share the cores, so each gets its part of them as tasks. Profiles are
    sorted, so that a fit draws the same samples in every run. With ``subsets``, there is a
    number of rows for each of them in place of ``n``.
    """
    keys = [*features, "label"]
    most, least = (-(-profiles.count() // size) for size in PROFILES_PER_TASK)
    cores = profiles.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(most, cores // fits_at_once), least, 1)
    counts = {"n": F.lit(True)} if subsets is None else subsets
    merged = profiles.repartition(tasks, *keys).groupBy(*keys).agg(*[
        F.sum(F.when(chosen, F.col("n")).otherwise(0)).alias(name) for name, chosen in counts.items()
    ])
    return checkpointed(merged.sortWithinPartitions(*keys))


def side_by_side(jobs: Sequence[Callable[[], Any]], at_once: int = 8) -> list:
    """Results of independent jobs, which Spark schedules together; at most ``at_once`` run at a time."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


def _deviations(profiles: DataFrame, features: Sequence[str]) -> list[float]:
    """Sample standard deviation of each feature over the rows that the profiles stand for."""
    n = F.sum("n").cast("double")
    squares = [F.sum(F.col("n") * F.col(c) * F.col(c)) - F.pow(F.sum(F.col("n") * F.col(c)), 2) / n for c in features]
    row = profiles.agg(*[F.sqrt(F.greatest(F.try_divide(x, n - 1), F.lit(0.0))) for x in squares]).first()
    return [value or 0.0 for value in row]


def fit_candidate(name: str, profiles: DataFrame, features: Sequence[str] = P.FEATURE_COLUMNS) -> PipelineModel:
    """Fit one candidate to the rows that ``profiles`` (``n`` rows each) stand for."""
    return fit_to_each(name, profiles, [F.lit(True)], features)[0]


def fit_to_each(name: str, profiles: DataFrame, subsets: Sequence[Column],
                features: Sequence[str] = P.FEATURE_COLUMNS) -> list[PipelineModel]:
    """One candidate fitted to each of several subsets of ``profiles``, which may overlap.

    Trees of all subsets grow together, level by level, and regressions run side by side.
    Trees keep up to 128 bins per feature, so every distinct sleep value stays a split point.
    """
    if name not in P.CANDIDATES:
        raise ValueError(f"unknown candidate {name!r}")
    counts = {f"n_{i}": chosen for i, chosen in enumerate(subsets)}
    if name == "logistic_regression":
        merged = merged_profiles(profiles, features, len(subsets), counts)
        chosen = [merged.where(F.col(n) > 0).select(*features, "label", F.col(n).alias("n")) for n in counts]
        return side_by_side([partial(_fit_regression, rows, features) for rows in chosen])
    merged = merged_profiles(profiles, features, subsets=counts)
    points = split_points(merged, features, P.TREE_MAX_BINS)
    parts, sizes = parts_of(merged, features, list(counts), points), np.array([len(x) + 1 for x in points])
    if name == "random_forest":
        grown = forests(parts, sizes, len(subsets), P.FOREST_TREES, P.FOREST_DEPTH, int(P.FOREST_FEATURES_PER_SPLIT), P.MODEL_SEED)
        kind = ForestModel
    else:
        grown = boosted_trees(parts, sizes, len(subsets), P.BOOSTING_STAGES, P.BOOSTING_DEPTH, P.BOOSTING_STEP)
        kind = BoostedTreesModel
    parts.unpersist()
    return [PipelineModel([kind.of(trees, features, points)]) for trees in grown]


def _fit_regression(profiles: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Features are divided by their standard deviation, then get an L2 penalty matching
    inverse strength C on the summed log-loss: with row weights summing to the number of
    rows, regParam = 1 / (C * rows)."""
    rows = profiles.agg(F.sum("n")).first()[0] or 1
    factors = [1.0 / x if x else 0.0 for x in _deviations(profiles, features)]
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid="keep"),
        ElementwiseProduct(inputCol=VECTOR, outputCol="scaled_features", scalingVec=Vectors.dense(factors)),
        LogisticRegression(
            featuresCol="scaled_features", labelCol="label", weightCol="weight",
            regParam=1.0 / (P.LOGISTIC_C * rows), elasticNetParam=0.0,
            standardization=False, maxIter=P.LOGISTIC_MAX_ITER,
        ),
    ]).fit(balanced_weights(profiles, "label", count="n"))


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("record_id", "label")) -> DataFrame:
    """(keep..., probability of class 1, prediction = probability > 0.5)."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)
    )


def feature_importances(model: PipelineModel, features: Sequence[str] = P.FEATURE_COLUMNS) -> list[tuple[str, float]]:
    """Impurity importances (normalised to sum 1) for trees; |coefficient| on the
    standardised features for logistic regression."""
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        values = last.featureImportances.toArray().tolist()
        total = sum(values)
        values = [v / total for v in values] if total > 0 else values
    elif hasattr(last, "coefficients"):
        values = [abs(v) for v in last.coefficients.toArray().tolist()]
    else:
        values = [0.0] * len(features)
    return list(zip(features, [float(v) for v in values]))


def candidate_name(model: PipelineModel) -> str:
    last = model.stages[-1].__class__.__name__
    return {
        "LogisticRegressionModel": "logistic_regression",
        "RandomForestClassificationModel": "random_forest",
        "GBTClassificationModel": "gradient_boosting",
        "ForestModel": "random_forest",
        "BoostedTreesModel": "gradient_boosting",
    }[last]

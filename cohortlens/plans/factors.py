"""Risk factors compared with all others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import flag
from cohortlens.operators.features import encode_features
from cohortlens.plans.unified import unified_table

#: Each factor, and which rows of the encoded features have it.
FACTORS = {
    "is_youth": "is_youth = 1",
    "sleep_deprived": "sleep_deprived = 1",
    "low_activity": "low_activity = 1",
    "socially_isolated": "socially_isolated = 1",
    "anxiety_diagnosis": "anxiety_diagnosis = 1",
    "depression_diagnosis": "depression_diagnosis = 1",
    "female": "gender_encoded = 1",
    "other_gender": "gender_encoded = 2",
    "canada": "country = 'Canada'",
    "pakistan": "country = 'Pakistan'",
}
NORMAL_95 = 1.959964


def log_odds(x: np.ndarray, high: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray] | None:
    """Effects and standard errors of a logistic regression without penalty, by Newton's method.

    Row i of ``x`` stands for ``n[i]`` people, of whom ``high[i]`` are at high risk. None
    if there is no single finite maximum: a factor follows from others, or some factors
    tell risk without error, so that the effects grow without end.
    """
    if not len(x) or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    effects = np.zeros(x.shape[1])
    for _ in range(rounds):
        expected = 1 / (1 + np.exp(-x @ effects))
        information = (x * (n * expected * (1 - expected))[:, None]).T @ x
        if not np.isfinite(information).all() or np.linalg.cond(information) > 1e13:
            return None
        step = np.linalg.solve(information, x.T @ (high - n * expected))
        # A full step can overshoot where the start is far off.
        effects = effects + step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-10:
            return effects, np.sqrt(np.diag(np.linalg.inv(information)))
    return None


def factor_odds(features: DataFrame) -> DataFrame:
    """One row per factor: people who have it, and its odds ratio with a 95 % interval.

    People are first counted by the factors that they have, of which there are at most a
    few hundred combinations; the model is fitted to these counts.
    """
    counts = features.select("label", *[flag(F.expr(has)).alias(name) for name, has in FACTORS.items()]).groupBy(*FACTORS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("high")
    ).orderBy(*FACTORS).toArrow()
    n, high = (counts[name].to_numpy().astype(float) for name in ("n", "high"))
    x = np.column_stack([np.ones(len(n)), *(counts[name].to_numpy() for name in FACTORS)]).astype(float)
    found = log_odds(x, high, n)
    rows = []
    for k, name in enumerate(FACTORS, 1):
        people = int(n @ x[:, k])
        if found is None:
            rows.append((name, people, None, None, None, None))
            continue
        effect, error = float(found[0][k]), float(found[1][k])
        limits = [float(np.exp(effect + side * NORMAL_95 * error)) for side in (-1, 1)]
        rows.append((name, people, float(np.exp(effect)), error, *limits))
    return features.sparkSession.createDataFrame(
        rows, "factor string, people long, odds_ratio double, std_error double, ci_low double, ci_high double"
    )


def risk_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each risk factor goes with high risk when all others are held equal."""
    return factor_odds(encode_features(unified_table(spark, data_dir), keep=("country",)))

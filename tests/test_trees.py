import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import trees as T
from cohortlens.operators.models import fit_to_each, score


def _profiles(spark, rows=600):
    """Made-up profiles in which the label mostly follows x > 3 and, for those, y."""
    rnd = np.random.default_rng(5)
    x, y, z = rnd.integers(0, 8, rows), rnd.integers(0, 3, rows), rnd.integers(0, 40, rows) / 4
    label = ((x > 3) & (y > 0)) ^ (rnd.random(rows) < 0.1)
    data = [(float(a), int(b), float(c), int(d), int(n)) for a, b, c, d, n in zip(x, y, z, label, rnd.integers(1, 4, rows))]
    return spark.createDataFrame(data, "x double, y int, z double, label int, n long")


def test_best_split_matches_a_search_over_all_splits(spark):
    rows = _profiles(spark).toPandas()
    features = ["x", "y", "z"]
    values = [np.unique(rows[c]) for c in features]
    sizes, target = np.array([len(v) for v in values]), 2.0 * rows.label - 1
    sums = np.concatenate([
        [np.bincount(np.searchsorted(v, rows[c]), w, len(v)) for w in (rows.n, rows.n * target)] for c, v in zip(features, values)
    ], axis=1)
    feature, cut, gain, left, right = T.best_splits(np.array([[0, 1, 2]]), sizes, sums)

    def squares(part):
        mean = np.average(target[part], weights=rows.n[part])
        return (rows.n[part] * (target[part] - mean) ** 2).sum()

    tried = {(i, k): squares(rows[c] == rows[c]) - squares(rows[c] <= v) - squares(rows[c] > v)
             for i, (c, vs) in enumerate(zip(features, values)) for k, v in enumerate(vs[:-1])}
    best = max(tried, key=tried.get)
    assert (feature[0], cut[0]) == best and gain[0] == pytest.approx(tried[best])
    assert left[0, 0] + right[0, 0] == rows.n.sum()


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_models_fitted_together_are_those_fitted_alone(spark, name):
    profiles = _profiles(spark).withColumn("fold", (F.col("z") * 4).cast("int") % 3).cache()
    subsets = [F.lit(True), F.col("fold") != 1]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("together", "fits of two subsets")
    together = fit_to_each(name, profiles, subsets, ["x", "y", "z"])
    spark.sparkContext.setJobGroup("alone", "fit of one subset")
    alone = fit_to_each(name, profiles, subsets[:1], ["x", "y", "z"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("together")) <= len(jobs.getJobIdsForGroup("alone")) + 2
    for model in (together[0], alone[0]):
        got = score(model, profiles, ("x", "y", "label")).toPandas()
        high = got[(got.x > 3) & (got.y > 0)].probability
        assert high.mean() > 0.75 and got.drop(high.index).probability.mean() < 0.25
    keep = ("x", "y", "z", "label")
    first, second = ([tuple(r) for r in score(m, profiles, keep).collect()] for m in (together[0], alone[0]))
    assert first == second


def test_a_feature_of_many_values_is_split_at_quantiles(spark):
    rows = spark.range(1000).select(F.col("id").cast("double").alias("x"), (F.col("id") % 3).alias("y"))
    many, few = T.split_points(rows, ["x", "y"], 16)
    assert 10 <= len(many) < 16 and list(few) == [0.5, 1.5]

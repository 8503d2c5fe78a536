"""Reports on the risk model, factor odds and the public release; small rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.plans import factors, release, training
from cohortlens.plans.unified import unified_table


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return training.ensure_trained(spark, small_dir)


def test_odds_of_one_factor_by_hand():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    effects, errors = factors.log_odds(x, np.array([20.0, 30.0]), np.array([100.0, 60.0]))
    assert np.exp(effects[1]) == pytest.approx((30 / 30) / (20 / 80))
    assert errors[1] == pytest.approx((1 / 20 + 1 / 80 + 1 / 30 + 1 / 30) ** 0.5)
    assert factors.log_odds(x, np.array([0.0, 60.0]), np.array([100.0, 60.0])) is None
    assert factors.log_odds(np.ones((2, 2)), np.array([1.0, 2.0]), np.array([5.0, 5.0])) is None


def test_risk_factor_odds(spark, mid_dir, small_dir):
    rows = {r.factor: r for r in factors.risk_factor_odds(spark, mid_dir).collect()}
    assert list(rows) == list(factors.FACTORS)
    for r in rows.values():
        assert r.ci_low * r.ci_high == pytest.approx(r.odds_ratio ** 2)
    assert rows["depression_diagnosis"].odds_ratio > 2
    assert rows["canada"].people == unified_table(spark, mid_dir).where("country = 'Canada'").count()


def test_release_follows_its_steps(spark):
    draw = np.random.default_rng(5)
    rows = [
        (int(draw.integers(0, 150)), int(draw.choice([2020, 2021])), "USA", str(draw.choice(["R1", "R2", "R3", "R4"])),
         str(draw.choice(["18-24", "65+"])), [None, "Male", "Female", " Female "][draw.integers(0, 4)], "a")
        for _ in range(170)
    ]
    rows += rows[:40]
    base = spark.createDataFrame(
        rows, "record_id long, year int, country string, region string, age_group string, gender string, source string")
    full = base.select("*", *[F.lit(None).alias(c) for c in P.UNIFIED_COLUMNS if c not in base.columns])
    place = {"year": 0, "region": 2, "age_group": 3, "gender": 4}
    current = [(row[0], list(row[1:6])) for row in rows]

    def small():
        people = {}
        for person, group in current:
            people.setdefault(tuple(group), set()).add(person)
        return {group for group, own in people.items() if len(own) < 5}

    for column in ("region", "gender", "age_group", "year"):
        few = small()
        for _, group in current:
            if tuple(group) in few:
                group[place[column]] = None
    few = small()
    expected = sorted((str(group) for _, group in current if tuple(group) not in few))
    found = release.hide_small_groups(full).select(*release.GROUP).collect()
    assert sorted(str(list(row)) for row in found) == expected
    assert any(row.region is None for row in found) and any(row.region for row in found)


def test_release_replaces_the_earlier_one(spark, small_dir, tmp_path):
    found = release.public_release_table(spark, small_dir, out_dir=str(tmp_path))
    assert found.columns == release.RELEASED
    assert found.groupBy(*release.GROUP).count().where("count < 5").count() == 0


def test_release_shuffles_no_rows_of_large_groups(spark, monkeypatch):
    base = spark.range(400).select(
        F.lit("S").alias("source"), F.col("id").alias("record_id"), F.lit(2020).alias("year"), F.lit("C").alias("country"),
        F.when(F.col("id") < 390, "R").otherwise(F.col("id").cast("string")).alias("region"), F.lit("A").alias("age_group"),
        F.when(F.col("id") % 2 == 0, "F").alias("gender"))
    full = base.select("*", *[F.lit(0).alias(c) for c in P.UNIFIED_COLUMNS if c not in base.columns])
    joins, found = [], []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for sent in (release.GROUPS_SENT, 0):
            monkeypatch.setattr(release, "GROUPS_SENT", sent)
            released = release.hide_small_groups(full)
            joins.append("BroadcastHashJoin" in released._jdf.queryExecution().executedPlan().toString())
            found.append(sorted(map(str, released.collect())))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joins == [True, False]
    assert found[0] == found[1] and len(found[0]) == 400

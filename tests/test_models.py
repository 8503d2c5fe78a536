import functools
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators.metrics import classification_report, confusion_matrix, roc_auc, summary_metrics
from cohortlens.operators.split import balanced_weights, stratified_split
from cohortlens.plans import training
from oracle import assert_same_rows, run_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", [
    ("encode_features_query", "ENCODE_FEATURES_SQL"),
    ("median_impute_query", "MEDIAN_IMPUTE_SQL"),
    ("feature_matrix", "FEATURE_MATRIX_SQL"),
    ("class_balance", "CLASS_BALANCE_SQL"),
])
def test_features_match_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(getattr(training, name)(spark, d), run_sql(d, getattr(training, sql)), atol=1e-9)


def test_profile_encoding_by_hand(spark):
    from cohortlens.operators.features import encode_features

    # Profiles made up for the test, including badly cased and missing answers.
    rows = [
        (1, "18-24", "Female", "USA", 5.0, 1, 1, 0, 0, "Rarely", 1),
        (2, "18-24", "Female", "USA", 4.5, 0, 1, 1, 0, "Never", 1),
        (3, "25-34", "Male", "Canada", 8.0, 5, 0, 0, 0, "Always", 0),
        (4, "16-17", "Female", "Canada", 5.5, 2, 1, 0, 1, "Sometimes", 1),
        (5, "11-12", "male", "canada", None, None, None, None, None, "sometimes", 0),
    ]
    df = spark.createDataFrame(rows, "record_id long, age_group string, gender string, country string, "
                                     "sleep_hours double, activity_days_per_week int, anxiety_diagnosis int, "
                                     "depression_diagnosis int, sought_help int, social_support string, high_risk int")
    got = {r.record_id: [r[c] for c in P.FEATURE_COLUMNS] for r in encode_features(df).collect()}
    assert got[1] == [21, 1, 0, 1, 5.0, 1, 0, 1, 1, 1, 0, 0, 0, 1, 1, 1, 1]
    assert got[2] == [21, 1, 0, 1, 4.5, 1, 1, 0, 1, 1, 1, 0, 1, 0, 1, 1, 1]
    assert got[3] == [29.5, 0, 1, 0, 8.0, 0, 0, 5, 0, 0, 0, 0, 0, 4, 0, 0, 0]
    assert got[4] == [16.5, 1, 1, 1, 5.5, 1, 0, 2, 0, 1, 0, 1, 0, 2, 0, 0, 1]
    # Unknown or differently cased labels take the defaults; null inputs give 0 flags.
    assert got[5] == [30.0, 2, 0, 0, None, 0, 0, None, 0, None, None, None, 0, 2, 0, 0, 0]


def test_median_impute_by_hand(spark):
    from cohortlens.operators.features import median_impute

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert [r.x for r in median_impute(df, ["x"]).collect()] == [1.0, 2.0, 3.0, 10.0, 2.5]


def _labelled(spark, n_pos, n_neg, copies=0):
    rows = [(i, 1, float(i % 7)) for i in range(n_pos)] + [(n_pos + i, 0, float(i % 5)) for i in range(n_neg)]
    rows += [(0, 1, 0.0)] * copies
    return spark.createDataFrame(rows, "record_id long, label int, x double")


def test_split_quotas_are_exact_and_stable(spark):
    df = _labelled(spark, 137, 863, copies=9)
    a = stratified_split(df, "label", ["record_id", "x", "label"], 42, 0.2, folds=5)
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    n, n1 = 1009, 146
    t = math.ceil(0.2 * n)
    assert counts[(1, "test")] + counts[(0, "test")] == t
    assert counts[(1, "test")] in (math.floor(t * n1 / n), math.floor(t * n1 / n) + 1)
    b = stratified_split(df.repartition(7), "label", ["record_id", "x", "label"], 42, 0.2, folds=5)
    key = ["record_id", "label", "x", "split", "fold"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    c = stratified_split(df, "label", ["record_id", "x", "label"], 7, 0.2)
    assert sorted(map(tuple, a.select("record_id", "split").collect())) != sorted(
        map(tuple, c.select("record_id", "split").collect()))
    # Folds cover every row once and keep each label's share (sizes differ by at most one).
    folds = a.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in folds if r.label == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert a.count() == df.count()


def test_balanced_weights_sum(spark):
    df = _labelled(spark, 30, 70)
    w = balanced_weights(df, "label").groupBy("label").agg(F.sum("weight").alias("s")).collect()
    for r in w:
        assert abs(r.s - 100 / 2) < 1e-9


def test_metrics_by_hand(spark):
    labels = [0, 0, 0, 0, 1, 1, 1]
    probs = [0.1, 0.3, 0.4, 0.6, 0.4, 0.75, 0.9]
    preds = spark.createDataFrame(
        [(lab, p, 1 if p > 0.5 else 0) for lab, p in zip(labels, probs)], "label int, probability double, prediction int")
    cm = {(r.actual, r.predicted): r.n for r in confusion_matrix(preds).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    m = summary_metrics(preds).collect()[0]
    assert round(m.accuracy, 4) == 0.7143 and round(m.f1_macro, 4) == 0.7083 and round(m.f1_weighted, 4) == 0.7143
    assert roc_auc(preds).collect()[0].roc_auc == 0.875
    report = {r.class_name: r for r in classification_report(confusion_matrix(preds)).collect()}
    assert report["macro avg"].support == 7 and report["High Risk"].support == 3


def test_auc_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, probability double")
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert abs(roc_auc(df).collect()[0].roc_auc - wins / (len(pos) * len(neg))) < 1e-12
    assert roc_auc(df.where("label = 1")).collect()[0].roc_auc is None


def test_a_fit_reads_each_profile_once_in_few_tasks(spark, small_dir):
    from cohortlens.operators.models import fit_candidate, merged_profiles, profiles_of, score

    rows = training.imputed_rows(spark, small_dir).withColumn("fold", F.col("record_id") % 5).cache()
    whole, by_fold = profiles_of(rows), profiles_of(rows, "fold").repartition(40)
    merged = merged_profiles(by_fold)
    assert merged.count() == whole.count() < by_fold.count()
    assert merged.agg(F.sum("n")).first()[0] == rows.count()
    assert merged.rdd.getNumPartitions() == 1
    # Samples are drawn from the merged profiles, so how they came does not change the model.
    first, second = (
        {(r.record_id, r.probability) for r in score(fit_candidate("random_forest", p), rows.limit(500)).collect()}
        for p in (whole, by_fold)
    )
    assert first == second


def test_training_job_laws(spark, small_dir):
    board = {r.model: r for r in training.train_and_select_model(spark, small_dir).collect()}
    assert set(board) == set(P.CANDIDATES)
    assert sum(r.selected for r in board.values()) == 1
    best = max(board.values(), key=lambda r: (r.roc_auc, -r.position))
    assert best.selected
    for r in board.values():
        for m in ["accuracy", "f1_macro", "f1_weighted", "roc_auc", "cv_f1_mean"]:
            assert 0 <= r[m] <= 1
        assert r.roc_auc >= 0.85
    run = training.latest_run(spark, small_dir)
    assert run is not None
    cm = training.confusion_matrix_query(spark, small_dir).collect()
    split = training.stratified_split_query(spark, small_dir)
    test_counts = {r.label: r["count"] for r in split.where("split = 'test'").groupBy("label").count().collect()}
    assert sum(r.n for r in cm) == sum(test_counts.values())
    for lab, n in test_counts.items():
        assert sum(r.n for r in cm if r.actual == lab) == n
    imp = training.feature_importance(spark, small_dir).collect()
    assert [r["rank"] for r in imp] == list(range(1, 18))
    if best.model != "logistic_regression":
        assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    meta = training.run_metadata(spark, small_dir).collect()[0]
    assert meta.best_model == best.model and meta.n_features == 17
    assert meta.all_model_metrics[meta.best_model] == meta.best_model_metrics
    ev = training.evaluate_saved_model(spark, small_dir).collect()[0]
    assert round(ev.roc_auc, 4) == best.roc_auc and round(ev.accuracy, 4) == best.accuracy
    rt = training.model_roundtrip(spark, small_dir).where("probability_before != probability_after").count()
    assert rt == 0
    scored = training.score_profiles(spark, small_dir)
    assert scored.count() == spark.read.parquet(f"{small_dir}/score_requests.parquet").count()
    bad = scored.where(
        (F.col("probability") < 0) | (F.col("probability") > 1)
        | ((F.col("risk_level") == "Critical") & (F.col("probability") < 0.7499))
    ).count()
    assert bad == 0


def test_reports_follow_the_survey_files(spark, small_dir, tmp_path, monkeypatch):
    one = functools.partial(training.train_and_select_model, candidates=("logistic_regression",))
    monkeypatch.setattr(training, "train_and_select_model", one)
    names = ("adult_survey", "school_survey_ca", "school_survey_pk")
    for name in names:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first = training.ensure_trained(spark, str(tmp_path))
    assert training.ensure_trained(spark, str(tmp_path)) == first
    spark.read.parquet(f"{small_dir}/adult_survey.parquet").write.mode("append").parquet(f"{tmp_path}/adult_survey.parquet")
    cells = training.confusion_matrix_query(spark, str(tmp_path)).collect()
    tests = training.stratified_split_query(spark, str(tmp_path)).where("split = 'test'").count()
    assert sum(cell.n for cell in cells) == tests


def test_dashboard_scoring_differs_only_for_the_youngest(spark, small_dir):
    train = {r.request_id: (r.probability, r.risk_level) for r in training.score_profiles(spark, small_dir).collect()}
    dash = training.score_profiles_dashboard(spark, small_dir)
    ages = {r.request_id: r.age_group for r in
            spark.read.parquet(f"{small_dir}/score_requests.parquet").select("request_id", "age_group").collect()}
    rows = dash.collect()
    assert len(rows) == training.score_profiles(spark, small_dir).count()
    for r in rows:
        if ages[r.request_id] != "11-12":
            assert (r.probability, r.risk_level) == train[r.request_id]


def test_report_of_the_saved_model(spark, small_dir):
    report = {(r.section, r.item, r.measure): r.value for r in training.train_and_report(spark, small_dir).collect()}
    assert len(report) == 35
    cell = {(a, p): report["confusion_matrix", f"actual {a}", f"predicted {p}"] for a in (0, 1) for p in (0, 1)}
    assert report["overall", "test", "accuracy"] == (cell[0, 0] + cell[1, 1]) / sum(cell.values())
    assert report["classes", "macro avg", "support"] == sum(cell.values())
    folds = [report["folds", str(i), "f1_macro"] for i in range(1, 6)]
    assert report["folds", "mean", "f1_macro"] == pytest.approx(sum(folds) / 5)
    for i in "123":
        assert report["examples", i, "high_risk"] == (report["examples", i, "probability"] > 0.5)


def test_using_a_model_before_training_fails(spark, tmp_path):
    for use in (training.evaluate_saved_model, training.saved_model_report, training.score_profiles):
        with pytest.raises(FileNotFoundError):
            use(spark, str(tmp_path))


def test_loading_an_absent_model_fails(spark):
    with pytest.raises(FileNotFoundError):
        training.load_model(spark, tempfile.mkdtemp(prefix="no-model-") + "/missing")


def test_positions_cover_each_label_once_with_a_large_copy_group(spark):
    from cohortlens.operators.split import label_positions

    # A third of the rows are copies of one row, the rest distinct.
    rows = [(7, 1, 0.5)] * 1500 + [(i, i % 2, float(i % 11)) for i in range(3000)]
    df = spark.createDataFrame(rows, "record_id long, label int, x double").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pos = label_positions(df, "label", ["record_id", "x", "label"], 42)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    largest = pos.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 4500 / 8 * 2  # the copies are dealt over tasks, too
    for lab in (0, 1):
        got = sorted(r.position for r in pos.where(F.col("label") == lab).select("position").collect())
        assert got == list(range(len(got)))
    split = stratified_split(df, "label", ["record_id", "x", "label"], 42, 0.2)
    again = stratified_split(df.repartition(4), "label", ["record_id", "x", "label"], 42, 0.2)
    key = ["record_id", "label", "x", "split"]
    assert sorted(map(tuple, split.select(*key).collect())) == sorted(map(tuple, again.select(*key).collect()))


def test_boosting_is_fitted_before_the_other_candidates(spark, small_dir, monkeypatch, tmp_path):
    fitted = []

    def fit(name, profiles, subsets):
        fitted.append(name)
        if name != "gradient_boosting":
            raise InterruptedError("the order is known")
        return [None] * len(subsets)

    monkeypatch.setattr(training, "fit_to_each", fit)
    with pytest.raises(InterruptedError):
        training.train_and_select_model(spark, small_dir, out_dir=str(tmp_path / "run"))
    assert fitted[0] == "gradient_boosting" and len(fitted) == 3


def test_regressions_of_several_subsets_share_merged_profiles(spark, small_dir, monkeypatch):
    from cohortlens.operators import models

    merged, merge = [], models.merged_profiles
    monkeypatch.setattr(models, "merged_profiles", lambda *args: merged.append(merge(*args)) or merged[-1])
    rows = training.imputed_rows(spark, small_dir).withColumn("fold", F.col("record_id") % 5).cache()
    profiles = models.profiles_of(rows, "fold").cache()
    together = models.fit_to_each("logistic_regression", profiles, [F.lit(True), F.col("fold") != 1])
    assert len(merged) == 1
    alone = models.fit_candidate("logistic_regression", profiles.where("fold != 1"))
    first, second = (m.stages[-1].coefficients.toArray() for m in (together[1], alone))
    assert first == pytest.approx(second, rel=1e-6)

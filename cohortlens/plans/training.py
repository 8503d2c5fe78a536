"""Features, split, training, evaluation and scoring of the risk classifiers.

``train_and_select_model`` is the training job. It fits the three candidates on
the training rows, scores the hold-out rows, cross-validates each candidate on
five stratified folds of all rows, keeps the one with the best hold-out ROC-AUC
and stores, under one run folder: the selected model, every candidate's
hold-out predictions, fold scores, the leaderboard, feature importances and the
run metadata. Report queries (confusion matrix, importances, ...) read that run;
a run counts as present once its completion marker exists.

Every fit is distributed and reads feature profiles with their numbers of
rows, not the rows, so its time follows the variety of the answers. The hold-out model of
a candidate and those of its folds are fitted together (``fit_to_each``), and the driver
collects the few metric values per fit.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.columns import level_from_floor, round_half_even
from cohortlens.operators.features import encode_features, feature_array, fill_missing, median_impute
from cohortlens.operators.metrics import classification_report, confusion_matrix, roc_auc, summary_metrics
from cohortlens.operators.models import (
    candidate_name, feature_importances, fit_candidate, fit_to_each, profiles_of, score, side_by_side,
)
from cohortlens.operators.split import balanced_weights, stratified_split, test_quotas
from cohortlens.plans.unified import over_unified, survey_state, unified_table
from cohortlens.sources.storage import (
    checkpointed, latest, new_version, output_dir, path_exists, publish, read_text, write_text,
)
from cohortlens.sources.tables import read_table

CONTENT = ["record_id", *P.FEATURE_COLUMNS, "label"]
#: Labels that a row keeps beside its features, for reports on groups of people.
GROUPS = ["gender", "country", "age_group"]
METRIC_NAMES = ["accuracy", "f1_macro", "f1_weighted", "roc_auc", "cv_f1_mean", "cv_f1_std"]


# Features and split ------------------------------------------------------------


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_features(unified_table(spark, data_dir))


def imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_impute(feature_rows(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """Imputed features with ``split`` and ``fold``: the input of every fit.

    The split reads its input three times (bucket totals, positions, label
    quotas), so the imputed table is materialised first instead of recomputing
    the median aggregate for each pass.
    """
    u = unified if unified is not None else unified_table(spark, data_dir)
    return split_imputed(median_impute(encode_features(u, keep=("record_id", *GROUPS))))


def split_imputed(imputed: DataFrame) -> DataFrame:
    return stratified_split(checkpointed(imputed), "label", CONTENT, P.SPLIT_SEED, P.TEST_SHARE, folds=P.CV_FOLDS)


def encode_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model features and the label for every unified row."""
    return feature_rows(spark, data_dir)


def median_impute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with missing values replaced by each feature's exact median over all rows."""
    return imputed_rows(spark, data_dir)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, features array<double> in model order, label)."""
    return feature_array(imputed_rows(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label and their share of all rows."""
    counts = imputed_rows(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("label", F.col("n").cast("long").alias("n"), (F.col("n") / total).alias("share")).orderBy("label")


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split with exact per-label test quotas."""
    return split_rows(spark, data_dir).select("record_id", "label", "split")


def balanced_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights n / (k * n_label) for the training rows."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return balanced_weights(train, "label").select("record_id", "label", "weight")


# Fitting and evaluation --------------------------------------------------------


def evaluate(preds: DataFrame, count: str | None = None) -> dict[str, float]:
    m = summary_metrics(preds, count=count).collect()[0].asDict()
    m["roc_auc"] = roc_auc(preds, count=count).collect()[0]["roc_auc"]
    return m


def fold_score(model: PipelineModel, profiles: DataFrame, fold: int) -> float:
    """Macro-F1 on one fold of a model fitted to the others."""
    preds = score(model, profiles.where(F.col("fold") == fold), keep=("label", "n"))
    return float(summary_metrics(preds, count="n").collect()[0]["f1_macro"])


def _mean_std(values: list[float]) -> tuple[float, float]:
    mean = sum(values) / len(values)
    return mean, (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5


def _r4(x):
    return None if x is None else round(x, 4)


def prepared_rows(spark: SparkSession, data_dir: str, unified: DataFrame | None = None) -> DataFrame:
    """The split feature table, materialised once so the 18 fits do not recompute it."""
    return checkpointed(split_rows(spark, data_dir, unified))


def runs_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder holding one sub-folder per training run and their publication markers."""
    return output_dir(spark, data_dir, "model_runs")


def train_and_select_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           candidates=tuple(P.CANDIDATES), unified: DataFrame | None = None,
                           state: str | None = None) -> DataFrame:
    """Training job; returns the leaderboard (one row per candidate).

    ``unified`` is a stored unified table to train on, and ``state`` the state of the
    survey files that it was built from. Without ``out_dir`` the run goes to a new folder under ``runs_dir`` and is
    published when complete, so readers never see a half-written run and a
    failed run leaves the previous one in place.
    """
    base = runs_dir(spark, data_dir)
    out = out_dir or new_version(base)
    state = survey_state(spark, data_dir) if unified is None else state
    data = prepared_rows(spark, data_dir, unified)
    test = data.where(F.col("split") == "test")
    profiles = checkpointed(profiles_of(data, "split", "fold"))

    fitted_to = [F.col("split") == "train", *[F.col("fold") != k for k in range(P.CV_FOLDS)]]

    # Boosting is hundreds of short jobs in a row, each of which would wait for tasks of other fits.
    boosted = {name: fit_to_each(name, profiles, fitted_to) for name in candidates if name == "gradient_boosting"}

    def evaluated(name: str):
        model, *others = boosted.get(name) or fit_to_each(name, profiles, fitted_to)
        preds = checkpointed(score(model, test, keep=("record_id", "label", *GROUPS)).withColumn("model", F.lit(name)))
        folds = side_by_side([partial(fold_score, other, profiles, k) for k, other in enumerate(others)])
        return model, preds, evaluate(preds), folds

    results = side_by_side([partial(evaluated, name) for name in candidates])
    board, models, all_preds, fold_rows = [], {}, None, []
    for position, (name, (model, preds, metrics, folds)) in enumerate(zip(candidates, results), start=1):
        mean, std = _mean_std(folds)
        fold_rows += [(name, k, s) for k, s in enumerate(folds)]
        board.append({
            "model": name, "position": position,
            **{k: _r4(metrics[k]) for k in ["accuracy", "f1_macro", "f1_weighted", "roc_auc"]},
            "cv_f1_mean": _r4(mean), "cv_f1_std": _r4(std),
        })
        models[name] = model
        all_preds = preds if all_preds is None else all_preds.unionByName(preds)
    best = sorted(board, key=lambda r: (-(r["roc_auc"] if r["roc_auc"] is not None else -1), r["position"]))[0]
    for row in board:
        row["selected"] = row is best
    best_model = models[best["model"]]
    importances = sorted(feature_importances(best_model), key=lambda kv: (-kv[1], kv[0]))

    best_model.write().save(f"{out}/model")
    all_preds.write.mode("errorifexists").parquet(f"{out}/predictions")
    spark.createDataFrame(fold_rows, "model string, fold int, f1_macro double").coalesce(1).write.mode(
        "errorifexists").parquet(f"{out}/cv_scores")
    leaderboard = spark.createDataFrame(
        [tuple(r[c] for c in ["model", "position", *METRIC_NAMES, "selected"]) for r in board],
        "model string, position int, accuracy double, f1_macro double, f1_weighted double, roc_auc double, "
        "cv_f1_mean double, cv_f1_std double, selected boolean",
    )
    leaderboard.coalesce(1).write.mode("errorifexists").parquet(f"{out}/leaderboard")
    spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(importances)], "feature string, importance double, rank int"
    ).coalesce(1).write.mode("errorifexists").parquet(f"{out}/importance")

    counts = {r["split"]: r["n"] for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    rate = data.agg(F.avg("label")).collect()[0][0]
    metadata = {
        "model_name": "mental_health_risk_classifier",
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "best_model": best["model"],
        "training_samples": int(counts.get("train", 0)),
        "test_samples": int(counts.get("test", 0)),
        "features": list(P.FEATURE_COLUMNS),
        "n_features": len(P.FEATURE_COLUMNS),
        "target": P.TARGET,
        "class_balance": {"high_risk_rate": _r4(rate)},
        "best_model_metrics": {k: best[k] for k in METRIC_NAMES},
        "all_model_metrics": {r["model"]: {k: r[k] for k in METRIC_NAMES} for r in board},
        "feature_importance": [{"feature": f, "importance": v} for f, v in importances],
    }
    write_text(spark, f"{out}/metadata.json", json.dumps(metadata))
    if state is not None:
        write_text(spark, f"{out}/survey_state.txt", state)
    if out_dir is None:
        publish(spark, base, out)
    return spark.read.parquet(f"{out}/leaderboard")


def latest_run(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the last completed training run, or None."""
    return latest(spark, runs_dir(spark, data_dir))


def ensure_trained(spark: SparkSession, data_dir: str) -> str:
    """The latest run folder of this data folder, training first if there is none or
    the survey files are not those that it was trained on."""
    out = latest_run(spark, data_dir)
    known = f"{out}/survey_state.txt"
    if out is None or not path_exists(spark, known) or read_text(spark, known) != survey_state(spark, data_dir):
        train_and_select_model(spark, data_dir)
        out = latest_run(spark, data_dir)
    return out


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model; an absent location is an error, not an empty result."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def saved_run(spark: SparkSession, data_dir: str) -> str:
    """The latest run folder of this data folder; without one there is no model to use."""
    out = latest_run(spark, data_dir)
    if out is None:
        raise FileNotFoundError(f"no saved model for {data_dir}; run train_and_select_model first")
    return out


# Queries reading the training run ------------------------------------------------


def _stored_predictions(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out}/predictions").where(F.col("model") == name).select(
        "record_id", "label", "probability", "prediction", *GROUPS)


def _fit_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data = prepared_rows(spark, data_dir)
    model = fit_candidate(name, checkpointed(profiles_of(data.where(F.col("split") == "train"))))
    return score(model, data.where(F.col("split") == "test"))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the standardised, class-weighted L2 logistic regression."""
    return _fit_query(spark, data_dir, "logistic_regression")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the class-weighted random forest (100 trees, depth 8)."""
    return _fit_query(spark, data_dir, "random_forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of gradient-boosted trees (100 stages, depth 4, rate 0.1)."""
    return _fit_query(spark, data_dir, "gradient_boosting")


def _selected(spark: SparkSession, out: str) -> str:
    return spark.read.parquet(f"{out}/leaderboard").where("selected").collect()[0]["model"]


def selected_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ensure_trained(spark, data_dir)
    return _stored_predictions(spark, out, _selected(spark, out))


def confusion_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out confusion matrix (actual x predicted) of the selected model."""
    return confusion_matrix(selected_predictions(spark, data_dir))


def classification_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the selected model, with averages."""
    return classification_report(confusion_matrix(selected_predictions(spark, data_dir)))


def roc_auc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hold-out ROC-AUC of the selected model."""
    return roc_auc(selected_predictions(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, macro-F1, weighted F1 and ROC-AUC of each candidate."""
    out = ensure_trained(spark, data_dir)
    return spark.read.parquet(f"{out}/leaderboard").select("model", "accuracy", "f1_macro", "f1_weighted", "roc_auc")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validated macro-F1 (mean and population std) per candidate."""
    out = ensure_trained(spark, data_dir)
    return spark.read.parquet(f"{out}/leaderboard").select("model", "cv_f1_mean", "cv_f1_std")


def feature_importance(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    """The 17 features ranked by their importance in the selected model; ``top``
    keeps the first ranks only (the dashboard shows 10)."""
    out = ensure_trained(spark, data_dir)
    ranked = spark.read.parquet(f"{out}/importance")
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.orderBy("rank")


def train_and_select_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job (replacing any earlier run) and return its leaderboard."""
    return train_and_select_model(spark, data_dir)


def _reloaded(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, list[float]]:
    """Test predictions of a run's reloaded model on the rebuilt split, and its fold scores."""
    model = load_model(spark, f"{out}/model")
    data = prepared_rows(spark, data_dir)
    preds = checkpointed(score(model, data.where(F.col("split") == "test")))
    folds = spark.read.parquet(f"{out}/cv_scores").where(F.col("model") == candidate_name(model)).orderBy("fold")
    return preds, [r["f1_macro"] for r in folds.collect()]


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Reload the saved model, rebuild the same split and report hold-out metrics
    (unrounded) and the cross-validated macro-F1 with a two-standard-deviation spread.

    The confusion matrix and the classification report are written beside the model.
    An absent model is an error. ``saved_model_report`` gives the figures in full."""
    out = model_dir or saved_run(spark, data_dir)
    preds, folds = _reloaded(spark, data_dir, out)
    m = evaluate(preds)
    reports = new_version(f"{out}/evaluations")
    cells = confusion_matrix(preds)
    cells.write.parquet(f"{reports}/confusion_matrix")
    classification_report(cells).write.parquet(f"{reports}/classification_report")
    publish(spark, f"{out}/evaluations", reports)
    mean, std = _mean_std(folds)
    return spark.createDataFrame(
        [(m["accuracy"], m["f1_macro"], m["f1_weighted"], m["roc_auc"], mean, 2 * std)],
        "accuracy double, f1_macro double, f1_weighted double, roc_auc double, cv_f1_mean double, cv_f1_spread double",
    )


def saved_model_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every figure of the saved model's evaluation, one per row and unrounded:
    confusion matrix, quality by class, accuracy and ROC-AUC, fold scores, and the
    scores of three example profiles. An absent model is an error."""
    out = model_dir or saved_run(spark, data_dir)
    preds, folds = _reloaded(spark, data_dir, out)
    cells = confusion_matrix(preds).collect()
    rows = [("confusion_matrix", f"actual {c.actual}", f"predicted {c.predicted}", c.n) for c in cells]
    for r in classification_report(spark.createDataFrame(cells)).collect():
        rows += [("classes", r.class_name, name, r[name]) for name in ("precision", "recall", "f1", "support")]
    tests = sum(c.n for c in cells)
    right = sum(c.n for c in cells if c.actual == c.predicted)
    rows += [("overall", "test", "accuracy", right / tests if tests else 0.0),
             ("overall", "test", "roc_auc", roc_auc(preds).collect()[0]["roc_auc"])]
    mean, std = _mean_std(folds)
    rows += [("folds", str(i), "f1_macro", value) for i, value in enumerate(folds, 1)]
    rows += [("folds", "mean", "f1_macro", mean), ("folds", "spread", "f1_macro", 2 * std)]
    examples = score_requests(spark, out, spark.createDataFrame(EXAMPLE_PROFILES, PROFILE_DDL))
    for r in examples.orderBy("request_id").collect():
        rows += [("examples", str(r.request_id), "probability", r.probability),
                 ("examples", str(r.request_id), "high_risk", r.probability > 0.5)]
    return spark.createDataFrame(
        [(*names, None if value is None else float(value)) for *names, value in rows],
        "section string, item string, measure string, value double",
    )


PROFILE_DDL = (
    "request_id long, age_group string, gender string, sleep_hours double, activity_days_per_week int, "
    "anxiety_diagnosis int, depression_diagnosis int, sought_help int, social_support string, country string"
)
EXAMPLE_PROFILES = [
    (1, "18-24", "Female", 4.5, 0, 1, 1, 0, "Never", "USA"),
    (2, "25-34", "Male", 8.0, 5, 0, 0, 0, "Always", "Canada"),
    (3, "16-17", "Female", 5.5, 2, 1, 0, 1, "Sometimes", "Canada"),
]


def score_requests(spark: SparkSession, run: str, requests: DataFrame, age_map=P.AGE_NUMERIC) -> DataFrame:
    """Predictions of a run's saved model for request rows; a missing feature counts as 0."""
    features = fill_missing(encode_features(requests, age_map=age_map, label=None, keep=("request_id",)), 0.0)
    return score(load_model(spark, f"{run}/model"), features, keep=("request_id",))


def score_profiles(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                   age_map=P.AGE_NUMERIC) -> DataFrame:
    """Score every request row with the saved model: probability (4 decimals), the
    predicted class and a risk level from the unrounded probability.

    ``age_map`` defaults to the training encoding; ``P.AGE_NUMERIC_DASHBOARD``
    gives the dashboard's variant, which encodes 11-12 as 11.5 (youth). An absent
    model is an error."""
    out = model_dir or saved_run(spark, data_dir)
    scored = score_requests(spark, out, read_table(spark, data_dir, "score_requests"), age_map)
    return scored.select(
        "request_id",
        round_half_even("probability", 4).alias("probability"),
        (F.col("probability") > 0.5).alias("high_risk"),
        level_from_floor("probability", P.RISK_LEVELS, P.RISK_LEVEL_DEFAULT).alias("risk_level"),
    )


def score_profiles_dashboard(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score requests as the dashboard form does: 11-12 encoded as age 11.5 (youth)
    instead of the training default. Every other request scores as in
    ``score_profiles``."""
    return score_profiles(spark, data_dir, model_dir, age_map=P.AGE_NUMERIC_DASHBOARD)


# Jobs that train first where no model was saved yet, then use it ------------------


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_saved_model(spark, data_dir, ensure_trained(spark, data_dir))


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_model_report(spark, data_dir, ensure_trained(spark, data_dir))


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_profiles(spark, data_dir, ensure_trained(spark, data_dir))


def train_and_score_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_profiles_dashboard(spark, data_dir, ensure_trained(spark, data_dir))


METADATA_DDL = (
    "model_name string, trained_at timestamp, best_model string, training_samples bigint, "
    "test_samples bigint, features array<string>, n_features int, target string, "
    "class_balance struct<high_risk_rate:double>, "
    "best_model_metrics struct<accuracy:double,f1_macro:double,f1_weighted:double,roc_auc:double,"
    "cv_f1_mean:double,cv_f1_std:double>, "
    "all_model_metrics map<string,struct<accuracy:double,f1_macro:double,f1_weighted:double,"
    "roc_auc:double,cv_f1_mean:double,cv_f1_std:double>>, "
    "feature_importance array<struct<feature:string,importance:double>>"
)


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training run's record: split sizes, features, class balance, all metrics,
    the winner and its importances, read from the JSON document beside the model."""
    out = ensure_trained(spark, data_dir)
    doc = read_text(spark, f"{out}/metadata.json")
    rows = spark.createDataFrame([(doc,)], "doc string")
    return rows.select(F.from_json("doc", METADATA_DDL).alias("m")).select("m.*")


def model_roundtrip(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Save the selected model again, load the copy and score the hold-out rows with
    both; the two probability columns must be equal on every row."""
    from cohortlens.operators.models import VECTOR

    out = ensure_trained(spark, data_dir)
    before = load_model(spark, f"{out}/model")
    copies = target_dir or f"{out}/model_copies"
    target = new_version(copies)
    before.write().save(target)
    publish(spark, copies, target)
    after = load_model(spark, latest(spark, copies))
    test = prepared_rows(spark, data_dir).where(F.col("split") == "test")
    generated = [VECTOR, "scaled_features", "rawPrediction", "probability", "prediction"]
    first = before.transform(test).withColumn(
        "probability_before", F.element_at(_vec(F.col("probability")), 2)
    )
    first = first.drop(*[c for c in generated if c in first.columns])
    second = after.transform(first).withColumn(
        "probability_after", F.element_at(_vec(F.col("probability")), 2)
    )
    return second.select("record_id", "probability_before", "probability_after")


def _vec(c):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(c)


def class_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per label from the split rule (for checking reports against the split)."""
    return test_quotas(imputed_rows(spark, data_dir), "label", P.TEST_SHARE)


# Reference SQL ---------------------------------------------------------------


def _case_sql(col: str, mapping, default) -> str:
    whens = " ".join(
        f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items()
    )
    return f"(CASE {whens} ELSE {default} END)"


def _flag_sql(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


def _encode_sql() -> str:
    age = f"{_case_sql('age_group', P.AGE_NUMERIC, P.AGE_NUMERIC_DEFAULT)}::DOUBLE"
    support = _case_sql("social_support", P.SUPPORT_CODES, P.SUPPORT_DEFAULT)
    return f"""
SELECT record_id, age_numeric, gender_encoded, country_encoded, is_youth, sleep_hours, sleep_deprived,
       severely_sleep_deprived, activity_days_per_week, low_activity, anxiety_diagnosis, depression_diagnosis,
       sought_help, comorbid, social_support_encoded, socially_isolated,
       sleep_deprived * low_activity AS lifestyle_risk, is_youth * sleep_deprived AS youth_sleep_deprived, label
FROM (
  SELECT record_id, {age} AS age_numeric,
         {_case_sql('gender', P.GENDER_CODES, P.GENDER_DEFAULT)}::INTEGER AS gender_encoded,
         {_case_sql('country', P.COUNTRY_CODES, P.COUNTRY_DEFAULT)}::INTEGER AS country_encoded,
         {_flag_sql(f"{age} < {P.YOUTH_AGE_LIMIT}")} AS is_youth,
         sleep_hours, {_flag_sql("sleep_hours < 6")} AS sleep_deprived,
         {_flag_sql("sleep_hours < 5")} AS severely_sleep_deprived,
         activity_days_per_week, {_flag_sql("activity_days_per_week <= 1")} AS low_activity,
         anxiety_diagnosis, depression_diagnosis, sought_help,
         {_flag_sql("anxiety_diagnosis = 1 AND depression_diagnosis = 1")} AS comorbid,
         {support}::INTEGER AS social_support_encoded, {_flag_sql(f"{support} <= 1")} AS socially_isolated,
         high_risk::INTEGER AS label
  FROM unified
) AS e
"""


ENCODE_FEATURES_SQL = over_unified(_encode_sql())

_MEDIAN_COLS = ["sleep_hours", "activity_days_per_week", "anxiety_diagnosis", "depression_diagnosis", "sought_help"]


def _impute_sql() -> str:
    cols = []
    for c in ["record_id", *P.FEATURE_COLUMNS, "label"]:
        if c in _MEDIAN_COLS:
            cols.append(f"coalesce({c}::DOUBLE, (SELECT median({c}) FROM encoded)) AS {c}")
        else:
            cols.append(c)
    return f"WITH encoded AS ({_encode_sql()}) SELECT {', '.join(cols)} FROM encoded"


MEDIAN_IMPUTE_SQL = over_unified(_impute_sql())

FEATURE_MATRIX_SQL = over_unified(
    f"SELECT record_id, [{', '.join(f'{c}::DOUBLE' for c in P.FEATURE_COLUMNS)}] AS features, label "
    f"FROM ({_impute_sql()}) AS m"
)

CLASS_BALANCE_SQL = over_unified(f"""
SELECT label, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({_encode_sql()}) AS e GROUP BY label
""")

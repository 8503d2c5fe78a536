"""Classification metrics from (label, prediction, probability) rows.

Counts come from one aggregate; the exact ROC-AUC ranks distinct probabilities
with ``ranking.running_total`` over probability buckets, so no single task sees
all scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators.ranking import range_bucket, running_total

# Fine buckets: model probabilities crowd near 0, and each bucket is one window task.
AUC_BUCKETS = 1 << 20


def _rows(count: str | None, where: Column) -> Column:
    """Number of rows that meet a condition; with ``count``, each stands for as many as it says."""
    return F.count_if(where) if count is None else F.coalesce(F.sum(F.when(where, F.col(count))), F.lit(0))


def confusion_matrix(preds: DataFrame, label: str = "label", prediction: str = "prediction",
                     count: str | None = None) -> DataFrame:
    """(actual, predicted, n) for all four cells of a binary problem; empty cells are 0."""
    counts = preds.agg(*[
        _rows(count, (F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").cast("long").alias("n"))
        for a in (0, 1) for p in (0, 1)
    ])
    return counts.select(F.inline(cells))


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages.

    A ratio whose denominator is 0 counts as 0.
    """
    wide = confusion.agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ]).na.fill(0)
    rows = []
    for cls in (0, 1):
        other = 1 - cls
        tp, fp, fn = F.col(f"c{cls}{cls}"), F.col(f"c{other}{cls}"), F.col(f"c{cls}{other}")
        precision = _safe(tp, tp + fp)
        recall = _safe(tp, tp + fn)
        f1 = _safe(2 * precision * recall, precision + recall)
        rows.append((P.CLASS_NAMES[cls], precision, recall, f1, (tp + fn).cast("long")))
    total = rows[0][4] + rows[1][4]
    macro = [(rows[0][i] + rows[1][i]) / 2.0 for i in (1, 2, 3)]
    weighted = [_safe(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], total) for i in (1, 2, 3)]
    structs = [
        F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 s.alias("support"))
        for name, p, r, f, s in rows
    ]
    structs.append(F.struct(F.lit("macro avg").alias("class_name"), macro[0].alias("precision"),
                            macro[1].alias("recall"), macro[2].alias("f1"), total.cast("long").alias("support")))
    structs.append(F.struct(F.lit("weighted avg").alias("class_name"), weighted[0].alias("precision"),
                            weighted[1].alias("recall"), weighted[2].alias("f1"), total.cast("long").alias("support")))
    return wide.select(F.inline(F.array(*structs)))


def summary_metrics(preds: DataFrame, label: str = "label", prediction: str = "prediction",
                    count: str | None = None) -> DataFrame:
    """One row: accuracy, f1_macro, f1_weighted (unrounded)."""
    conf = confusion_matrix(preds, label, prediction, count)
    report = classification_report(conf)
    acc = conf.agg(_safe(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))), F.sum("n")).alias("accuracy"))
    f1 = report.agg(
        F.max(F.when(F.col("class_name") == "macro avg", F.col("f1"))).alias("f1_macro"),
        F.max(F.when(F.col("class_name") == "weighted avg", F.col("f1"))).alias("f1_weighted"),
    )
    return acc.select("accuracy", f1.select("f1_macro").scalar().alias("f1_macro"),
                      f1.select("f1_weighted").scalar().alias("f1_weighted"))


def roc_auc(preds: DataFrame, label: str = "label", probability: str = "probability",
            count: str | None = None) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs where
    the positive has the higher probability, ties counting one half. Null when a
    label is absent. Probabilities must lie in [0, 1]."""
    per_score = preds.groupBy(probability).agg(
        _rows(count, F.col(label) == 1).alias("_pos"), _rows(count, F.col(label) == 0).alias("_neg")
    )
    ranked = running_total(
        per_score, [], range_bucket(F.col(probability), F.lit(0.0), F.lit(1.0), AUC_BUCKETS),
        [probability], weight="_neg", max_buckets=AUC_BUCKETS, max_groups=1,
        out_before="_neg_below", out_through="_neg_through",
    )
    sums = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    )
    return sums.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("roc_auc")
    )

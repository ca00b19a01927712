"""Evaluation of scored rows (label, score): thresholded metrics, ROC AUC and
average precision, all as aggregates over the scored DataFrame.

ROC AUC and average precision need ranks over the whole score order.  Scores
are first reduced to one row per distinct score with its positive and negative
counts, then running totals over the score order are computed bucket by bucket
(see :mod:`chronolake.ml.ranking`), so no step runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.ml.ranking import running_totals, value_buckets

THRESHOLD = 0.5


def predict(scored: DataFrame, score: str = "score", threshold: float = THRESHOLD, out: str = "prediction"):
    """1 when the score is strictly above ``threshold``, else 0."""
    return scored.withColumn(out, (F.col(score) > F.lit(threshold)).cast("int"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def binary_metrics(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy, and precision, recall and F1 of class 1 (0 for an
    empty denominator)."""
    y, p = F.col(label), F.col(prediction)
    counts = predicted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if(p == 1).alias("pp"),
        F.count_if(y == 1).alias("ap"),
    )
    precision = _ratio(F.col("tp"), F.col("pp"))
    recall = _ratio(F.col("tp"), F.col("ap"))
    out = counts.select(
        "rows",
        _ratio(F.col("correct"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    return out.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    )


def confusion_matrix(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Exactly four rows (actual, predicted) with counts, zeros included."""
    y, p = F.col(label), F.col(prediction)
    counts = predicted.agg(
        *[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("count"))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return counts.select(F.explode(cells).alias("c")).select("c.actual", "c.predicted", "c.count")


def classification_report(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and the macro and
    support-weighted averages."""
    cm = {(r["actual"], r["predicted"]): r["count"] for r in confusion_matrix(predicted, label, prediction).collect()}
    n = sum(cm.values())
    rows, per_class = [], {}
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = cm[(c, c)], cm[(o, c)], cm[(c, o)]
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        support = tp + fn
        per_class[c] = (precision, recall, f1, support)
        rows.append((str(c), precision, recall, f1, support))
    accuracy = (cm[(0, 0)] + cm[(1, 1)]) / n if n else 0.0
    rows.append(("accuracy", None, None, accuracy, n))
    macro = [sum(per_class[c][i] for c in (0, 1)) / 2 for i in range(3)]
    rows.append(("macro avg", *macro, n))
    weighted = [sum(per_class[c][i] * per_class[c][3] for c in (0, 1)) / n if n else 0.0 for i in range(3)]
    rows.append(("weighted avg", *weighted, n))
    spark = predicted.sparkSession
    return spark.createDataFrame(rows, "class string, precision double, recall double, f1 double, support bigint")


def _score_counts(scored: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (and ``by``) with its positives and negatives."""
    return scored.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per ``by``: positives, negatives and the share of (positive, negative)
    pairs in which the positive scores higher, ties counting one half (NULL if a class is empty)."""
    counts = value_buckets(_score_counts(scored, label, score, by), "_s")
    cum = running_totals(counts, "_s", ["neg"], by, ties=True)
    # negatives strictly below a score = running negatives up to it minus its own.
    pairs = cum.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    return pairs.select(
        *by,
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: the sum over distinct score thresholds t, from the highest, of
    (R(t) - R(previous t)) * P(t), where rows with score >= t are predicted positive."""
    counts = value_buckets(_score_counts(scored, label, score), "_s")
    cum = running_totals(counts, "_s", ["pos", "neg"], descending=True, ties=True)
    total = cum.agg(F.sum("pos").alias("P"))
    gain = F.col("pos") / F.col("P")
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    terms = cum.crossJoin(F.broadcast(total)).select((gain * precision).alias("t"), "P")
    return terms.agg(F.when(F.max("P") > 0, F.sum("t")).alias("average_precision"))

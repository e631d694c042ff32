"""Classification and regression metrics as DataFrame aggregations.

All four classification metrics come from one ``groupBy(label,
prediction).count()``: the confusion counts have at most (classes)^2 rows,
whatever the number of predictions, and match MLlib's
``MulticlassClassificationEvaluator`` (accuracy, weightedPrecision,
weightedRecall, f1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSIFICATION_METRICS = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_counts(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class: ``n_label``, ``n_predicted`` and true positives ``tp``.

    One row per class occurring as a label or a prediction (column ``class``).
    """
    confusion = predictions.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    contributions = confusion.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("l").alias("class"), F.col("n").alias("n_label"),
                    F.lit(0).cast("bigint").alias("n_predicted"),
                    F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0).cast("bigint").alias("tp"),
                ),
                F.struct(
                    F.col("p").alias("class"), F.lit(0).cast("bigint").alias("n_label"),
                    F.col("n").alias("n_predicted"), F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("c")
    )
    return contributions.groupBy(F.col("c.class").alias("class")).agg(
        F.sum("c.n_label").cast("bigint").alias("n_label"),
        F.sum("c.n_predicted").cast("bigint").alias("n_predicted"),
        F.sum("c.tp").cast("bigint").alias("tp"),
    )


def per_class_metrics(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts, precision, recall and F1 of each class (0 when a denominator is 0)."""
    counts = per_class_counts(predictions, label, prediction)
    return counts.select(
        "class",
        "n_label",
        "n_predicted",
        "tp",
        _ratio(F.col("tp"), F.col("n_predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("n_label")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("n_label") + F.col("n_predicted")).alias("f1"),
    )


def classification_metrics(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: accuracy, weighted precision, weighted recall and weighted F1."""
    return classification_summary(predictions, label, prediction).drop("n")


def classification_summary(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: the number of predictions ``n`` and the four weighted metrics."""
    counts = per_class_counts(predictions, label, prediction)
    total = F.sum("n_label")
    weight = F.col("n_label")
    return counts.agg(
        total.cast("bigint").alias("n"),
        _ratio(F.sum("tp"), total).alias("accuracy"),
        _ratio(F.sum(weight * _ratio(F.col("tp"), F.col("n_predicted"))), total).alias("weighted_precision"),
        _ratio(F.sum(weight * _ratio(F.col("tp"), F.col("n_label"))), total).alias("weighted_recall"),
        _ratio(
            F.sum(weight * _ratio(2 * F.col("tp"), F.col("n_label") + F.col("n_predicted"))), total
        ).alias("weighted_f1"),
    )


def metrics_long(wide: DataFrame, **fixed: str) -> DataFrame:
    """Reshape the one-row metrics table to ``(<fixed columns>, metric, value)`` rows."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                  for m in CLASSIFICATION_METRICS])
    ).alias("m")
    cols = [F.lit(v).alias(k) for k, v in fixed.items()]
    return wide.select(*cols, stacked).select(*fixed.keys(), "m.metric", "m.value")


def rmse(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """``n`` and root mean squared error over rows where both values are numbers."""
    valid = predictions.where(
        F.col(label).isNotNull() & F.col(prediction).isNotNull()
        & ~F.isnan(F.col(label)) & ~F.isnan(F.col(prediction))
    )
    return valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
    )

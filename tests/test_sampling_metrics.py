"""Splits, folds, undersampling, metrics and global ordering."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tripflow.operators import metrics, ordering, sampling


def test_split_is_complete_disjoint_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "trip_id")
    a = {(r.trip_id, r.side) for r in sampling.with_side(df).collect()}
    b = {(r.trip_id, r.side) for r in sampling.with_side(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == 5000
    test = sum(1 for _, s in a if s == "test")
    assert abs(test - 0.2 * 5000) <= 4 * math.sqrt(0.16 * 5000) + 1


def test_folds_keep_a_trip_together(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("trip_id")).union(spark.range(0, 300).select(F.col("id").alias("trip_id")))
    folded = sampling.with_fold(df, 3)
    per_trip = folded.groupBy("trip_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count()
    assert per_trip == 0
    sizes = [r["count"] for r in folded.select("trip_id", "fold").distinct().groupBy("fold").count().collect()]
    assert all(abs(s - 1000) <= 4 * math.sqrt(1000) + 1 for s in sizes)


def test_undersample_fractions_and_subset(spark):
    rows = [(i, 0, c) for c, n in ((0, 10), (1, 15), (2, 100)) for i in range(c * 1000, c * 1000 + n)]
    df = spark.createDataFrame(rows, "trip_id long, start_zone int, end_zone int")
    kept, report = sampling.undersample_report(df, "end_zone", 2.0, seed=5)
    fr = {r.end_zone: r for r in report.collect()}
    assert fr[0].fraction == 1.0 and fr[1].fraction == 1.0
    assert math.isclose(fr[2].fraction, 0.2)
    assert fr[0].trips_after == 10 and fr[1].trips_after == 15
    assert kept.join(df, ["trip_id", "start_zone", "end_zone"], "left_anti").count() == 0
    again = sampling.undersample(df.repartition(5), "end_zone", 2.0, seed=5)
    assert sorted(r.trip_id for r in kept.collect()) == sorted(r.trip_id for r in again.collect())


def test_classification_metrics_hand_example(spark):
    # Labels 0, 0, 1, 2 predicted as 0, 1, 1, 1.
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    m = metrics.classification_metrics(df, "label", "prediction").first()
    assert math.isclose(m.accuracy, 0.5) and math.isclose(m.weighted_recall, 0.5)
    assert math.isclose(m.weighted_precision, 7 / 12)
    assert math.isclose(m.weighted_f1, 11 / 24)
    per = {r["class"]: r for r in metrics.per_class_metrics(df, "label", "prediction").collect()}
    assert per[2.0].n_predicted == 0 and per[2.0].precision == 0.0


def test_metrics_equal_mllib_evaluators(spark):
    rnd = random.Random(11)
    rows = [(float(rnd.randrange(6)), float(rnd.randrange(5))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.classification_metrics(df, "label", "prediction").first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for ours_name, mllib_name in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                                  ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")]:
        assert math.isclose(ours[ours_name], ev.setMetricName(mllib_name).evaluate(df), rel_tol=1e-9)
    reg = spark.createDataFrame([(rnd.gauss(0, 1), rnd.gauss(0, 1)) for _ in range(500)], "y double, p double")
    want = RegressionEvaluator(labelCol="y", predictionCol="p", metricName="rmse").evaluate(reg)
    assert math.isclose(metrics.rmse(reg, "y", "p").first().rmse, want, rel_tol=1e-9)


def test_rmse_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0), (3.0, 3.0)], "y double, p double")
    r = metrics.rmse(df, "y", "p").first()
    assert r.n == 2 and math.isclose(r.rmse, math.sqrt(0.5))


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_number_in_order_matches_a_sort(spark, parts):
    rnd = random.Random(parts)
    rows = [(i, rnd.randrange(50) if i % 7 else None) for i in range(3000)]  # ties and nulls
    df = spark.createDataFrame(rows, "trip_id long, t int").repartition(parts)
    got = {r.trip_id: r.position for r in ordering.number_in_order(df, ["t", "trip_id"]).collect()}
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {tid: i + 1 for i, (tid, _) in enumerate(want)}

"""Models beat trivial baselines, and scoring handles unseen values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripflow.operators import models, reports, sampling
from tripflow.plans import model_jobs
from tripflow.plans.context import TripData


def test_zone_classifiers_beat_the_majority_class(spark, medium_dir):
    data = TripData(spark, medium_dir)
    for kind in ("tree", "forest"):
        fitted = model_jobs.fit_zone_classifier(data, kind)
        m = fitted.metrics.first()
        test = fitted.predictions
        majority = reports.majority_class_baseline(reports.trips_per_zone(test)).first().accuracy
        assert m.accuracy > majority
        assert math.isclose(m.weighted_recall, m.accuracy, rel_tol=1e-12)
        assert all(0.0 <= v <= 1.0 for v in m)


def test_regressors_beat_the_training_mean(spark, small_dir):
    data = TripData(spark, small_dir)
    trips = data.enriched.table()
    train, test = sampling.train_test_split(trips)
    fitted = models.train_coordinate_regressors(train, test, "tree")
    got = {r.target: r.rmse for r in fitted.metrics.collect()}
    for target in ("end_latitude", "end_longitude"):
        mean = train.agg(F.avg(target)).first()[0]
        base = test.where(F.col(target).isNotNull()).agg(F.sqrt(F.avg(F.pow(F.col(target) - F.lit(mean), 2)))).first()[0]
        assert got[target] < base
    paired = fitted.paired
    assert paired.count() == paired.select("trip_id").distinct().count()


def test_scoring_accepts_unseen_zone_and_month(spark, small_dir):
    data = TripData(spark, small_dir)
    fitted = model_jobs.fit_zone_classifier(data, "tree")
    rows = data.zone_trips.limit(5).withColumn("start_zone", F.lit(99)).withColumn("month", F.lit(1))
    scored = model_jobs.score_trips(fitted.model, rows).collect()
    seen = {r.end_zone for r in data.zone_trips.select("end_zone").distinct().collect()}
    assert len(scored) == 5 and all(r.predicted_zone in seen for r in scored)


def test_station_classifier_scores_a_start_name_seen_only_at_test_time(spark, small_dir):
    data = TripData(spark, small_dir)
    trips = data.enriched.table()
    train, test = sampling.train_test_split(trips)
    test = test.withColumn("start_name", F.when(F.col("trip_id") % 3 == 0, F.lit("Unknown / Nowhere")).otherwise(F.col("start_name")))
    fitted = models.train_station_classifier(train, test, "tree")
    m = fitted.metrics.first()
    assert 0.0 <= m.accuracy <= 1.0 and math.isclose(m.weighted_recall, m.accuracy, rel_tol=1e-12)
    assert fitted.predictions.count() == models.drop_invalid_features(test, ["start_name", "end_name"] + models.TIME_FEATURES).count()


def test_compare_models_rejects_unknown_codes_before_work(spark, small_dir):
    try:
        model_jobs.compare_models(spark, small_dir, ["dtc", "xyz"])
    except ValueError as e:
        assert "xyz" in str(e)
    else:
        raise AssertionError("unknown code accepted")

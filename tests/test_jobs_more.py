"""Map layers, approximate aggregates, zone-count search and model experiments on real tables."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from tripflow.operators.features import drop_invalid_features
from tripflow.operators.models import ZONE_FEATURES
from tripflow.plans import approx_jobs, evaluation_jobs, ingest_jobs, model_jobs, station_jobs
from tripflow.plans.context import TripData


def test_cluster_map_layer_features(spark, small_dir):
    layer = station_jobs.cluster_map_layer(spark, small_dir).collect()
    colours = {}
    for r in layer:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert f["geometry"]["coordinates"] == [r.longitude, r.latitude]
        assert f["properties"] == {"name": r.name, "zone": r.zone, "color": r.color}
        assert len(r.color) == 7 and r.color == r.color.lower() and r.color.startswith("#")
        colours.setdefault(r.zone, set()).add(r.color)
    assert all(len(c) == 1 for c in colours.values())
    assert len({next(iter(c)) for c in colours.values()}) == len(colours)


def test_prediction_map_layer_first_500(spark, small_dir):
    layer = evaluation_jobs.prediction_map_layer(spark, small_dir).collect()
    pairs = evaluation_jobs.prediction_distance(spark, small_dir)
    first = sorted(r.trip_id for r in pairs.select("trip_id").collect())[:500]
    assert sorted({r.trip_id for r in layer}) == first
    for r in layer:
        f = json.loads(r.feature)
        assert f["geometry"]["coordinates"] == [r.longitude, r.latitude]
        assert (r.kind, r.color) in {("actual", "#3186cc"), ("predicted", "crimson")}
    assert len(layer) == 2 * len(first)


def test_approximate_aggregates_within_bounds(spark, small_dir):
    data = TripData(spark, small_dir)
    exact = {r.season: r.n for r in data.located.groupBy("season").agg(
        F.count_distinct("start_name", "end_name").alias("n")).collect()}
    for r in approx_jobs.approx_distinct_routes(spark, small_dir).collect():
        assert abs(r.routes_estimate - exact[r.season]) <= 0.05 * exact[r.season]
    typed = data.typed.where(F.col("duration_sec").isNotNull() & F.col("is_member").isNotNull())
    values = {}
    for r in typed.select("season", "is_member", "duration_sec").collect():
        values.setdefault((r.season, r.is_member), []).append(r.duration_sec)
    for r in approx_jobs.approx_duration_quantiles(spark, small_dir).collect():
        vals = sorted(values[(r.season, r.is_member)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
    counts = {}
    for r in data.located.select("season", "start_name").collect():
        counts[(r.season, r.start_name)] = counts.get((r.season, r.start_name), 0) + 1
    for r in approx_jobs.approx_top_start_stations(spark, small_dir).collect():
        n_s = sum(c for (s, _), c in counts.items() if s == r.season)
        assert abs(r.trips_estimate - counts[(r.season, r.start_name)]) <= 0.001 * n_s


def test_choose_zone_count_costs(spark, small_dir):
    costs = {r.k: r.cost for r in station_jobs.choose_zone_count(spark, small_dir).collect()}
    assert sorted(costs) == list(range(2, 21))
    assert all(c >= 0 for c in costs.values())
    assert costs[20] < costs[2]


def test_cross_validation_folds(spark, small_dir):
    folds = model_jobs.cross_validated_zone_classifier(spark, small_dir).collect()
    assert [f.fold for f in sorted(folds, key=lambda f: f.fold)] == [0, 1, 2]
    total = sum(f.n_test for f in folds)
    rows = drop_invalid_features(TripData(spark, small_dir).zone_trips, ZONE_FEATURES)
    assert total == rows.count()
    assert all(0.0 <= f.accuracy <= 1.0 and 0.0 <= f.weighted_f1 <= 1.0 for f in folds)


def test_compare_models_shape(spark, small_dir):
    rows = model_jobs.compare_models(spark, small_dir, ["dtc", "dtr"]).collect()
    keys = sorted((r.model, r.target, r.metric) for r in rows)
    assert keys == sorted(
        [("dtc", "end_zone", m) for m in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")]
        + [("dtr", "end_latitude", "rmse"), ("dtr", "end_longitude", "rmse")]
    )


def test_order_trips_matches_sort(spark, small_dir):
    ordered = {r.trip_id: r.position for r in ingest_jobs.order_trips(spark, small_dir).collect()}
    trips = TripData(spark, small_dir).enriched.table().select("trip_id", "start_ts").collect()
    want = sorted(trips, key=lambda r: (r.start_ts is not None, r.start_ts or 0, r.trip_id))
    assert ordered == {r.trip_id: i + 1 for i, r in enumerate(want)}


def test_forest_settings_search(spark, small_dir):
    rows = model_jobs.hyperparameter_search_forest(spark, small_dir).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.validation_accuracy == max(r.validation_accuracy for r in rows)
    assert all(0.0 <= v <= 1.0 for r in rows for v in (r.validation_accuracy, r.test_accuracy, r.test_weighted_f1))


def test_classifier_and_regressor_variants(spark, small_dir):
    cls = model_jobs.classifier_variants(spark, small_dir).collect()
    assert sorted({(r.version, r.model) for r in cls}) == sorted(
        (v, m) for v in ("stations", "zones", "zones_temperature", "zones_balanced") for m in ("tree", "forest"))
    assert len(cls) == 32 and all(0.0 <= r.value <= 1.0 for r in cls)
    by_key = {(r.version, r.model, r.metric): r.value for r in cls}
    assert all(math.isclose(by_key[(v, m, "weighted_recall")], by_key[(v, m, "accuracy")], rel_tol=1e-12)
               for v, m, _ in by_key)
    reg = model_jobs.regressor_variants(spark, small_dir).collect()
    assert len(reg) == 8 and all(r.rmse >= 0 for r in reg)
    assert {(r.version, r.model, r.target) for r in reg} == {
        (v, m, t) for v in ("base", "temperature") for m in ("tree", "forest") for t in ("end_latitude", "end_longitude")}

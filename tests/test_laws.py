"""Whole-table laws of the jobs, checked on the tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripflow.plans import ingest_jobs, model_jobs, report_jobs, station_jobs


def test_enriched_ids_distinct_on_odd_rows(spark, odd_dir):
    trips = ingest_jobs.ingest_enriched_trips(spark, odd_dir)
    assert trips.count() == trips.select("trip_id").distinct().count()


def test_assign_trip_id_multiset(spark, odd_dir):
    ids = ingest_jobs.assign_trip_id(spark, odd_dir)
    typed = ingest_jobs.typed_trips(spark, odd_dir)
    assert ids.count() == ids.select("trip_id").distinct().count() == typed.count()


def test_order_positions_are_dense(spark, small_dir):
    ordered = ingest_jobs.order_trips(spark, small_dir)
    n = ordered.count()
    stats = ordered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(stats) == (1, n, n)


def test_zone_counts_are_consistent(spark, small_dir):
    per_zone = report_jobs.trips_per_zone(spark, small_dir)
    total = per_zone.agg(F.sum("trips")).first()[0]
    assert total == report_jobs.join_trip_zones(spark, small_dir).count()
    minority = report_jobs.minority_class(spark, small_dir).first()
    majority = report_jobs.majority_class_baseline(spark, small_dir).first()
    assert minority.trips == per_zone.agg(F.min("trips")).first()[0]
    assert majority.total == total and majority.trips == per_zone.agg(F.max("trips")).first()[0]
    shares = report_jobs.destination_share_by_start_zone(spark, small_dir).groupBy("start_zone").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.collect())


def test_zone_table_and_centroids(spark, small_dir):
    zones = station_jobs.build_station_zones(spark, small_dir)
    assert {r.zone for r in zones.select("zone").distinct().collect()} == set(range(10))
    cents = station_jobs.zone_centroids(spark, small_dir)
    assert cents.agg(F.sum("n_points")).first()[0] == zones.count()


def test_split_law(spark, small_dir):
    sides = model_jobs.train_test_split(spark, small_dir)
    n = sides.count()
    t = sides.where(F.col("side") == "test").count()
    assert abs(t - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    assert sides.select("trip_id").distinct().count() == n

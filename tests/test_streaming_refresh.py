"""Streaming ingest over landing files with restarts, and file-level refresh."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.plans import enrich, refresh
from tripflow.plans.context import TripData
from tripflow.streaming import ingest, jobs, monitoring
from tripflow.streaming.sources import TRIP_LINE_SCHEMA, read_batches, trip_line_stream
from tripflow.testing import rows_of


def land(trip_records, folder, files):
    """Write the trip lines of the given source files as one landing file per source file."""
    for f in files:
        trip_records.where(F.col("source_file") == f).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{f.replace('/', '_')}")


def test_stream_ingest_equals_batch_and_resumes(spark, small_dir):
    data = TripData(spark, small_dir)
    records = data.raw.trip_records
    files = sorted(r.source_file for r in records.select("source_file").distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = len(files) // 2
    land(records, landing, files[:half])
    ingest.start_ingest_stream(data.raw, trip_line_stream(spark, f"{landing}/*", 2), out).awaitTermination()
    first = ingest.enriched_table(spark, out).count()
    # Restart on the same checkpoint after more files landed: only new files are read.
    land(records, landing, files[half:])
    ingest.start_ingest_stream(data.raw, trip_line_stream(spark, f"{landing}/*", 3), out).awaitTermination()
    streamed = ingest.enriched_table(spark, out)
    batch = data.enriched.table()
    assert 0 < first < streamed.count()
    assert rows_of(streamed.drop("trip_id")) == rows_of(batch.drop("trip_id"))
    assert streamed.select("trip_id").distinct().count() == streamed.count()


def test_copies_in_later_batches_get_new_ids(spark, small_dir):
    data = TripData(spark, small_dir)
    one_file = data.raw.trip_records.select("source_file").first()[0]
    lines = data.raw.trip_records.where(F.col("source_file") == one_file)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    lines.coalesce(1).write.parquet(f"{landing}/a")
    lines.coalesce(1).write.parquet(f"{landing}/b")  # the same file delivered again
    ingest.start_ingest_stream(data.raw, trip_line_stream(spark, f"{landing}/*", 1), out).awaitTermination()
    streamed = ingest.enriched_table(spark, out)
    assert streamed.select("trip_id").distinct().count() == streamed.count()


def test_a_batch_keeps_few_ledger_files(spark, small_dir):
    raw = TripData(spark, small_dir).raw
    state = tempfile.mkdtemp(prefix="ledger-")
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")  # as with batches too large to be merged into one task
    try:
        enriched = ingest.StreamEnricher(raw, state).enrich_batch(raw.trip_records, 0).count()
    finally:
        spark.conf.unset(coalescing)
    ledger = spark.read.parquet(f"{state}/copy_ledger")
    assert enriched > 0 and len(ledger.inputFiles()) == ledger.select("file_no").distinct().count() > 1


def test_departure_stream_equals_batch_grouping(spark, small_dir):
    data = TripData(spark, small_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = sorted(r.source_file for r in data.raw.trip_records.select("source_file").distinct().collect())
    half = len(files) // 2
    land(data.raw.trip_records, landing, files[:half])
    monitoring.start_departures_stream(trip_line_stream(spark, f"{landing}/*", 5), data.stations, out).awaitTermination()
    monitoring.compact_departures(spark, out)
    # More files after the compaction: reads combine the snapshot with newer batches.
    land(data.raw.trip_records, landing, files[half:])
    monitoring.start_departures_stream(trip_line_stream(spark, f"{landing}/*", 5), data.stations, out).awaitTermination()
    got = monitoring.departures_table(spark, out)
    want = (data.located.where(F.col("start_ts").isNotNull())
            .groupBy("season", "start_name", F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count("*").alias("trips")))
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_net_flow_stream_equals_batch_grouping(spark, small_dir):
    data = TripData(spark, small_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = sorted(r.source_file for r in data.raw.trip_records.select("source_file").distinct().collect())
    land(data.raw.trip_records, landing, files)
    monitoring.start_net_flow_stream(trip_line_stream(spark, f"{landing}/*", 7), data.stations, out).awaitTermination()
    got = monitoring.net_flow_table(spark, out)
    rows = data.located.select("season", "start_name", "end_name", "start_ts", "end_ts").collect()
    want = {}
    for r in rows:
        if r.start_ts is not None:
            key = (r.season, r.start_name, r.start_ts.date())
            want[key] = (want.get(key, (0, 0))[0] + 1, want.get(key, (0, 0))[1])
        if r.end_ts is not None:
            key = (r.season, r.end_name, r.end_ts.date())
            want[key] = (want.get(key, (0, 0))[0], want.get(key, (0, 0))[1] + 1)
    assert {(r.season, r.name, r.day): (r.departures, r.arrivals) for r in got.collect()} == want
    assert all(r.net_inflow == r.arrivals - r.departures for r in got.collect())


def test_scoring_stream_equals_batch_scoring(spark, small_dir):
    from tripflow.plans import model_jobs
    from tripflow.streaming import scoring

    data = TripData(spark, small_dir)
    model = model_jobs.fit_zone_classifier(data, "tree").model
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = sorted(r.source_file for r in data.raw.trip_records.select("source_file").distinct().collect())
    land(data.raw.trip_records, landing, files)
    scoring.start_scoring_stream(data.raw, trip_line_stream(spark, f"{landing}/*", 10), data.zones,
                                 model, out).awaitTermination()
    streamed = scoring.predictions_table(spark, out)
    batch = model_jobs.score_trips(model, data.zone_trips)
    assert rows_of(streamed.drop("trip_id")) == rows_of(batch.drop("trip_id"))
    assert streamed.count() == batch.count()


def test_refresh_in_any_order_equals_batch(spark, small_dir):
    data = TripData(spark, small_dir)
    table = tempfile.mkdtemp(prefix="refresh-")
    files = sorted(r.source_file for r in data.raw.trip_records.select("source_file").distinct().collect())
    dims = enrich.prepare_dimensions(data.raw)
    for f in reversed(files):
        refresh.refresh_file(data.raw, table, f, dims)
    refresh.refresh_file(data.raw, table, files[0])  # a rerun changes nothing
    got = refresh.current_table(spark, table)
    want = data.enriched.trips.select(*refresh.REFRESH_COLUMNS)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("job", ["stream_station_departures_hourly", "stream_station_net_flow_daily", "stream_station_busy_spells"])
def test_many_small_files_make_one_batch(spark, job):
    folder = tempfile.mkdtemp(prefix="many-files-")
    trip = ("2018/OD_2018-06.csv", "2018-06-03 08:00", "6001", "2018-06-03 08:20", "6002", 1200, 1, 6)
    lines = spark.createDataFrame([(trip[0], k, *trip[1:4], trip[4], k, *trip[6:]) for k in range(2, 10)], TRIP_LINE_SCHEMA)
    lines.repartition(4).write.parquet(f"{folder}/trip_records.parquet")
    stations = [("2018/Stations_2018.csv", c, f"Dock {c}", "45.5", "-73.5") for c in ("6001", "6002")]
    spark.createDataFrame(stations, "source_file string, code string, name string, latitude string, longitude string").write.parquet(f"{folder}/station_listings.parquet")
    for unused in ("weather_hourly", "source_files"):
        spark.range(1).write.parquet(f"{folder}/{unused}.parquet")
    rows = getattr(jobs, job)(spark, folder, f"{folder}/out").collect()
    assert max(r["trips" if "hourly" in job else "departures"] for r in rows) == 8
    assert [r.batch_id for r in read_batches(spark, f"{folder}/out/updates").select("batch_id").distinct().collect()] == [0]

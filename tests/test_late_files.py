"""Files that arrive late, in a refresh table and in a stream; heavily repeated lines; zones of odd stations."""

from __future__ import annotations

import json
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from tripflow.operators import zones
from tripflow.operators.ids import assign_trip_id
from tripflow.operators.ingest import typed_stations
from tripflow.plans import refresh
from tripflow.plans.context import TripData
from tripflow.plans.station_jobs import build_station_zones
from tripflow.streaming import ingest
from tripflow.streaming.sources import trip_line_stream
from tripflow.testing import rows_of


def _only(raw, files):
    """The raw tables as they were when only these trip files were listed."""
    others = ~F.col("file_name").startswith("OD")
    return replace(
        raw,
        trip_records=raw.trip_records.where(F.col("source_file").isin(files)),
        source_files=raw.source_files.where(others | F.col("file_path").isin(files)),
    )


def test_a_late_file_changes_no_other_file(spark, small_dir):
    raw = TripData(spark, small_dir).raw
    early, late, last = sorted(r[0] for r in raw.trip_records.select("source_file").distinct().collect())[:3]
    table = tempfile.mkdtemp(prefix="refresh-")
    refresh.load_all_files(_only(raw, [early, last]), table)
    before = refresh.current_table(spark, table)
    rows = rows_of(before)
    refresh.refresh_file(_only(raw, [early, late, last]), table, late)
    after = refresh.current_table(spark, table)
    assert rows_of(after.where(F.col("source_file") != late)) == rows
    assert after.where(F.col("source_file") == late).count() > 0
    assert after.select("trip_id").distinct().count() == after.count()


def test_a_file_without_rows_leaves_the_table_readable(spark, small_dir):
    raw = TripData(spark, small_dir).raw
    first, second = sorted(r[0] for r in raw.trip_records.select("source_file").distinct().collect())[:2]
    table = tempfile.mkdtemp(prefix="refresh-")
    empty = replace(_only(raw, [first, second]), trip_records=raw.trip_records.where(F.col("source_file") == first))
    refresh.load_all_files(empty, table)
    refresh.refresh_file(empty, table, second)
    assert refresh.current_table(spark, table).count() > 0


def test_the_stream_takes_files_that_were_not_listed(spark, small_dir):
    raw = TripData(spark, small_dir).raw
    early, late, last = sorted(r[0] for r in raw.trip_records.select("source_file").distinct().collect())[:3]
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    for part, files in enumerate(([early, last], [late])):
        lines = raw.trip_records.where(F.col("source_file").isin(files))
        lines.coalesce(1).write.parquet(f"{landing}/{part}")
        listed = _only(raw, [early, last])  # the late file is never listed
        ingest.start_ingest_stream(listed, trip_line_stream(spark, f"{landing}/*", 1), out).awaitTermination()
    streamed = ingest.enriched_table(spark, out)
    assert streamed.select("trip_id").distinct().count() == streamed.count()
    want = TripData(spark, small_dir).enriched.trips.where(F.col("source_file").isin(early, late, last))
    assert streamed.count() == want.count()


def test_a_line_with_many_copies_gets_distinct_ids(spark):
    line = spark.range(100_000).select(F.lit("2014/OD_2014-05.csv").alias("source_file"), F.lit(7).cast("long").alias("line_no"))
    assert assign_trip_id(line).select("trip_id").distinct().count() == 100_000


def test_all_positions_get_a_zone(spark, odd_dir):
    listings = spark.read.parquet(f"{odd_dir}/station_listings.parquet")
    positions = typed_stations(listings).select("name", "latitude", "longitude").distinct().dropna(subset=["latitude", "longitude"])
    found = build_station_zones(spark, odd_dir)
    assert found.count() == positions.count()
    assert found.select("zone").distinct().count() == 10


def test_few_positions_fill_all_zones(spark):
    rows = [(f"s{k}", 45.0 + k % 12 / 1000 + (k % 3), -73.0) for k in range(40)]
    catalogue = spark.createDataFrame(rows, "name string, latitude double, longitude double")
    for seed in range(3):
        assert zones.build_station_zones(catalogue, 10, seed).select("zone").distinct().count() == 10

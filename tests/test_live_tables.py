"""Tables kept current: route counts after refreshes, busy spells from a stream."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.plans import route_counts
from tripflow.plans.context import TripData
from tripflow.session import small_table
from tripflow.streaming import busy_spells
from tripflow.streaming.sources import TRIP_LINE_SCHEMA, trip_line_stream
from tripflow.testing import rows_of


def test_route_counts_after_refreshes_in_any_order(spark, small_dir, monkeypatch):
    data = TripData(spark, small_dir)
    records, stations = data.raw.trip_records, small_table(data.stations)
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    table = tempfile.mkdtemp(prefix="routes-")
    assert route_counts.route_counts(spark, table).count() == 0
    # An earlier version of the first files lacks a third of their lines.
    route_counts.refresh_route_counts(records.where("line_no % 3 != 0"), stations, table, files[:5])
    route_counts.refresh_route_counts(records, stations, table, files[3:])
    for name in (files[4], files[0], files[2], files[1], files[0]):
        route_counts.refresh_route_counts(records, stations, table, [name])
    want = rows_of(data.located.groupBy("season", "start_name", "end_name").agg(F.count("*").alias("trips")))
    assert rows_of(route_counts.route_counts(spark, table)) == want

    def stop():
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(route_counts.time, "time_ns", stop)
    with pytest.raises(RuntimeError):
        route_counts.refresh_route_counts(records.limit(0), stations, table, files[:1])
    assert rows_of(route_counts.route_counts(spark, table)) == want
    monkeypatch.undo()
    route_counts.refresh_route_counts(records.limit(0), stations, table, files)
    assert route_counts.route_counts(spark, table).count() == 0


def _line(minute, code="1", second=0):
    """A made-up trip line that starts some minutes after noon."""
    start = dt.datetime(2018, 5, 1, 12) + dt.timedelta(minutes=minute, seconds=second)
    return "2018/OD_2018-05.csv", minute, str(start), code, "2018-05-01 20:00:00", "2", 60, 1, 6


def test_late_departures_correct_reported_spells(spark):
    stations = spark.createDataFrame([(2018, "1", "A"), (2018, "1", "A"), (2018, "2", None)], "season int, code string, name string")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="spells-")
    batches = [
        [_line(0), _line(15), _line(30), _line(46)],
        [_line(100), _line(0), _line(110), _line(120)],  # the second trip is a copy
        [_line(38, second=1)],  # joins the spell at noon with the departure at 46
        [_line(300, code="2"), _line(300, code="9")],  # no named station
        [_line(400)],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, TRIP_LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k}")
        busy_spells.start_busy_spells_stream(trip_line_stream(spark, f"{landing}/*", 1), stations, out).awaitTermination()
        if k == 2:
            busy_spells.compact_busy_spells(spark, out)
    noon = lambda m: dt.datetime(2018, 5, 1, 12) + dt.timedelta(minutes=m)
    final = [(2018, "A", noon(0), noon(46), 5), (2018, "A", noon(100), noon(120), 3)]
    assert sorted(tuple(r) for r in busy_spells.busy_spells_table(spark, out).collect()) == final
    reports = {}
    for r in spark.read.parquet(f"{out}/reports").collect():
        reports.setdefault(r.batch_id, []).append((r.spell_start, r.spell_end, r.departures))
    assert reports == {0: [(noon(0), noon(30), 3)], 2: [(noon(0), noon(46), 5)], 4: [(noon(100), noon(120), 3)]}
    late = spark.read.parquet(f"{out}/late_departures").collect()
    assert [(r.batch_id, r.name, r.departed_at, r.departures) for r in late] == [(2, "A", noon(38) + dt.timedelta(seconds=1), 1)]


def test_spells_of_shuffled_batches_equal_those_of_one(spark, medium_dir):
    data = TripData(spark, medium_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    data.raw.trip_records.repartition(3, "line_no").write.parquet(f"{landing}/all")
    tables = []
    for files in (1, 100):
        out = tempfile.mkdtemp(prefix="spells-")
        busy_spells.start_busy_spells_stream(trip_line_stream(spark, f"{landing}/*", files), data.stations, out).awaitTermination()
        tables.append(rows_of(busy_spells.busy_spells_table(spark, out)))
    assert tables[0] == tables[1] and tables[0]

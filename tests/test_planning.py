"""Fleet planning: bikes in use, rebalancing and demand, on small hand-made rides and real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators import approx, planning
from tripflow.plans import model_jobs, planning_jobs
from tripflow.testing import diff, duckdb_connection, duckdb_rows, rows_of


def _rides(spark, rows):
    """Made-up rides (start, end) between stations a and b of one season."""
    df = spark.createDataFrame([(2018, "a", "b", s, e) for s, e in rows],
                               "season int, start_station_code string, end_station_code string, s string, e string")
    return df.select("season", "start_station_code", "end_station_code",
                     F.col("s").cast("timestamp_ntz").alias("start_ts"), F.col("e").cast("timestamp_ntz").alias("end_ts"))


def test_bikes_in_use_over_midnight_and_quiet_days(spark):
    rides = _rides(spark, [
        ("2018-05-01 10:00:00", "2018-05-01 11:00:00"),
        ("2018-05-01 11:00:00", "2018-05-02 00:00:00"),  # hands over at 11, ends at midnight
        ("2018-05-01 23:00:00", "2018-05-05 08:00:00"),  # out for days
        ("2018-05-05 09:00:00", "2018-05-05 08:00:00"),  # ends before it starts
        ("2018-05-06 09:00:00", None),
    ])
    got = {r.day.day: (r.trips, r.peak_bikes, r.peak_at) for r in planning.peak_bikes_in_use(rides).collect()}
    at = lambda day, hour: dt.datetime(2018, 5, day, hour)
    assert got == {1: (3, 2, at(1, 23)), 2: (1, 1, at(2, 0)), 3: (1, 1, at(3, 0)), 4: (1, 1, at(4, 0)), 5: (1, 1, at(5, 0))}


def test_no_rides_give_no_days(spark):
    assert planning.peak_bikes_in_use(_rides(spark, [("2018-05-01 10:00:00", None)])).count() == 0


def test_need_is_taken_at_the_earliest_busiest_hour(spark):
    rides = _rides(spark, [("2018-05-01 08:10:00", "2018-05-01 08:30:00"), ("2018-05-01 08:20:00", None),
                           ("2018-05-01 09:10:00", "2018-05-01 09:30:00"), ("2018-05-01 09:20:00", None)])
    stations = spark.createDataFrame([(2018, "a", None, 1.0, 2.0), (2018, "a", None, 1.0, 2.0), (2018, "b", "B", 1.0, 3.0)],
                                     "season int, code string, name string, latitude double, longitude double")
    zones = spark.createDataFrame([(None, 1.0, 2.0, 0), ("B", 1.0, 3.0, 1)], "name string, latitude double, longitude double, zone int")
    needs = planning.station_needs(rides, stations, zones)
    assert {r.zone: (r.departures, r.arrivals, r.need) for r in needs.collect()} == {0: (4, 0, 2), 1: (0, 2, 0)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rebalancing_sums_per_day_match_duckdb(spark, request, folder):
    folder = request.getfixturevalue(folder)
    plan = planning_jobs.station_rebalancing_plan(spark, folder).drop("zone")
    sums = plan.groupBy("day").agg(*[F.sum(c).alias(c) for c in plan.columns if c != "day"])
    got, want = rows_of(sums), duckdb_rows(duckdb_connection(folder), planning_jobs.REBALANCING_PER_DAY_SQL, sums.columns)
    assert got == want, diff(got, want)


def test_demand_forecast_beats_the_mean(spark, medium_dir):
    rows = planning_jobs.forecast_hourly_demand(spark, medium_dir).collect()
    hours = sorted(r.hour_start for r in rows)
    assert len(set(hours)) == len(rows) and hours[-1] - hours[0] == dt.timedelta(hours=len(rows) - 1)
    assert all(r.forecast >= 0 for r in rows)
    error = lambda f: sum((r.departures - f(r)) ** 2 for r in rows)
    mean = sum(r.departures for r in rows) / len(rows)
    assert error(lambda r: r.forecast) < error(lambda r: mean)


def test_backtest_beats_the_mean_where_trips_suffice(spark, small_dir):
    rows = model_jobs.backtest_coordinate_models(spark, small_dir).collect()
    assert len(rows) == 10 and all(r.rmse < r.mean_rmse for r in rows if r.train_trips >= 1000)


def test_top_items_hold_null_and_ties(spark):
    rows = [(1, None)] * 9 + [(1, "c")] * 4 + [(1, "b")] * 4 + [(1, "a")] * 3 + [(2, "a")]
    top = approx.approx_top_k(spark.createDataFrame(rows, "season int, name string"), "season", "name", 3)
    assert sorted((r.season, r.rank, r.name, r.estimate) for r in top.collect()) == [(1, 1, None, 9), (1, 2, "b", 4), (1, 3, "c", 4), (2, 1, "a", 1)]


def test_standing_times_match_a_queue(spark):
    """Made-up rides between two stations, with ties, bikes brought and an end at the same second."""
    import random
    from collections import defaultdict, deque

    rng = random.Random(3)
    clock = lambda: dt.datetime(2018, 5, 1) + dt.timedelta(minutes=rng.randrange(300))
    rows = [(2018, rng.choice("abc"), rng.choice(["a", "b", None]), clock(), clock() if rng.random() < 0.9 else None) for _ in range(400)]
    rides = spark.createDataFrame(rows, "season int, start_station_code string, end_station_code string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    listed = [(2018, "a", "A"), (2018, "a", "A"), (2018, "b", "B"), (2018, "b", "A"), (2018, "d", "D"), (2018, "c", None)]
    stations = spark.createDataFrame(listed, "season int, code string, name string")
    events = []
    for _, code, name in set(listed):
        if name:
            events += [(s, 1, name) for _, start, _, s, _ in rows if start == code]
            events += [(e, 0, name) for _, _, end, _, e in rows if end == code and e]
    standing, stays, counts = defaultdict(deque), defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for ts, leaves, name in sorted(events):
        counts[name][leaves] += 1
        if not leaves:
            standing[name].append(ts)
        elif standing[name]:
            stays[name].append((ts - standing[name].popleft()).total_seconds())
        else:
            counts[name][2] += 1
    want = {n: (*c, len(standing[n]), pytest.approx(sum(stays[n]) / len(stays[n])), max(stays[n])) for n, c in counts.items()}
    got = {r.name: (r.arrivals, r.departures, r.brought, r.left_over, r.mean_standing_sec, r.longest_standing_sec)
           for r in planning.station_standing_times(rides, stations).collect()}
    assert got == want

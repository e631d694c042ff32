"""Zones, order statistics, approximate aggregates and reports on hand-built data."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tripflow.operators import approx, reports, zones


def planted_points(spark, k=10, per_zone=20, seed=3):
    rnd = random.Random(seed)
    rows = []
    for z in range(k):
        cx, cy = 45.0 + (z % 5) * 0.1, -73.0 - (z // 5) * 0.1
        for i in range(per_zone):
            rows.append((f"z{z}-{i:03d}", cx + rnd.uniform(-0.01, 0.01), cy + rnd.uniform(-0.01, 0.01)))
    return spark.createDataFrame(rows, "name string, latitude double, longitude double")


def test_zones_recover_planted_clusters_and_are_partition_independent(spark):
    pts = planted_points(spark)
    a = {r.name: r.zone for r in zones.build_station_zones(pts).collect()}
    b = {r.name: r.zone for r in zones.build_station_zones(pts.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    groups = {}
    for name, zone in a.items():
        groups.setdefault(name.split("-")[0], set()).add(zone)
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 10
    # Zones are numbered by their smallest member name.
    firsts = sorted((min(n for n in a if a[n] == z), z) for z in set(a.values()))
    assert [z for _, z in firsts] == list(range(10))


def test_zones_are_converged(spark):
    rnd = random.Random(9)
    rows = [(f"s{i}", 45 + rnd.random() * 0.2, -73 - rnd.random() * 0.2) for i in range(400)]
    assigned = zones.build_station_zones(spark.createDataFrame(rows, "name string, latitude double, longitude double")).collect()
    centres = {}
    for r in assigned:
        centres.setdefault(r.zone, []).append((r.latitude, r.longitude))
    means = {z: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for z, v in centres.items()}
    for r in assigned:
        own = math.dist((r.latitude, r.longitude), means[r.zone]) ** 2
        best = min(math.dist((r.latitude, r.longitude), m) ** 2 for m in means.values())
        assert own <= best * (1 + 1e-4) + 1e-18


def test_duration_order_statistics(spark):
    rnd = random.Random(4)
    rows = [(2018, rnd.randrange(2), rnd.choice([60, 60, 120, 300, 301, 7200])) for _ in range(777)]
    rows += [(2019, 1, None), (2019, None, 50)]
    df = spark.createDataFrame(rows, "season int, is_member int, duration_sec int")
    got = {(r.season, r.is_member): r for r in reports.duration_stats_by_season_member(df).collect()}
    assert (2019, 1) not in got
    for (s, m), r in got.items():
        vals = sorted(d for ss, mm, d in rows if ss == s and mm == m and d is not None)
        n = len(vals)
        assert r.n == n and r.max_sec == vals[-1]
        assert r.median_sec == vals[math.ceil(n * 0.5) - 1] and r.p90_sec == vals[math.ceil(n * 0.9) - 1]
        assert math.isclose(r.mean_sec, sum(vals) / n)


def test_top_items_bounds_on_a_skewed_group(spark):
    rnd = random.Random(2)
    # One hub carries a third of the rows.
    names = ["hub"] * 3000 + [f"s{rnd.randrange(400)}" for _ in range(6000)]
    df = spark.createDataFrame([(1, n) for n in names], "season int, start_name string").repartition(6)
    est = {r.start_name: r.estimate for r in approx.approx_top_k(df, "season", "start_name", 10).collect()}
    exact = {}
    for n in names:
        exact[n] = exact.get(n, 0) + 1
    bound = len(names) / 1000
    for n, e in est.items():
        assert abs(exact[n] - e) <= bound
    assert "hub" in est


def test_ridership_conditions_split_and_dedupe(spark):
    rows = [("Rain,Fog", 10.0, 1), ("Rain, Rain", 20.0, 0), (None, None, 1), ("NA", 5.0, None), ("", 1.0, 1)]
    df = spark.createDataFrame(rows, "weather string, temperature double, is_member int")
    got = {r.condition: r for r in reports.ridership_by_weather_condition(df).collect()}
    assert got["Rain"].trips == 2 and got["Fog"].trips == 1
    assert got["unknown"].trips == 3 and math.isclose(got["unknown"].mean_temperature, 3.0)
    assert math.isclose(got["unknown"].member_share, 1.0)


def test_station_activity_counts_round_trips_both_ways(spark):
    rows = [(2018, "A", "A"), (2018, "A", "B"), (2019, "B", "A")]
    df = spark.createDataFrame(rows, "season int, start_name string, end_name string")
    got = {(r.season, r.name): (r.departures, r.arrivals, r.net_inflow) for r in reports.station_activity_by_season(df).collect()}
    assert got == {(2018, "A"): (2, 1, -1), (2018, "B"): (0, 1, 1), (2019, "A"): (0, 1, 1), (2019, "B"): (1, 0, -1)}


def test_zone_hour_net_flow(spark):
    import datetime as dt

    rows = [(0, 1, dt.datetime(2018, 6, 1, 8, 5), dt.datetime(2018, 6, 1, 8, 50)),
            (1, 1, dt.datetime(2018, 6, 1, 9, 0), None),
            (1, 0, dt.datetime(2018, 6, 1, 8, 10), dt.datetime(2018, 6, 1, 9, 1))]
    df = spark.createDataFrame(rows, "start_zone int, end_zone int, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = {(r.zone, r.hour): (r.departures, r.arrivals, r.net_inflow) for r in reports.zone_hour_net_flow(df).collect()}
    assert got == {(0, 8): (1, 0, -1), (1, 8): (1, 1, 0), (1, 9): (1, 0, -1), (0, 9): (0, 1, 1)}

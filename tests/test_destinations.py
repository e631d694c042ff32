"""Ranking of end stations, ridership subtotals and the adaptive grid."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from tripflow.operators import catalogue, ranking, reports
from tripflow.plans import model_jobs, report_jobs
from tripflow.plans.context import TripData


def _trips(spark, rows):
    """Made-up trips (start, end, how often) on a Monday morning."""
    rows = [(a, b, 2, 8) for a, b, n in rows for _ in range(n)]
    return spark.createDataFrame(rows, "start_name string, end_name string, day_of_week int, hour int")


def test_ranking_leans_on_common_contexts(spark):
    seen = _trips(spark, [("a", "x", 5), ("a", "y", 1), ("b", "z", 30), ("b", "y", 12), ("c", "w", 1), ("c", "v", 1)])
    tables = ranking.fit_destination_ranking(seen, places=3)
    asked = spark.createDataFrame([("a", "x", 2, 8), ("c", "v", None, None), ("new", "z", 1, 23)], "start_name string, end_name string, day_of_week int, hour int")
    found = {r.start_name: r.stations for r in ranking.rank_destinations(asked, tables).collect()}
    assert found["a"][0] == "x" and len(set(found["a"])) == 3
    assert found["c"][0] == "z" or set(found["c"]) >= {"v", "w"}
    assert found["new"] == ["z", "y", "x"]  # an unseen start station gets the most popular ends


def test_every_later_trip_is_ranked(spark, medium_dir):
    rows = {r.k: r for r in model_jobs.rank_destination_stations(spark, medium_dir).collect()}
    assert sorted(rows) == [1, 3, 10] and len({r.test_trips for r in rows.values()}) == 1
    rates = [rows[k].hit_rate for k in (1, 3, 10)]
    assert 0 <= rates[0] <= rates[1] <= rates[2] <= 1
    assert rates[2] > rows[10].popular_hit_rate


def test_without_earlier_seasons_nothing_is_ranked(spark):
    none = _trips(spark, [("a", "x", 1)]).limit(0)
    ranked = ranking.rank_destinations(_trips(spark, [("a", "x", 2)]), ranking.fit_destination_ranking(none))
    assert [tuple(r) for r in ranking.hit_rates(ranked, [], (1, 10)).collect()] == [(1, 2, 0.0, 0.0), (10, 2, 0.0, 0.0)]


def test_every_subtotal_equals_its_own_query(spark, small_dir):
    columns = ["season", "start_zone", "is_member"]
    trips = TripData(spark, small_dir).zone_trips.select(*columns, "start_name", "end_name").cache()
    rows = reports.ridership_subtotals(trips).collect()
    found = {(r.level, r.season, r.start_zone, r.is_member): r for r in rows}
    assert len(found) == len(rows)
    expected = 0
    for size in range(4):
        for level in itertools.combinations(columns, size):
            own = trips.groupBy(*level).agg(F.count("*").alias("trips"), F.count_distinct("start_name", "end_name").alias("routes"))
            for r in own.collect():
                expected += 1
                values = r.asDict()
                row = found[(",".join(level) or "all", *[values.get(c) for c in columns])]
                assert row.trips == r.trips and abs(row.routes_estimate - r.routes) <= 0.05 * r.routes
    assert expected == len(rows)


def test_grid_cells_cover_all_points(spark, medium_dir):
    cells = report_jobs.adaptive_destination_grid(spark, medium_dir).collect()
    total = sum(c.trips for c in cells)
    located = TripData(spark, medium_dir).located.where("end_latitude is not null and end_longitude is not null")
    assert total == located.count()
    assert all(c.trips * 100 <= total or c.level == 20 for c in cells)


def test_network_changes_skip_a_missing_season(spark):
    listed = [(2014, "1", "A"), (2014, "2", "B"), (2017, "1", "A"), (2017, "3", "C"), (2018, "3", "C")]
    stations = spark.createDataFrame(listed, "season int, code string, name string")
    trips = spark.createDataFrame([(2017, "C"), (2017, "A"), (2014, "A")], "season int, start_name string")
    rows = catalogue.station_network_changes(stations, trips).orderBy("season").collect()
    assert [tuple(r) for r in rows] == [(2014, 2, None, None, None), (2017, 2, 1, 1, 1), (2018, 1, 0, 1, 0)]

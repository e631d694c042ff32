"""Ingest operators on small hand-built tables, including malformed and repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators import catalogue, ids, ingest, joins
from tripflow.plans import enrich
from tripflow.sources import listing
from tripflow.sources.tables import RawTables

TRIP_COLS = "source_file string, line_no long, start_date string, start_station_code string, end_date string, " \
            "end_station_code string, duration_sec int, is_member int, n_fields int"
STATION_COLS = "source_file string, code string, name string, latitude string, longitude string"
WEATHER_COLS = "source_file string, date_time string, year int, month string, day string, time string, " \
               "temp_c double, temp_flag string, dew_point_c double, rel_hum_pct int, wind_spd_kmh int, " \
               "visibility_km double, stn_press_kpa double, weather string"
LISTING_COLS = "file_path string, folder string, file_name string, header string, size_bytes long, modified_at timestamp"
TRIP_HEADER = "start_date,start_station_code,end_date,end_station_code,duration_sec,is_member"
STATION_HEADER = "code,name,latitude,longitude"
WEATHER_HEADER = "Local Hour,Year,Month,Day,Time,Temp (°C),Temp Qual,Dew Pt (°C),Humidity (%),Wind (km/h),Vis (km),Pressure (kPa),Weather"
NOW = dt.datetime(2020, 1, 1)


def listing_rows(extra=()):
    return [
        (".DS_Store", "", ".DS_Store", None, 10, NOW),
        ("2018/.DS_Store", "2018", ".DS_Store", None, 10, NOW),
        ("2018/OD_2018-06.csv", "2018", "OD_2018-06.csv", TRIP_HEADER, 10, NOW),
        ("2018/OD_2018-07.csv", "2018", "OD_2018-07.csv", TRIP_HEADER, 10, NOW),
        ("2018/Stations_2018.csv", "2018", "Stations_2018.csv", STATION_HEADER, 10, NOW),
        ("weather/hourly_2018-06.csv", "weather", "hourly_2018-06.csv", WEATHER_HEADER, 10, NOW),
        *extra,
    ]


def weather_row(day, time, temp, text=None):
    return ("weather/hourly_2018-06.csv", f"2018-06-{day} {time}", 2018, "06", day, time, temp, None,
            None, None, None, None, None, text)


@pytest.fixture()
def raw(spark):
    trips = [
        ("2018/OD_2018-06.csv", 2, "2018-06-03 08:59:00", "6001", "2018-06-03 09:10:00", "6002", 660, 1, 6),
        ("2018/OD_2018-06.csv", 2, "2018-06-03 08:59:00", "6001", "2018-06-03 09:10:00", "6002", 660, 1, 6),  # loaded twice
        ("2018/OD_2018-06.csv", 3, "2018-06-03 10:00", "6001", "2018-06-03 10:30", "9999", 1800, 0, 6),  # unknown end
        ("2018/OD_2018-06.csv", 4, "2018-06-03 10:00", "6001", None, None, None, None, 5),  # malformed
        ("2018/OD_2018-06.csv", 5, "NULL", "6001", "2018-06-03 10:30", "6002", 1800, 0, 6),  # bad time
        ("2018/OD_2018-07.csv", 2, "2018-06-13 11:00:00", "6003", "2018-06-13 11:20:00", "6001", 1200, 1, 6),
        ("2018/OD_2018-07.csv", 3, "2018-06-13 12:00:00", "6001", "2018-06-13 12:20:00", "6001", 1200, 1, 6),
    ]
    stations = [
        ("2018/Stations_2018.csv", "6001", "Mill / Canal", "45.5", "-73.6"),
        ("2018/Stations_2018.csv", "6002", "Dock / Pier", "45.50", "-73.60"),
        ("2018/Stations_2018.csv", "6003", "Park / Lane", "45.51", "-73.61"),
        ("2018/Stations_2018.csv", "6003", "Park / Lane West", "45.52", "-73.62"),  # code listed twice
        ("2018/Stations_2018.csv", "6004", "Nowhere", "n/a", ""),
    ]
    weather = [
        weather_row("03", "08:00", 17.5, "Rain,Fog"),
        weather_row("03", "10:00", None, None),
        weather_row("13", "11:00", 20.0, "Clear"),
        weather_row("13", "11:00", 21.0, "NA"),  # second reading of one hour
    ]
    return RawTables(
        trip_records=spark.createDataFrame(trips, TRIP_COLS),
        station_listings=spark.createDataFrame(stations, STATION_COLS),
        weather_hourly=spark.createDataFrame(weather, WEATHER_COLS),
        source_files=spark.createDataFrame(listing_rows(), LISTING_COLS),
    )


def test_scan_seasons_ignores_ds_store_and_weather(raw):
    kinds = {r.file_path: (r.season, r.kind) for r in listing.scan_seasons(raw.source_files).collect()}
    assert kinds[".DS_Store"] == (None, "other")
    assert kinds["2018/.DS_Store"] == (None, "other")
    assert kinds["2018/OD_2018-06.csv"] == (2018, "trips")
    assert kinds["2018/Stations_2018.csv"] == (2018, "stations")
    assert kinds["weather/hourly_2018-06.csv"] == (None, "weather")


def test_header_check_statuses(spark):
    rows = listing_rows([
        ("2019/OD_2019-06.csv", "2019", "OD_2019-06.csv",
         "start_station_code,start_date,end_station_code,end_date,duration_sec,is_member", 1, NOW),
        ("2019/OD_2019-07.csv", "2019", "OD_2019-07.csv", "start_date,start_station_code,end_date,duration_sec,is_member", 1, NOW),
        ("2019/Stations_2019.csv", "2019", "Stations_2019.csv", "code,name,latitude,longitude,pk", 1, NOW),
    ])
    report = {r.file_path: r for r in listing.validate_source_headers(spark.createDataFrame(rows, LISTING_COLS)).collect()}
    assert report["2018/OD_2018-06.csv"].status == "ok"
    assert report["weather/hourly_2018-06.csv"].status == "ok"
    assert report["2019/OD_2019-06.csv"].status == "reordered"
    assert report["2019/OD_2019-07.csv"].status == "missing"
    assert report["2019/OD_2019-07.csv"].missing_columns == ["end_station_code"]
    assert report["2019/Stations_2019.csv"].status == "extra"
    assert report["2019/Stations_2019.csv"].extra_columns == ["pk"]
    with pytest.raises(ValueError, match="OD_2019-07"):
        listing.require_valid_headers(spark.createDataFrame(rows, LISTING_COLS))


def test_malformed_lines_drop_whatever_is_selected(raw):
    scanned = ingest.scan_trips(raw.trip_records)
    assert scanned.count() == 6
    assert scanned.select("line_no").where(F.col("line_no") == 4).count() == 0


def test_coordinates_compare_as_numbers(raw):
    stations = ingest.typed_stations(raw.station_listings)
    cat = catalogue.station_catalogue(stations.select("name", "latitude", "longitude").union(
        stations.where(F.col("code") == "6001").select("name", F.lit(45.50).alias("latitude"), F.lit(-73.60).alias("longitude"))))
    mill = cat.where(F.col("name") == "Mill / Canal").collect()
    assert len(mill) == 1 and mill[0].latitude == 45.5
    nowhere = stations.where(F.col("code") == "6004").first()
    assert nowhere.latitude is None and nowhere.longitude is None


def test_endpoint_join_keeps_one_row_per_matching_station_row(raw):
    located = joins.join_trip_endpoints(ingest.typed_trips(raw.trip_records), ingest.typed_stations(raw.station_listings))
    by_line = located.groupBy("source_file", "line_no").count().collect()
    counts = {(r.source_file, r.line_no): r["count"] for r in by_line}
    assert counts[("2018/OD_2018-06.csv", 2)] == 2  # the line was loaded twice
    assert ("2018/OD_2018-06.csv", 3) not in counts  # unknown end code
    assert counts[("2018/OD_2018-07.csv", 2)] == 2  # start code listed twice


def test_weather_join_matches_the_floored_hour_and_repeats_for_two_readings(raw):
    located = joins.join_trip_endpoints(ingest.typed_trips(raw.trip_records), ingest.typed_stations(raw.station_listings))
    joined = joins.join_hourly_weather(located, ingest.normalized_weather(raw.weather_hourly))
    temps = sorted((r.line_no, r.source_file[-6:-4], r.temperature) for r in joined.collect())
    assert (2, "06", 17.5) in temps  # 08:59 matches the 08:00 reading
    assert sum(1 for t in temps if t[:2] == (2, "07")) == 4  # two station rows x two readings


def test_enriched_ids_are_distinct_and_stable(raw, spark):
    first = enrich.ingest_enriched_trips(raw).trips
    rows = first.collect()
    # Two copies of one line, plus a doubled start code times two readings; the
    # 12:00 trip has no reading for its hour.
    assert len({r.trip_id for r in rows}) == len(rows) == 2 + 4
    shuffled = RawTables(
        trip_records=raw.trip_records.repartition(3).orderBy(F.rand(7)),
        station_listings=raw.station_listings.repartition(2),
        weather_hourly=raw.weather_hourly.orderBy(F.desc("temp_c")),
        source_files=raw.source_files,
    )
    again = enrich.ingest_enriched_trips(shuffled).trips
    key = lambda df: sorted((r.trip_id, r.source_file, r.line_no, r.start_name, r.temperature) for r in df.collect())
    assert key(first) == key(again)


def test_trips_kept_without_weather(raw):
    result = enrich.ingest_enriched_trips(raw, with_weather=False).trips
    assert result.where(F.col("temperature").isNotNull()).count() == 0
    # Copies, the doubled start code, the round trip and the line with an
    # unparsable time: without a weather join nothing needs the start hour.
    assert result.count() == 2 + 2 + 1 + 1


def test_assign_trip_id_gives_copies_distinct_ids(raw):
    typed = ingest.typed_trips(raw.trip_records)
    out = ids.assign_trip_id(typed).collect()
    assert len(out) == typed.count()
    assert len({r.trip_id for r in out}) == len(out)


def test_trip_id_range_is_checked(spark):
    df = spark.createDataFrame([(0, 1 << 40, 0)], "f int, l long, v int")
    with pytest.raises(Exception, match="trip id out of range"):
        df.select(ids.pack_trip_id(F.col("f"), F.col("l"), F.col("v"))).collect()


def test_station_moves_and_code_reassignments(spark):
    rows = [
        (2017, "6001", "Lespérine / Vigne", 45.5, -73.6),  # decomposed accent
        (2018, "6001", "Lespérine / Vigne ", 45.5, -73.6),  # trailing space
        (2019, "6001", "Dock / Pier", 45.6, -73.5),  # code reassigned
        (2018, "6002", "Dock / Pier", 45.6001, -73.5),  # station moved a little
    ]
    stations = spark.createDataFrame(rows, "season int, code string, name string, latitude double, longitude double")
    moves = {r.name: r for r in catalogue.station_moves_between_seasons(stations).collect()}
    assert set(moves) == {"Dock / Pier"}
    assert moves["Dock / Pier"].n_positions == 2
    assert 10.0 < moves["Dock / Pier"].max_distance_m < 12.0
    assert (moves["Dock / Pier"].first_season, moves["Dock / Pier"].last_season) == (2018, 2019)
    codes = {r.code: r for r in catalogue.station_code_reassignments(stations).collect()}
    assert set(codes) == {"6001"}
    assert codes["6001"].names == ["dock / pier", "lespérine / vigne"]
    assert codes["6001"].seasons == [2017, 2018, 2019]


def test_union_seasons_matches_by_name(spark):
    from tripflow.sources.tables import union_seasons

    a = spark.createDataFrame([("x", 1)], "name string, n int")
    b = spark.createDataFrame([(2, "y")], "n int, name string")
    assert sorted(tuple(r) for r in union_seasons([a, b, a]).collect()) == [("x", 1), ("x", 1), ("y", 2)]
    c = spark.createDataFrame([(2,)], "m int")
    try:
        union_seasons([a, c]).collect()
    except Exception:
        pass
    else:
        raise AssertionError("mismatched columns accepted")


def test_zone_join_by_name_multiplies_and_by_position_does_not(spark):
    zones = spark.createDataFrame(
        [("A", 45.0, -73.0, 0), ("A", 45.1, -73.0, 1), ("B", 45.5, -73.5, 2)],
        "name string, latitude double, longitude double, zone int")
    trips = spark.createDataFrame(
        [(1, "A", 45.0, -73.0, "B", 45.5, -73.5)],
        "trip_id long, start_name string, start_latitude double, start_longitude double, "
        "end_name string, end_latitude double, end_longitude double")
    assert joins.join_trip_zones(trips, zones).count() == 2
    exact = joins.join_trip_zones(trips, zones, by_position=True).collect()
    assert [(r.start_zone, r.end_zone) for r in exact] == [(0, 2)]



def test_line_numbers_of_any_size_get_distinct_ids(raw, spark):
    far = raw.trip_records.withColumn("line_no", F.col("line_no") + (1 << 40))
    both = RawTables(raw.trip_records.unionByName(far), raw.station_listings, raw.weather_hourly, raw.source_files)
    known = {r.trip_id for r in enrich.ingest_enriched_trips(raw).trips.collect()}
    trips = [r.trip_id for r in enrich.ingest_enriched_trips(both).trips.collect()]
    assert len(set(trips)) == len(trips) == 2 * len(known)
    assert known < set(trips)  # the near lines keep their ids
    assigned = ids.assign_trip_id(ingest.typed_trips(both.trip_records))
    assert assigned.select("trip_id").distinct().count() == assigned.count() == both.trip_records.where("n_fields = 6").count()

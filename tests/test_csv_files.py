"""Reading a folder of raw CSV exports into the four line tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tripflow.plans import enrich
from tripflow.sources import csv_files

WEATHER_HEADER = "Local Hour,Year,Month,Day,Time,Temp (°C),Temp Qual,Dew Pt (°C),Humidity (%),Wind (km/h),Vis (km),Pressure (kPa),Weather"


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def make_folder():
    # Made-up exports for the test: two seasons, one file with reordered
    # columns, malformed lines, quoted fields and a hidden file.
    root = tempfile.mkdtemp(prefix="exports-")
    write(f"{root}/2018/OD_2018-06.csv", [
        "start_date,start_station_code,end_date,end_station_code,duration_sec,is_member",
        "2018-06-03 08:59:00,6001,2018-06-03 09:10:00,6002,660,1",
        "2018-06-03 10:00:00,6001,2018-06-03 10:30:00,6002,1800",
        "2018-06-03 11:00:00,6002,2018-06-03 11:30:00,6001,1800,0,x",
        ",6001,2018-06-03 12:30:00,6002,1800,0",
    ])
    write(f"{root}/2018/OD_2018-07.csv", [
        "start_station_code,start_date,end_station_code,end_date,duration_sec,is_member",
        "6002,2018-07-01 07:00,6001,2018-07-01 07:20,1200,1",
    ])
    write(f"{root}/2018/Stations_2018.csv", [
        "code,name,latitude,longitude",
        '6001,"Mill / Canal, north side",45.5,-73.6',
        "6002,Dock / Pier,45.510000,n/a",
    ])
    write(f"{root}/weather/hourly_2018-06.csv", [
        WEATHER_HEADER,
        '2018-06-03 08:00,2018,06,03,08:00,17.5,,10.1,70,12,24.1,101.2,"Rain,Fog"',
        "2018-06-03 09:00,2018,06,03,09:00,,M,,,,,,",
    ])
    write(f"{root}/.DS_Store", ["binary"])
    return root


def test_trip_lines_keep_numbers_counts_and_map_columns_by_header(spark):
    root = make_folder()
    trips = {(r.source_file, r.line_no): r for r in csv_files.read_trip_records(spark, root).collect()}
    first = trips[("2018/OD_2018-06.csv", 2)]
    assert (first.start_station_code, first.duration_sec, first.is_member, first.n_fields) == ("6001", 660, 1, 6)
    assert trips[("2018/OD_2018-06.csv", 3)].n_fields == 5 and trips[("2018/OD_2018-06.csv", 3)].is_member is None
    assert trips[("2018/OD_2018-06.csv", 4)].n_fields == 7
    assert trips[("2018/OD_2018-06.csv", 5)].start_date is None
    moved = trips[("2018/OD_2018-07.csv", 2)]
    assert (moved.start_date, moved.start_station_code, moved.end_station_code) == ("2018-07-01 07:00", "6002", "6001")


def test_quoted_fields_stations_and_weather(spark):
    root = make_folder()
    stations = {r.code: r for r in csv_files.read_station_listings(spark, root).collect()}
    assert stations["6001"].name == "Mill / Canal, north side"
    assert stations["6002"].longitude == "n/a"
    weather = sorted(csv_files.read_weather_hourly(spark, root).collect(), key=lambda r: r.time)
    assert weather[0].weather == "Rain,Fog" and weather[0].temp_c == 17.5 and weather[0].year == 2018
    assert weather[1].temp_c is None and weather[1].temp_flag == "M"


def test_listing_and_enrichment_from_raw_files(spark):
    root = make_folder()
    raw = csv_files.read_data_folder(spark, root)
    listing = {r.file_path: r for r in raw.source_files.collect()}
    assert listing["2018/OD_2018-07.csv"].header.startswith("start_station_code,")
    assert listing["2018/Stations_2018.csv"].folder == "2018"
    assert listing["weather/hourly_2018-06.csv"].file_name == "hourly_2018-06.csv"
    trips = enrich.ingest_enriched_trips(raw).table().collect()
    assert [(t.start_name, t.end_name, t.temperature, t.weather) for t in trips] == [
        ("Mill / Canal, north side", "Dock / Pier", 17.5, "Rain,Fog")
    ]


def test_round_trip_of_trip_lines(spark, small_dir):
    # Write the six-field lines of one file as CSV and read them back.
    records = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    name = records.where(F.col("n_fields") == 6).select("source_file").first()[0]
    rows = records.where((F.col("source_file") == name) & (F.col("n_fields") == 6)).orderBy("line_no").collect()
    root = tempfile.mkdtemp(prefix="roundtrip-")
    cols = ["start_date", "start_station_code", "end_date", "end_station_code", "duration_sec", "is_member"]
    text = [",".join(cols)] + [",".join("" if r[c] is None else str(r[c]) for c in cols) for r in rows]
    write(f"{root}/{name}", text)
    back = csv_files.read_trip_records(spark, root).orderBy("line_no").collect()
    assert [b.line_no for b in back] == list(range(2, len(rows) + 2))
    assert [tuple(b[c] for c in cols) for b in back] == [tuple(r[c] for c in cols) for r in rows]


def test_line_numbers_across_many_splits(spark):
    root = tempfile.mkdtemp(prefix="splits-")
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(1, 3001)]
    write(f"{root}/a/big.csv", lines)
    write(f"{root}/a/small.csv", ["only", "two"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = csv_files.numbered_lines(spark, f"{root}/*/*.csv")
        assert df.rdd.getNumPartitions() > 10
        got = {(r.source_file, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {**{("a/big.csv", i + 1): v for i, v in enumerate(lines)},
                   ("a/small.csv", 1): "only", ("a/small.csv", 2): "two"}


def _csv_field(value) -> str:
    if value is None:
        return ""
    text = repr(value) if isinstance(value, float) else str(value)
    if any(ch in text for ch in ',"\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def test_export_round_trip_gives_the_same_enriched_trips(spark, small_dir):
    """Write the small tables out as CSV exports, read them back, and ingest both ways."""
    from tripflow.sources.tables import load_raw_tables

    raw = load_raw_tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="export-")
    headers = {r.file_path: r.header for r in raw.source_files.collect()}
    trip_cols = ["start_date", "start_station_code", "end_date", "end_station_code", "duration_sec", "is_member"]
    by_file = {}
    for r in raw.trip_records.collect():
        by_file.setdefault(r.source_file, []).append(r)
    for name, rows in by_file.items():
        order = (headers.get(name) or ",".join(trip_cols)).split(",")
        lines = [",".join(order)]
        for r in sorted(rows, key=lambda r: r.line_no):
            fields = [_csv_field(r[c]) for c in order]
            if r.n_fields == 5:
                fields = fields[:5]
            elif r.n_fields == 7:
                fields = fields + ["extra"]
            lines.append(",".join(fields))
        write(f"{root}/{name}", lines)
    stations = {}
    for r in raw.station_listings.collect():
        stations.setdefault(r.source_file, []).append(r)
    for name, rows in stations.items():
        write(f"{root}/{name}", ["code,name,latitude,longitude"]
              + [",".join(_csv_field(r[c]) for c in ("code", "name", "latitude", "longitude")) for r in rows])
    weather_cols = list(csv_files.WEATHER_COLUMNS)
    weather = {}
    for r in raw.weather_hourly.collect():
        weather.setdefault(r.source_file, []).append(r)
    for name, rows in weather.items():
        write(f"{root}/{name}", [WEATHER_HEADER] + [",".join(_csv_field(r[c]) for c in weather_cols) for r in rows])

    from_csv = enrich.ingest_enriched_trips(csv_files.read_data_folder(spark, root)).table().drop("trip_id")
    from_tables = enrich.ingest_enriched_trips(raw).table().drop("trip_id")
    from tripflow.testing import rows_of

    assert from_csv.count() > 0
    assert rows_of(from_csv) == rows_of(from_tables)


def test_a_folder_is_read_once(spark):
    raw = csv_files.read_data_folder(spark, make_folder())
    for table in (raw.trip_records, raw.station_listings, raw.weather_hourly, raw.source_files):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "FileScan parquet" in plan and "FileScan text" not in plan

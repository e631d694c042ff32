"""Jobs that read, type, identify and enrich the raw trip lines.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import DAY_HOUR_PERIOD, FEATURE_HOUR_PERIOD, calendar_parts, cyclical
from tripflow.operators import ids, joins, ordering
from tripflow.plans import enrich, route_counts
from tripflow.plans.context import TripData
from tripflow.plans.sql_views import (
    LOCATED_SQL,
    SEASON_FILES_SQL,
    TYPED_STATIONS_SQL,
    TYPED_TRIPS_SQL,
    WEATHER_SQL,
)
from tripflow.operators.ingest import typed_stations as typed_station_rows
from tripflow.operators.ingest import typed_trips as typed_trip_rows
from tripflow.session import bounded_broadcast, new_output_dir, small_table, stored
from tripflow.sources import csv_contents, listing


def scan_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every entry of the data folder (season folders, trip/station/weather files)."""
    return listing.scan_seasons(TripData(spark, data_dir).raw.source_files)


SCAN_SEASONS_SQL = "WITH " + SEASON_FILES_SQL + """
SELECT s.file_path,
       CASE WHEN s.kind IN ('trips', 'stations') THEN TRY_CAST(f.folder AS INTEGER) END AS season,
       s.kind
FROM season_files s JOIN source_files f USING (file_path)"""


def validate_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every trip, station and weather file."""
    return listing.validate_source_headers(TripData(spark, data_dir).raw.source_files)


VALIDATE_SOURCE_HEADERS_SQL = "WITH " + SEASON_FILES_SQL + """,
f AS (
  SELECT s.file_path, s.kind, f.header, string_split(f.header, ',') AS names,
         CASE s.kind WHEN 'trips' THEN ['start_date', 'start_station_code', 'end_date', 'end_station_code',
                                        'duration_sec', 'is_member']
                     WHEN 'stations' THEN ['code', 'name', 'latitude', 'longitude']
                     ELSE ['Year', 'Month', 'Day', 'Time', 'Temp (°C)', 'Weather'] END AS expected
  FROM season_files s JOIN source_files f USING (file_path)
  WHERE s.kind IN ('trips', 'stations', 'weather')
),
d AS (
  SELECT *,
         CASE WHEN header IS NULL THEN list_sort(expected)
              ELSE list_sort(list_distinct(list_filter(expected, lambda x: NOT list_contains(names, x)))) END AS missing,
         CASE WHEN kind = 'weather' OR header IS NULL THEN []::VARCHAR[]
              ELSE list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(expected, x)))) END AS extra
  FROM f
)
SELECT file_path, kind,
       CASE WHEN header IS NULL OR len(missing) > 0 THEN 'missing'
            WHEN len(extra) > 0 THEN 'extra'
            WHEN kind <> 'weather' AND names <> expected THEN 'reordered'
            ELSE 'ok' END AS status,
       missing AS missing_columns, extra AS extra_columns
FROM d"""


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-field trip lines of all seasons with their season, untouched."""
    return TripData(spark, data_dir).scanned


SCAN_TRIPS_SQL = """
SELECT source_file, line_no, TRY_CAST(split_part(source_file, '/', 1) AS INTEGER) AS season,
       start_date, start_station_code, end_date, end_station_code, duration_sec, is_member
FROM trip_records WHERE n_fields = 6"""


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines with parsed wall-clock times; bad text becomes null."""
    return TripData(spark, data_dir).typed


TYPED_TRIPS_QUERY_SQL = "WITH " + TYPED_TRIPS_SQL + """
SELECT source_file, line_no, season, start_ts, end_ts, start_station_code, end_station_code,
       duration_sec, is_member FROM typed_trips"""


def typed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station lines with their season and numeric coordinates."""
    return TripData(spark, data_dir).stations


TYPED_STATIONS_QUERY_SQL = "WITH " + TYPED_STATIONS_SQL + " SELECT * FROM typed_stations"


def normalized_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather readings with typed join keys, temperature and conditions."""
    return TripData(spark, data_dir).weather


NORMALIZED_WEATHER_SQL = "WITH " + WEATHER_SQL + " SELECT * FROM weather"


def assign_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A distinct, rerun-stable 64-bit id for every typed trip row."""
    return ids.assign_trip_id(TripData(spark, data_dir).typed).select("trip_id", "source_file", "line_no")


def join_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips located at both ends within their season's station list."""
    return TripData(spark, data_dir).located.select(
        "source_file", "line_no", "season", "start_ts", "end_ts", "duration_sec", "is_member",
        "start_name", "start_latitude", "start_longitude", "end_name", "end_latitude", "end_longitude",
    )


JOIN_TRIP_ENDPOINTS_SQL = "WITH " + LOCATED_SQL + " SELECT * FROM located"


def join_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located trips with the weather reading(s) of their start hour."""
    data = TripData(spark, data_dir)
    return joins.join_hourly_weather(data.located, data.weather).select(
        "source_file", "line_no", "season", "start_ts", "start_name", "end_name", "temperature", "weather"
    )


JOIN_HOURLY_WEATHER_SQL = "WITH " + LOCATED_SQL + "," + WEATHER_SQL + """
SELECT l.source_file, l.line_no, l.season, l.start_ts, l.start_name, l.end_name, w.temperature, w.weather
FROM located l JOIN weather w
  ON w.year = year(l.start_ts) AND w.month = month(l.start_ts)
 AND w.day_of_month = day(l.start_ts) AND w.hour = hour(l.start_ts)"""


def ingest_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, write the enriched trips and the catalogue, return the trips."""
    out = new_output_dir(spark, "ingest")
    result = enrich.ingest_enriched_trips(TripData(spark, data_dir).raw, output_dir=out)
    return result.table()


def calendar_parts_of_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (Sunday = 1) and hour of each trip's start."""
    typed = TripData(spark, data_dir).typed
    parts = calendar_parts(F.col("start_ts"))
    return typed.select("source_file", "line_no", "start_ts", *[c.alias(k) for k, c in parts.items()])


CALENDAR_PARTS_SQL = "WITH " + TYPED_TRIPS_SQL + """
SELECT source_file, line_no, start_ts, year(start_ts) AS year, month(start_ts) AS month,
       day(start_ts) AS day_of_month, dayofweek(start_ts) + 1 AS day_of_week, hour(start_ts) AS hour
FROM typed_trips"""


def cyclical_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start hour with the hour on a circle of period 23 and of period 24."""
    typed = TripData(spark, data_dir).typed
    counts = typed.where(F.col("start_ts").isNotNull()).groupBy(F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    s23, c23 = cyclical(F.col("hour"), FEATURE_HOUR_PERIOD)
    s24, c24 = cyclical(F.col("hour"), DAY_HOUR_PERIOD)
    return counts.select("hour", "trips", s23.alias("sin23"), c23.alias("cos23"),
                         s24.alias("sin24"), c24.alias("cos24"))


CYCLICAL_HOUR_SQL = "WITH " + TYPED_TRIPS_SQL + """
SELECT hour(start_ts) AS hour, count(*) AS trips,
       sin(2 * pi() * hour(start_ts) / 23) + 0.0 AS sin23, cos(2 * pi() * hour(start_ts) / 23) + 0.0 AS cos23,
       sin(2 * pi() * hour(start_ts) / 24) + 0.0 AS sin24, cos(2 * pi() * hour(start_ts) / 24) + 0.0 AS cos24
FROM typed_trips WHERE start_ts IS NOT NULL GROUP BY 1"""


def order_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips numbered 1..N in (start_ts, trip_id) order."""
    trips = TripData(spark, data_dir).enriched.table().select("trip_id", "start_ts")
    return ordering.number_in_order(trips, ["start_ts", "trip_id"], "position")




def refresh_enriched_trips_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every trip file, then reload the last trip file twice; return the current table.

    The table equals one batch enrichment whatever the order and number of
    reloads, because each reload replaces exactly its file's rows.
    """
    from tripflow.plans import refresh

    raw = TripData(spark, data_dir).raw
    table = new_output_dir(spark, "enriched_by_file")
    refresh.load_all_files(raw, table)
    last = enrich.numbered_trip_files(raw).agg(F.max("source_file")).first()[0]
    if last is not None:
        refresh.refresh_file(raw, table, last)
        refresh.refresh_file(raw, table, last)
    return refresh.current_table(spark, table)


def refresh_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files in two parts, the later one first, reload the newest file, and return the route counts."""
    data = TripData(spark, data_dir)
    stations, table = small_table(data.stations), new_output_dir(spark, "route_counts")
    files = sorted(r[0] for r in data.raw.trip_records.select("source_file").distinct().collect())
    half = len(files) // 2
    for part in (files[half:], files[:half], files[-1:]):
        if part:
            route_counts.refresh_route_counts(data.raw.trip_records, stations, table, part)
    return route_counts.route_counts(spark, table)


ROUTE_COUNTS_SQL = "WITH " + LOCATED_SQL + """
SELECT season, start_name, end_name, count(*) AS trips FROM located GROUP BY 1, 2, 3"""


def locate_exported_trips(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Located trips of CSV files given whole, and the records that were left out.

    ``exports`` has ``file_path`` and ``content``.  A trip or station file
    whose header lacks or adds a column fails the job.  Records with more or
    fewer fields than their header are left out; repeated ones stay.  Both
    results are written to tables first.
    """
    blocks = stored(csv_contents.export_blocks(exports), "export_blocks")
    files = stored(csv_contents.with_headers(blocks), "export_listing")
    listing.require_valid_headers(files)
    kinds = bounded_broadcast(listing.scan_seasons(files).select(F.col("file_path").alias("source_file"), "kind"))
    by_kind = blocks.join(kinds, "source_file")

    def records(kind: str, columns: list[str]) -> DataFrame:
        return stored(csv_contents.read_records(by_kind.where(F.col("kind") == kind), columns), f"{kind}_records")

    def table(found: DataFrame, columns: list[str]) -> DataFrame:
        named = [F.col("fields")[k].alias(c) for k, c in enumerate(columns)]
        return found.where("complete").select("source_file", "line_no", F.size("fields").alias("n_fields"), *named)

    trips = records(listing.KIND_TRIPS, listing.TRIP_HEADER)
    stations = records(listing.KIND_STATIONS, listing.STATION_HEADER)
    left_out = trips.unionByName(stations).where("not complete").select("source_file", "line_no", "fields")
    located = joins.join_trip_endpoints(
        typed_trip_rows(table(trips, listing.TRIP_HEADER)),
        typed_station_rows(table(stations, listing.STATION_HEADER)),
    ).select(
        "source_file", "season", "start_ts", "end_ts",
        *[F.trim(c).try_cast("int").alias(c) for c in ("duration_sec", "is_member")],
        *[f"{end}_{c}" for end in ("start", "end") for c in ("name", "latitude", "longitude")],
    )
    return stored(located, "located_exports"), stored(left_out, "left_out_exports")


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located trips of the raw CSV exports, whatever their encoding, quoting and column order."""
    return locate_exported_trips(spark.read.parquet(f"{data_dir.rstrip('/')}/raw_exports.parquet"))[0]

"""Ridership and flow reports over located, enriched and zone-labelled trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import reports, spatial
from tripflow.plans.context import TripData
from tripflow.plans.sql_views import ENRICHED_SQL, LOCATED_SQL, TYPED_TRIPS_SQL, WEATHER_SQL


def trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per destination zone: the first summary of the zone classifiers' data."""
    return reports.trips_per_zone(TripData(spark, data_dir).zone_trips)


def destination_share_by_start_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each start zone's trips over destination zones."""
    return reports.destination_share_by_start_zone(TripData(spark, data_dir).zone_trips)


def minority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination zone with the fewest trips."""
    return reports.minority_class(trips_per_zone(spark, data_dir))


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the most common destination zone."""
    return reports.majority_class_baseline(trips_per_zone(spark, data_dir))


def zone_flow_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between zone pairs per season, with member share and mean duration."""
    return reports.zone_flow_by_season(TripData(spark, data_dir).zone_trips)


def top_routes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most travelled station-to-station routes of each season."""
    return reports.top_routes_per_season(TripData(spark, data_dir).located)


TOP_ROUTES_SQL = "WITH " + LOCATED_SQL + """,
r AS (SELECT season, start_name, end_name, count(*) AS trips FROM located GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY trips DESC, start_name, end_name) AS rank FROM r)
SELECT season, CAST(rank AS INTEGER) AS rank, start_name, end_name, trips FROM k WHERE rank <= 10"""


def hourly_departures_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station, season and hour of day."""
    return reports.hourly_departures_by_station(TripData(spark, data_dir).located)


HOURLY_DEPARTURES_SQL = "WITH " + LOCATED_SQL + """,
h AS (SELECT season, start_name, hour(start_ts) AS hour, count(*) AS trips,
             count(*) FILTER (WHERE is_member = 1) AS member_trips
      FROM located WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY season, start_name) AS share_of_station FROM h"""


def member_share_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of member trips per weekday and hour."""
    return reports.member_share_by_weekday_hour(TripData(spark, data_dir).typed)


MEMBER_SHARE_SQL = "WITH " + TYPED_TRIPS_SQL + """
SELECT dayofweek(start_ts) + 1 AS day_of_week, hour(start_ts) AS hour, count(*) AS trips,
       count(*) FILTER (WHERE is_member = 1) AS member_trips,
       count(*) FILTER (WHERE is_member = 1) / count(*) AS member_share
FROM typed_trips WHERE start_ts IS NOT NULL AND is_member IS NOT NULL GROUP BY 1, 2"""


def duration_stats_by_season_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, 90th percentile and maximum duration per season and rider type."""
    return reports.duration_stats_by_season_member(TripData(spark, data_dir).typed)


DURATION_STATS_SQL = "WITH " + TYPED_TRIPS_SQL + """,
b AS (SELECT season, is_member, duration_sec,
             row_number() OVER (PARTITION BY season, is_member ORDER BY duration_sec) AS rn,
             count(*) OVER (PARTITION BY season, is_member) AS n
      FROM typed_trips WHERE duration_sec IS NOT NULL AND is_member IS NOT NULL)
SELECT season, is_member, max(n) AS n, avg(duration_sec) AS mean_sec,
       CAST(max(duration_sec) FILTER (WHERE rn = ceil(n * 0.5)) AS INTEGER) AS median_sec,
       CAST(max(duration_sec) FILTER (WHERE rn = ceil(n * 0.9)) AS INTEGER) AS p90_sec,
       CAST(max(duration_sec) AS INTEGER) AS max_sec
FROM b GROUP BY 1, 2"""


def daily_ridership_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips beside the day's temperatures and rainy readings."""
    data = TripData(spark, data_dir)
    return reports.daily_ridership_weather(data.typed, data.weather)


DAILY_RIDERSHIP_SQL = "WITH " + TYPED_TRIPS_SQL + "," + WEATHER_SQL + """,
d AS (SELECT CAST(start_ts AS DATE) AS date, count(*) AS trips,
             count(*) FILTER (WHERE is_member = 1) AS member_trips
      FROM typed_trips WHERE start_ts IS NOT NULL GROUP BY 1),
w AS (SELECT try_cast(make_date(year, month, day_of_month) AS DATE) AS date,
             avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
             max(temperature) AS max_temperature,
             count(*) FILTER (WHERE contains(weather, 'Rain')) AS rain_readings
      FROM weather WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL GROUP BY 1)
SELECT d.date, d.trips, d.member_trips, w.mean_temperature, w.min_temperature, w.max_temperature,
       coalesce(w.rain_readings, 0) AS rain_readings
FROM d LEFT JOIN w USING (date)"""


def ridership_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean temperature and member share under each weather condition."""
    return reports.ridership_by_weather_condition(TripData(spark, data_dir).enriched.trips)


RIDERSHIP_BY_CONDITION_SQL = "WITH " + ENRICHED_SQL + """,
parts AS (
  SELECT DISTINCT e.source_file, e.line_no, e.start_name, e.end_name, e.start_latitude, e.end_latitude,
         e.start_longitude, e.end_longitude, e.temperature, e.is_member, e.weather, e.rowid_,
         CASE WHEN trim(p.part) IN ('', 'NA') THEN 'unknown' ELSE trim(p.part) END AS condition
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM enriched) e,
       unnest(string_split(coalesce(e.weather, ''), ',')) AS p(part)
)
SELECT condition, count(*) AS trips, avg(temperature) AS mean_temperature,
       count(*) FILTER (WHERE is_member = 1) / count(is_member) AS member_share
FROM parts GROUP BY condition"""


def join_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips labelled with the zones of their start and end station names."""
    return TripData(spark, data_dir).zone_trips.select(
        "trip_id", "season", "start_name", "end_name", "is_member", "duration_sec", "month",
        "day_of_week", "hour", "hour_sin", "hour_cos", "temperature", "start_zone", "end_zone",
    )


def zone_hour_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net bike inflow per zone and hour of day: where bikes pile up or run out."""
    return reports.zone_hour_net_flow(TripData(spark, data_dir).zone_trips)


def trip_distance_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance profile of trips per season and rider type (commuting versus leisure)."""
    return reports.trip_distance_by_member(TripData(spark, data_dir).enriched.table())


TRIP_DISTANCE_COUNTS_SQL = "WITH " + ENRICHED_SQL + """
SELECT season, is_member, count(*) AS n,
       avg(2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(end_latitude - start_latitude) / 2), 2)
           + cos(radians(start_latitude)) * cos(radians(end_latitude))
             * pow(sin(radians(end_longitude - start_longitude) / 2), 2)))))) AS mean_distance_m,
       count(*) FILTER (WHERE start_latitude = end_latitude AND start_longitude = end_longitude) / count(*)
         AS round_trip_share
FROM enriched
WHERE is_member IS NOT NULL AND start_latitude IS NOT NULL AND start_longitude IS NOT NULL
  AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL
GROUP BY 1, 2"""


def weather_effect_on_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration per 5-degree temperature band and weather condition."""
    return reports.duration_by_weather(TripData(spark, data_dir).enriched.table())


WEATHER_EFFECT_ON_DURATION_SQL = "WITH " + ENRICHED_SQL + """,
c AS (
  SELECT DISTINCT e.rowid_, e.duration_sec,
         CAST(floor(e.temperature / 5.0) * 5.0 AS DOUBLE) AS temperature_band,
         CASE WHEN trim(p.part) IN ('', 'NA') THEN 'unknown' ELSE trim(p.part) END AS condition
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM enriched WHERE duration_sec IS NOT NULL) e,
       unnest(string_split(coalesce(e.weather, ''), ',')) AS p(part)
),
r AS (SELECT *, row_number() OVER (PARTITION BY temperature_band, condition ORDER BY duration_sec) AS rn,
             count(*) OVER (PARTITION BY temperature_band, condition) AS n FROM c)
SELECT temperature_band, condition, max(n) AS trips, avg(duration_sec) AS mean_duration_sec,
       CAST(max(duration_sec) FILTER (WHERE rn = ceil(n * 0.5)) AS INTEGER) AS median_duration_sec
FROM r GROUP BY 1, 2"""


def station_idle_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures and the longest gap between departures per station: idle stations."""
    return reports.station_idle_time_daily(TripData(spark, data_dir).located)


STATION_IDLE_TIME_SQL = "WITH " + LOCATED_SQL + """,
d AS (SELECT season, start_name, CAST(start_ts AS DATE) AS date, start_ts,
             date_diff('second', lag(start_ts) OVER (PARTITION BY season, start_name, CAST(start_ts AS DATE)
                                                     ORDER BY start_ts), start_ts) AS gap_sec
      FROM located WHERE start_ts IS NOT NULL)
SELECT season, start_name, date, count(*) AS departures, min(start_ts) AS first_departure,
       max(start_ts) AS last_departure, max(gap_sec) / 60.0 AS longest_gap_min
FROM d GROUP BY 1, 2, 3"""


def ridership_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and variety of routes by season, start zone and rider type, with all subtotals."""
    return reports.ridership_subtotals(TripData(spark, data_dir).zone_trips)


def adaptive_destination_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ends in map cells that are small where many trips end."""
    return spatial.adaptive_grid(TripData(spark, data_dir).located, "end_latitude", "end_longitude")


ADAPTIVE_GRID_SQL = "WITH " + LOCATED_SQL + """,
points AS (
  SELECT end_latitude AS lat, end_longitude AS lon, count(*) AS n FROM located
  WHERE end_latitude >= -90 AND end_latitude < 90 AND end_longitude >= -180 AND end_longitude < 180 GROUP BY 1, 2
),
levels AS (SELECT unnest(range(21)) AS level),
cells AS (
  SELECT level, CAST(floor((lat + 90) / (180 / pow(2, level))) AS BIGINT) AS cell_y,
         CAST(floor((lon + 180) / (360 / pow(2, level))) AS BIGINT) AS cell_x, CAST(sum(n) AS BIGINT) AS trips
  FROM points, levels GROUP BY 1, 2, 3
),
marked AS (SELECT *, level < 20 AND 100 * trips > (SELECT sum(n) FROM points) AS cut FROM cells)
SELECT CAST(level AS INTEGER) AS level, cell_y, cell_x, -90 + cell_y * 180 / pow(2, level) AS south, -180 + cell_x * 360 / pow(2, level) AS west,
       -90 + (cell_y + 1) * 180 / pow(2, level) AS north, -180 + (cell_x + 1) * 360 / pow(2, level) AS east, trips
FROM marked c
WHERE NOT cut AND (level = 0 OR EXISTS (
  SELECT 1 FROM marked p WHERE p.cut AND p.level = c.level - 1 AND p.cell_y = c.cell_y // 2 AND p.cell_x = c.cell_x // 2))"""

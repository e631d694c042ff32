"""Fleet planning jobs: bikes in use, rebalancing between stations, demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import planning
from tripflow.plans.context import TripData
from tripflow.plans.sql_views import TYPED_STATIONS_SQL
from tripflow.session import new_output_dir, stored


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most bikes on the road at once, per day, to size the fleet and time maintenance."""
    return planning.peak_bikes_in_use(planning.rides(TripData(spark, data_dir).scanned))


RIDES_SQL = """
distinct_trips AS (
  SELECT DISTINCT TRY_CAST(split_part(source_file, '/', 1) AS INTEGER) AS season, start_date, start_station_code,
         end_date, end_station_code, duration_sec, is_member
  FROM trip_records WHERE n_fields = 6
),
rides AS (
  SELECT season, start_station_code, end_station_code,
         CASE WHEN regexp_full_match(trim(start_date), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}(:\\d{2})?')
              THEN TRY_CAST(trim(start_date) AS TIMESTAMP) END AS start_ts,
         CASE WHEN regexp_full_match(trim(end_date), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}(:\\d{2})?')
              THEN TRY_CAST(trim(end_date) AS TIMESTAMP) END AS end_ts
  FROM distinct_trips
)"""

PEAK_BIKES_SQL = "WITH " + RIDES_SQL + """,
parts AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', start_ts), end_ts - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS DATE) AS day,
         start_ts, end_ts
  FROM rides WHERE end_ts > start_ts
),
instants AS (SELECT DISTINCT day, greatest(start_ts, CAST(day AS TIMESTAMP)) AS instant FROM parts),
used AS (
  SELECT i.day, i.instant, count(*) AS bikes
  FROM instants i JOIN parts p ON p.day = i.day AND p.start_ts <= i.instant AND i.instant < p.end_ts
  GROUP BY 1, 2
),
peaks AS (SELECT day, max(bikes) AS peak_bikes FROM used GROUP BY 1)
SELECT day, (SELECT count(*) FROM parts p WHERE p.day = k.day) AS trips, peak_bikes,
       (SELECT min(instant) FROM used u WHERE u.day = k.day AND u.bikes = k.peak_bikes) AS peak_at
FROM peaks k"""


def station_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to bring to each zone's stations per day; the need of every station is written."""
    data = TripData(spark, data_dir)
    needs = planning.station_needs(planning.rides(data.scanned), data.stations, data.zones)
    return planning.rebalancing_plan(stored(needs, "station_needs"))


#: Sums over all zones, which don't depend on how stations are grouped.
REBALANCING_PER_DAY_SQL = "WITH " + RIDES_SQL + "," + TYPED_STATIONS_SQL + """,
listed AS (SELECT DISTINCT season, code, name, latitude, longitude FROM typed_stations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
ends AS (SELECT season, start_station_code AS code, start_ts AS ts, 1 AS change FROM rides UNION ALL
         SELECT season, end_station_code, end_ts, -1 FROM rides),
events AS (
  SELECT struct_pack(name, latitude, longitude) AS station, CAST(ts AS DATE) AS day, hour(ts) AS hour, change
  FROM ends JOIN listed USING (season, code) WHERE ts IS NOT NULL
),
departures AS (SELECT station, day, hour, count(*) AS n FROM events WHERE change = 1 GROUP BY ALL),
busiest AS (SELECT station, day, arg_max(hour, n * 24 - hour) AS busiest FROM departures GROUP BY ALL),
needs AS (
  SELECT e.station, e.day, greatest(0, coalesce(sum(e.change) FILTER (WHERE e.hour <= b.busiest), 0)) AS need,
         -sum(e.change) AS net_inflow
  FROM events e LEFT JOIN busiest b ON b.station = e.station AND b.day = e.day GROUP BY 1, 2
)
SELECT day, count(*) AS stations, count(*) FILTER (WHERE need > 0) AS stations_short,
       CAST(sum(need) AS BIGINT) AS bikes_to_move, CAST(sum(net_inflow) AS BIGINT) AS net_inflow
FROM needs GROUP BY day"""


def station_standing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long returned bikes stand at each station before someone takes them."""
    data = TripData(spark, data_dir)
    return planning.station_standing_times(planning.rides(data.scanned), data.stations)


STANDING_TIMES_SQL = "WITH " + RIDES_SQL + "," + TYPED_STATIONS_SQL + """,
listed AS (SELECT DISTINCT season, code, name FROM typed_stations WHERE code IS NOT NULL AND name IS NOT NULL),
events AS (
  SELECT season, name, ts, leaves FROM listed JOIN (
    SELECT season, start_station_code AS code, start_ts AS ts, 1 AS leaves FROM rides UNION ALL
    SELECT season, end_station_code, end_ts, 0 FROM rides
  ) USING (season, code) WHERE ts IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY season, name ORDER BY ts, leaves) AS n FROM events),
lacking AS (
  SELECT *, sum(2 * leaves - 1) OVER (PARTITION BY season, name ORDER BY n) AS lack,
         sum(leaves) OVER (PARTITION BY season, name ORDER BY n) AS left_so_far,
         sum(1 - leaves) OVER (PARTITION BY season, name ORDER BY n) AS came_so_far
  FROM numbered
),
supplied AS (SELECT *, greatest(0, max(lack) OVER (PARTITION BY season, name ORDER BY n)) AS brought FROM lacking),
marked AS (SELECT *, brought > coalesce(lag(brought) OVER (PARTITION BY season, name ORDER BY n), 0) AS is_brought FROM supplied),
stays AS (
  SELECT a.season, a.name, date_diff('second', a.ts, d.ts) AS sec
  FROM marked a JOIN marked d ON a.season = d.season AND a.name = d.name AND a.came_so_far = d.left_so_far - d.brought
  WHERE a.leaves = 0 AND d.leaves = 1 AND NOT d.is_brought
),
s AS (SELECT season, name, count(*) AS taken, avg(sec) AS mean_standing_sec, max(sec) AS longest_standing_sec FROM stays GROUP BY 1, 2),
t AS (SELECT season, name, CAST(sum(1 - leaves) AS BIGINT) AS arrivals, CAST(sum(leaves) AS BIGINT) AS departures,
             CAST(max(brought) AS BIGINT) AS brought FROM marked GROUP BY 1, 2)
SELECT t.*, arrivals - coalesce(taken, 0) AS left_over, mean_standing_sec, longest_standing_sec
FROM t LEFT JOIN s ON s.season = t.season AND s.name = t.name"""


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and their forecast for every hour of the latest season; the model is written."""
    data = TripData(spark, data_dir)
    hours = stored(planning.hourly_demand(planning.rides(data.scanned), data.weather), "hourly_demand")
    forecast, model = planning.forecast_demand(hours)
    if model is not None:
        model.write().save(new_output_dir(spark, "demand_model"))
    return forecast

"""Jobs on trips and weather that look beyond the hour of the start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import planning, weather
from tripflow.plans.context import TripData
from tripflow.plans.planning_jobs import RIDES_SQL
from tripflow.plans.sql_views import LOCATED_SQL, WEATHER_SQL


def attach_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located trip with the latest weather reading before its start, so gaps cost no trips."""
    data = TripData(spark, data_dir)
    trips = data.located.select("source_file", "line_no", "season", "start_ts", "start_name", "end_name")
    return weather.attach_latest_weather(trips, data.typed.select("start_ts"), weather.hourly_readings(data.raw.weather_hourly))


LATEST_WEATHER_SQL = "WITH " + LOCATED_SQL + """,
dated AS (
  SELECT CASE WHEN regexp_full_match(trim(time), '([01]\\d|2[0-3]):[0-5]\\d')
              THEN try_strptime(printf('%04d-%02d-%02d %s:00', year, TRY_CAST(month AS INTEGER), TRY_CAST(day AS INTEGER), trim(time)[1:2]),
                                '%Y-%m-%d %H:%M') END AS reading_at,
         temp_c, coalesce(temp_flag = 'E', false) AS estimated, weather
  FROM weather_hourly WHERE TRY_CAST(month AS INTEGER) IS NOT NULL AND TRY_CAST(day AS INTEGER) IS NOT NULL
),
readings AS (
  SELECT reading_at, temp_c AS temperature, weather FROM dated WHERE reading_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_at ORDER BY temp_c IS NULL, estimated, temp_c, weather NULLS LAST) = 1
)
SELECT l.source_file, l.line_no, l.season, l.start_ts, l.start_name, l.end_name, r.reading_at, r.temperature, r.weather
FROM located l ASOF LEFT JOIN readings r ON l.start_ts >= r.reading_at"""


def trips_in_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way in each spell of rain, and those it caught on the road."""
    data = TripData(spark, data_dir)
    return weather.trips_in_rain_spells(planning.rides(data.scanned), weather.rain_spells(data.weather))


RAIN_SPELLS_SQL = "WITH " + RIDES_SQL + "," + WEATHER_SQL + """,
rainy AS (
  SELECT DISTINCT try_strptime(printf('%04d-%02d-%02d %02d', year, month, day_of_month, hour), '%Y-%m-%d %H') AS hour
  FROM weather WHERE contains(weather, 'Rain') AND month IS NOT NULL AND day_of_month IS NOT NULL AND hour IS NOT NULL
),
spells AS (
  SELECT min(hour) AS spell_start, max(hour) + INTERVAL 1 HOUR AS spell_end
  FROM (SELECT hour, hour - to_hours(CAST(row_number() OVER (ORDER BY hour) AS INTEGER)) AS spell FROM rainy WHERE hour IS NOT NULL)
  GROUP BY spell
),
valid AS (SELECT start_ts, end_ts FROM rides WHERE end_ts > start_ts)
SELECT spell_start, spell_end, count(start_ts) AS trips, count(*) FILTER (WHERE start_ts < spell_start) AS caught,
       CAST(coalesce(sum(date_diff('second', greatest(start_ts, spell_start), least(end_ts, spell_end))) FILTER (WHERE start_ts IS NOT NULL), 0) AS BIGINT) AS ride_seconds
FROM spells LEFT JOIN valid ON start_ts < spell_end AND end_ts > spell_start
GROUP BY 1, 2"""

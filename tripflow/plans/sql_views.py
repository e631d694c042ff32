"""DuckDB statements of the shared intermediate tables, used to test the jobs.

Each constant is a list of common table expressions over the raw tables
(``trip_records``, ``station_listings``, ``weather_hourly``,
``source_files``), written independently of the Spark code, so that a query's
reference SQL can start with ``WITH`` + the views it needs.
"""

SEASON_FILES_SQL = """
season_files AS (
  SELECT file_path,
         CASE WHEN folder NOT IN ('', 'weather') AND starts_with(file_name, 'OD') AND ends_with(file_name, '.csv') THEN 'trips'
              WHEN folder NOT IN ('', 'weather') AND starts_with(file_name, 'Station') AND ends_with(file_name, '.csv') THEN 'stations'
              WHEN folder = 'weather' AND ends_with(file_name, '.csv') THEN 'weather'
              ELSE 'other' END AS kind
  FROM source_files
)"""

TYPED_TRIPS_SQL = SEASON_FILES_SQL + """,
scanned AS (
  SELECT source_file, line_no, TRY_CAST(split_part(source_file, '/', 1) AS INTEGER) AS season,
         trim(start_date) AS s, trim(end_date) AS e, start_station_code, end_station_code,
         duration_sec, is_member
  FROM trip_records WHERE n_fields = 6
),
typed_trips AS (
  SELECT source_file, line_no, season,
         CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}(:\\d{2})?')
              THEN coalesce(try_strptime(s, '%Y-%m-%d %H:%M:%S'), try_strptime(s, '%Y-%m-%d %H:%M')) END AS start_ts,
         CASE WHEN regexp_full_match(e, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}(:\\d{2})?')
              THEN coalesce(try_strptime(e, '%Y-%m-%d %H:%M:%S'), try_strptime(e, '%Y-%m-%d %H:%M')) END AS end_ts,
         start_station_code, end_station_code, duration_sec, is_member
  FROM scanned
)"""

TYPED_STATIONS_SQL = """
typed_stations AS (
  SELECT TRY_CAST(split_part(source_file, '/', 1) AS INTEGER) AS season, code, name,
         TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
  FROM station_listings
)"""

WEATHER_SQL = """
weather AS (
  SELECT CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
         TRY_CAST(day AS INTEGER) AS day_of_month,
         CASE WHEN regexp_full_match(trim(time), '\\d{2}:\\d{2}')
               AND CAST(substr(trim(time), 1, 2) AS INTEGER) < 24
               AND CAST(substr(trim(time), 4, 2) AS INTEGER) < 60
              THEN CAST(substr(trim(time), 1, 2) AS INTEGER) END AS hour,
         temp_c AS temperature, weather
  FROM weather_hourly
)"""

LOCATED_SQL = TYPED_TRIPS_SQL + "," + TYPED_STATIONS_SQL + """,
located AS (
  SELECT t.source_file, t.line_no, t.season, t.start_ts, t.end_ts, t.duration_sec, t.is_member,
         s.name AS start_name, s.latitude AS start_latitude, s.longitude AS start_longitude,
         e.name AS end_name, e.latitude AS end_latitude, e.longitude AS end_longitude
  FROM typed_trips t
  JOIN typed_stations s ON s.season = t.season AND s.code = t.start_station_code
  JOIN typed_stations e ON e.season = t.season AND e.code = t.end_station_code
)"""

ENRICHED_SQL = LOCATED_SQL + "," + WEATHER_SQL + """,
enriched AS (
  SELECT l.*, CAST(l.start_ts AS DATE) AS start_date, CAST(l.end_ts AS DATE) AS end_date,
         month(l.start_ts) AS month, dayofweek(l.start_ts) + 1 AS day_of_week,
         hour(l.start_ts) AS hour, w.temperature, w.weather,
         sin(2 * pi() * hour(l.start_ts) / 23) + 0.0 AS hour_sin,
         cos(2 * pi() * hour(l.start_ts) / 23) + 0.0 AS hour_cos
  FROM located l
  JOIN weather w ON w.year = year(l.start_ts) AND w.month = month(l.start_ts)
                AND w.day_of_month = day(l.start_ts) AND w.hour = hour(l.start_ts)
  WHERE l.source_file IN (SELECT file_path FROM season_files WHERE kind = 'trips')
)"""

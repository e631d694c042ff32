"""Classify the entries of the data folder and check file headers.

A data folder holds one folder per season (``2014`` ... ``2019``) with monthly
trip files ``OD_*.csv`` and one station file ``Stations_*.csv``, plus a
``weather`` folder of hourly files.  Anything else (for example ``.DS_Store``)
is ignored.  Headers are checked before any file is read, so that a file whose
columns are missing or extra is never read with shifted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KIND_TRIPS = "trips"
KIND_STATIONS = "stations"
KIND_WEATHER = "weather"
KIND_OTHER = "other"

# Column names each kind of file must carry, in the order the exports use.
TRIP_HEADER = ["start_date", "start_station_code", "end_date", "end_station_code", "duration_sec", "is_member"]
STATION_HEADER = ["code", "name", "latitude", "longitude"]
# Weather files carry more columns; these six are the ones the jobs read.
WEATHER_REQUIRED = ["Year", "Month", "Day", "Time", "Temp (°C)", "Weather"]


def _is_season_folder(folder: Column) -> Column:
    return (folder != F.lit("")) & (folder != F.lit("weather"))


def scan_seasons(source_files: DataFrame) -> DataFrame:
    """Classify each data-folder entry as trips, stations, weather or other.

    Returns ``file_path, season, kind``; ``season`` is the folder as an integer
    for trip and station files and null otherwise.  Matching is case-sensitive.
    """
    folder, name = F.col("folder"), F.col("file_name")
    season_folder = _is_season_folder(folder)
    is_csv = name.endswith(".csv")
    kind = (
        F.when(season_folder & name.startswith("OD") & is_csv, F.lit(KIND_TRIPS))
        .when(season_folder & name.startswith("Station") & is_csv, F.lit(KIND_STATIONS))
        .when((folder == F.lit("weather")) & is_csv, F.lit(KIND_WEATHER))
        .otherwise(F.lit(KIND_OTHER))
    )
    season = F.when(kind.isin(KIND_TRIPS, KIND_STATIONS), F.col("folder").try_cast("int"))
    return source_files.select(
        F.col("file_path"), season.cast("int").alias("season"), kind.alias("kind")
    )


def _sorted_difference(left: Column, right: Column) -> Column:
    return F.array_sort(F.array_distinct(F.array_except(left, right)))


def validate_source_headers(source_files: DataFrame) -> DataFrame:
    """Compare the header of every trip, station and weather file with the expected columns.

    Returns ``file_path, kind, status, missing_columns, extra_columns`` where
    ``status`` is ``missing`` (a name is absent, or no header), ``extra`` (an
    unexpected name, trips and stations only), ``reordered`` (the expected
    names in another order) or ``ok``.
    """
    kinds = scan_seasons(source_files).select("file_path", "kind")
    files = (
        source_files.select("file_path", "header")
        .join(kinds, "file_path")
        .where(F.col("kind").isin(KIND_TRIPS, KIND_STATIONS, KIND_WEATHER))
    )
    names = F.split(F.col("header"), ",", -1)
    expected = (
        F.when(F.col("kind") == KIND_TRIPS, F.array(*[F.lit(c) for c in TRIP_HEADER]))
        .when(F.col("kind") == KIND_STATIONS, F.array(*[F.lit(c) for c in STATION_HEADER]))
        .otherwise(F.array(*[F.lit(c) for c in WEATHER_REQUIRED]))
    )
    empty = F.array().cast("array<string>")
    missing = F.when(F.col("header").isNull(), F.array_sort(expected)).otherwise(
        _sorted_difference(expected, names)
    )
    extra = F.when(
        (F.col("kind") == KIND_WEATHER) | F.col("header").isNull(), empty
    ).otherwise(_sorted_difference(names, expected))
    status = (
        F.when(F.col("header").isNull() | (F.size(missing) > 0), F.lit("missing"))
        .when(F.size(extra) > 0, F.lit("extra"))
        .when((F.col("kind") != KIND_WEATHER) & (names != expected), F.lit("reordered"))
        .otherwise(F.lit("ok"))
    )
    return files.select(
        "file_path",
        "kind",
        status.alias("status"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def require_valid_headers(source_files: DataFrame, kinds=(KIND_TRIPS, KIND_STATIONS)) -> None:
    """Raise if a file of the given kinds lacks an expected column or adds one.

    Reordered headers are accepted: their rows are mapped to columns by name.
    A listing entry without a header (not recorded) is not evidence of a bad
    file and does not stop the job.  The listing has one row per file, so
    only the offending rows reach the driver.
    """
    recorded = source_files.where(F.col("header").isNotNull())
    report = validate_source_headers(recorded)
    bad = (
        report.where(F.col("kind").isin(*kinds) & F.col("status").isin("missing", "extra"))
        .select("file_path", "status")
        .limit(20)
        .collect()
    )
    if bad:
        listed = ", ".join(f"{r.file_path} ({r.status})" for r in bad)
        raise ValueError(f"files with unexpected headers: {listed}")

"""Typing the raw lines of trip, station and weather files.

Every function here is a narrow projection or filter: no shuffle, and the
filters on ``n_fields`` reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.files import season_of
from tripflow.functions.time import clock_hour, parse_wall_clock

#: Field count of a well-formed trip line (the header has six names).
TRIP_FIELDS = 6


def scan_trips(trip_records: DataFrame) -> DataFrame:
    """Trip lines with exactly six fields, tagged with their season.

    Lines with five or seven fields are malformed and dropped, whichever
    columns are used later; repeated lines stay.  Nothing is parsed.
    """
    return trip_records.where(F.col("n_fields") == TRIP_FIELDS).select(
        "source_file",
        "line_no",
        season_of(F.col("source_file")).alias("season"),
        "start_date",
        "start_station_code",
        "end_date",
        "end_station_code",
        "duration_sec",
        "is_member",
    )


def typed_trips(trip_records: DataFrame) -> DataFrame:
    """Scanned trip lines with start and end times parsed to TIMESTAMP_NTZ.

    Times that are not ``yyyy-MM-dd HH:mm[:ss]`` or are impossible become null.
    Codes stay text, compared exactly later.
    """
    return parse_trip_times(scan_trips(trip_records))


def parse_trip_times(scanned: DataFrame) -> DataFrame:
    """Replace the ``start_date``/``end_date`` text of scanned lines by parsed times.

    Other columns (for example a ``copies`` count) pass through.
    """
    rest = [c for c in scanned.columns if c not in ("start_date", "end_date")]
    return scanned.select(
        *rest[:3],
        parse_wall_clock(F.col("start_date")).alias("start_ts"),
        parse_wall_clock(F.col("end_date")).alias("end_ts"),
        *rest[3:],
    )


def _decimal_degrees(name: str) -> Column:
    """A plain decimal number as a double; text such as ``NaN`` or ``45.9d`` is null."""
    plain = F.col(name).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(plain, F.col(name).try_cast("double"))


def typed_stations(station_listings: DataFrame) -> DataFrame:
    """Station lines with their season and coordinates as doubles.

    ``45.91`` and ``45.910000`` read as the same number; empty or non-numeric
    text gives null.  Codes and names pass through exactly as written.
    """
    return station_listings.select(
        season_of(F.col("source_file")).alias("season"),
        "code",
        "name",
        _decimal_degrees("latitude").alias("latitude"),
        _decimal_degrees("longitude").alias("longitude"),
    )


def normalized_weather(weather_hourly: DataFrame) -> DataFrame:
    """Hourly readings reduced to typed join keys, temperature and conditions.

    An hour with two readings keeps both rows.  ``weather`` is kept as
    written, including ``NA`` and comma-separated lists.
    """
    return weather_hourly.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        F.col("day").try_cast("int").alias("day_of_month"),
        clock_hour(F.col("time")).alias("hour"),
        F.col("temp_c").cast("double").alias("temperature"),
        F.col("weather"),
    )

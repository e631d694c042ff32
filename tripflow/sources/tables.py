"""The four raw input tables of a bike-share data folder.

Each table holds the lines of the exported files as they were delivered:

* ``trip_records``: one row per line of a monthly trip file, with its
  ``source_file``, ``line_no`` and field count ``n_fields``;
* ``station_listings``: one row per line of a season's station file;
* ``weather_hourly``: one row per line of an hourly weather file;
* ``source_files``: one row per entry of the data folder, with its header line.

They are stored as Parquet (``<name>.parquet`` under one folder), so scans get
column pruning and predicate push-down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
STATION_LISTINGS = "station_listings"
WEATHER_HOURLY = "weather_hourly"
SOURCE_FILES = "source_files"

RAW_TABLE_NAMES = (TRIP_RECORDS, STATION_LISTINGS, WEATHER_HOURLY, SOURCE_FILES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def union_seasons(frames: list[DataFrame]) -> DataFrame:
    """Stack per-season frames by column name (never by position).

    Frames whose columns differ raise an error instead of shifting values;
    repeated rows are kept.
    """
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one data folder, as lazily scanned DataFrames."""

    trip_records: DataFrame
    station_listings: DataFrame
    weather_hourly: DataFrame
    source_files: DataFrame


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        trip_records=read_table(spark, data_dir, TRIP_RECORDS),
        station_listings=read_table(spark, data_dir, STATION_LISTINGS),
        weather_hourly=read_table(spark, data_dir, WEATHER_HOURLY),
        source_files=read_table(spark, data_dir, SOURCE_FILES),
    )

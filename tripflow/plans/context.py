"""Shared, lazily built inputs of the jobs for one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import ingest, joins, zones
from tripflow.plans import enrich
from tripflow.session import cut_lineage, small_table, stored
from tripflow.sources.tables import RawTables, load_raw_tables

FEATURE_COLUMNS = ["month", "day_of_week", "hour", "hour_sin", "hour_cos", "temperature"]
MODEL_COLUMNS = [
    "trip_id", "season", "start_name", "start_latitude", "start_longitude",
    "end_name", "end_latitude", "end_longitude", *FEATURE_COLUMNS,
]


class TripData:
    """The raw tables of a data folder and the frames most jobs derive from them.

    Frames are built on first use.  The zone table is materialised once
    (reliable checkpoint), because k-means is the only eager step and every
    zone-based job reads it.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, raw: RawTables | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw: RawTables = raw if raw is not None else load_raw_tables(spark, data_dir)

    @classmethod
    def from_raw(cls, raw: RawTables) -> "TripData":
        """Jobs over raw tables built elsewhere, e.g. from CSV exports."""
        return cls(raw.trip_records.sparkSession, None, raw)

    @classmethod
    def from_csv_folder(cls, spark: SparkSession, root: str) -> "TripData":
        """Jobs over a folder of exported CSV files (see :mod:`tripflow.sources.csv_files`)."""
        from tripflow.sources.csv_files import read_data_folder

        return cls(spark, None, read_data_folder(spark, root))

    @cached_property
    def scanned(self) -> DataFrame:
        return ingest.scan_trips(self.raw.trip_records)

    @cached_property
    def typed(self) -> DataFrame:
        return ingest.typed_trips(self.raw.trip_records)

    @cached_property
    def stations(self) -> DataFrame:
        return ingest.typed_stations(self.raw.station_listings)

    @cached_property
    def weather(self) -> DataFrame:
        return ingest.normalized_weather(self.raw.weather_hourly)

    @cached_property
    def located(self) -> DataFrame:
        return joins.join_trip_endpoints(self.typed, self.stations)

    @cached_property
    def enriched(self) -> enrich.Enriched:
        return enrich.ingest_enriched_trips(self.raw)

    @cached_property
    def model_trips(self) -> DataFrame:
        """Ids, names, positions and features of the enriched trips, written once: all that models read."""
        return stored(self.enriched.trips.select(*MODEL_COLUMNS), "model_trips")

    @cached_property
    def model_zone_trips(self) -> DataFrame:
        """The same trips with the zones of both ends; the zone table is small, so the labels aren't stored."""
        labelled = joins.join_trip_zones(self.model_trips, self.zones)
        return labelled.select("trip_id", "start_zone", "end_zone", *FEATURE_COLUMNS)

    @cached_property
    def zones(self) -> DataFrame:
        return cut_lineage(zones.build_station_zones(small_table(self.enriched.catalogue).df))

    @cached_property
    def zone_trips(self) -> DataFrame:
        return joins.join_trip_zones(self.enriched.trips, self.zones)

"""The ingest job: raw files of all seasons -> enriched trips + station catalogue.

Plan, per trip line:

1. keep 6-field lines of trip files in season folders and parse their times;
2. collapse copies of a line (pre-aggregated, the job's only trip shuffle);
3. look up both ends in the same season's stations (broadcast);
4. attach the reading of the start hour (broadcast);
5. derive calendar parts and the cyclical hour, expand copies again and
   give every row its stable trip id.

Stations, weather hours and the file list are bounded by the number of
stations, hours and files, never by the number of trips, so they are
broadcast (after a row-count check) and trips are never shuffled by station.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import FEATURE_HOUR_PERIOD, calendar_parts, cyclical
from tripflow.operators.catalogue import station_catalogue
from tripflow.operators.ids import (
    SECTION_KEYS,
    count_copies,
    expand_copies,
    file_sections,
    line_in_section,
    line_section,
    number_files,
    pack_trip_id,
)
from tripflow.operators.ingest import (
    normalized_weather,
    parse_trip_times,
    scan_trips,
    typed_stations,
    typed_trips,
)
from tripflow.operators.joins import join_hourly_weather, join_trip_endpoints, with_alternatives
from tripflow.session import SmallTable, small_table
from tripflow.sources.listing import (
    KIND_STATIONS,
    KIND_TRIPS,
    KIND_WEATHER,
    require_valid_headers,
    scan_seasons,
)
from tripflow.sources.tables import RawTables

#: Columns of the enriched trip table, in order.
ENRICHED_COLUMNS = [
    "trip_id", "season", "start_ts", "end_ts", "start_date", "end_date", "duration_sec",
    "is_member", "start_name", "start_latitude", "start_longitude", "end_name",
    "end_latitude", "end_longitude", "month", "day_of_week", "hour", "temperature",
    "weather", "hour_sin", "hour_cos",
]


@dataclass(frozen=True)
class Enriched:
    """Result of the ingest job.

    ``trips`` has :data:`ENRICHED_COLUMNS` plus ``source_file``, ``line_no``
    and the file number ``file_no``; ``catalogue`` is the station catalogue.
    """

    trips: DataFrame
    catalogue: DataFrame

    def table(self) -> DataFrame:
        return self.trips.select(*ENRICHED_COLUMNS)


def files_of_kind(source_files: DataFrame, kind: str) -> DataFrame:
    """Paths (as ``source_file``) of one kind of file in the data folder."""
    return (
        scan_seasons(source_files)
        .where(F.col("kind") == kind)
        .select(F.col("file_path").alias("source_file"))
    )


def _of_kind(rows: DataFrame, listing: SmallTable, kind: str) -> DataFrame:
    files = listing.df.where(F.col("kind") == kind).select(F.col("file_path").alias("source_file"))
    return rows.join(listing.side(files), "source_file", "left_semi")


@dataclass(frozen=True)
class Dimensions:
    """The small sides of the enrichment, each stored once and counted.

    ``trip_files`` numbers the trip files (``source_file``, ``section``, ``file_no``);
    ``all_stations`` holds every typed station row, those without a code too.
    ``stations`` and ``weather`` carry ``alt``/``n_alt`` numbers for rows
    that share a join key, so every joined row gets its own id.
    """

    listing: SmallTable
    trip_files: SmallTable
    stations: SmallTable
    weather: SmallTable | None
    all_stations: DataFrame


def prepare_dimensions(raw: RawTables, with_weather: bool = True) -> Dimensions:
    """Classify the data folder and build the station, weather and file tables."""
    listing = small_table(scan_seasons(raw.source_files))
    listed = listing.df.where(F.col("kind") == KIND_TRIPS).select(F.col("file_path").alias("source_file"))
    trip_files = small_table(number_files(file_sections(listed, raw.trip_records)))
    stations = typed_stations(_of_kind(raw.station_listings, listing, KIND_STATIONS))
    numbered = small_table(with_alternatives(
        stations.where(F.col("code").isNotNull()), ["season", "code"], ["name", "latitude", "longitude"]
    ))
    weather = None
    if with_weather:
        readings = normalized_weather(_of_kind(raw.weather_hourly, listing, KIND_WEATHER))
        weather = small_table(
            with_alternatives(readings, ["year", "month", "day_of_month", "hour"], ["temperature", "weather"])
            .withColumnsRenamed({"alt": "w_alt", "n_alt": "w_n_alt"})
        )
    return Dimensions(listing, trip_files, numbered, weather, stations)


def season_stations(raw: RawTables) -> DataFrame:
    """Typed station rows of station files that lie in season folders."""
    return typed_stations(_of_kind(raw.station_listings, small_table(scan_seasons(raw.source_files)), KIND_STATIONS))


def season_trips(raw: RawTables, dims: Dimensions | None = None) -> DataFrame:
    """Typed trip rows of trip files that lie in season folders."""
    listing = dims.listing if dims else small_table(scan_seasons(raw.source_files))
    return typed_trips(_of_kind(raw.trip_records, listing, KIND_TRIPS))


def enrich_trip_records(
    trip_records: DataFrame,
    dims: Dimensions,
    *,
    weather_how: str = "inner",
    hour_period: float = FEATURE_HOUR_PERIOD,
) -> DataFrame:
    """Enrich raw trip lines: copies are collapsed on the raw text, then parsed.

    Collapsing first means the scan task only filters and pre-aggregates;
    time parsing runs after the shuffle, once per distinct line.  Lines of
    files outside the season folders drop at the join with the numbered
    trip files.
    """
    lines = parse_trip_times(count_copies(scan_trips(trip_records)))
    return enrich_counted_lines(lines, dims, weather_how=weather_how, hour_period=hour_period)


def hourly_weather(raw: RawTables) -> DataFrame:
    """Normalised readings of weather files in the weather folder."""
    return normalized_weather(_of_kind(raw.weather_hourly, small_table(scan_seasons(raw.source_files)), KIND_WEATHER))


def enrich_lines(
    typed: DataFrame,
    dims: Dimensions,
    *,
    weather_how: str = "inner",
    hour_period: float = FEATURE_HOUR_PERIOD,
) -> DataFrame:
    """Locate, weather-join and identify typed trip lines.

    Returns the enriched columns plus ``source_file``, ``line_no`` and ``file_no``.
    """
    return enrich_counted_lines(count_copies(typed), dims, weather_how=weather_how, hour_period=hour_period)


def enrich_counted_lines(
    lines: DataFrame,
    dims: Dimensions,
    *,
    weather_how: str = "inner",
    hour_period: float = FEATURE_HOUR_PERIOD,
) -> DataFrame:
    """As :func:`enrich_lines`, for typed lines already collapsed with a ``copies`` count.

    An optional ``copy_base`` column numbers the first copy (copies seen
    earlier, for example in previous micro-batches of a stream).
    """
    lines = lines.withColumn("section", line_section()).join(dims.trip_files.side(), SECTION_KEYS)
    located = join_trip_endpoints(lines, dims.stations)
    if dims.weather is not None:
        located = join_hourly_weather(located, dims.weather, how=weather_how)
        w_alt = F.coalesce(F.col("w_alt"), F.lit(0))
        w_n = F.coalesce(F.col("w_n_alt"), F.lit(1))
    else:
        located = located.withColumn("temperature", F.lit(None).cast("double")).withColumn(
            "weather", F.lit(None).cast("string")
        )
        w_alt, w_n = F.lit(0), F.lit(1)
    combo = (F.col("start_alt") * F.col("end_n_alt") + F.col("end_alt")) * w_n + w_alt
    combos = F.col("start_n_alt") * F.col("end_n_alt") * w_n
    rows = expand_copies(located.withColumn("combo", combo), combos)
    parts = calendar_parts(F.col("start_ts"))
    hour_sin, hour_cos = cyclical(parts["hour"], hour_period)
    return rows.select(
        pack_trip_id(F.col("file_no"), line_in_section(), F.col("variant")).alias("trip_id"),
        "season",
        "start_ts",
        "end_ts",
        F.to_date("start_ts").alias("start_date"),
        F.to_date("end_ts").alias("end_date"),
        "duration_sec",
        "is_member",
        "start_name",
        "start_latitude",
        "start_longitude",
        "end_name",
        "end_latitude",
        "end_longitude",
        parts["month"].alias("month"),
        parts["day_of_week"].alias("day_of_week"),
        parts["hour"].alias("hour"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("weather").cast("string").alias("weather"),
        hour_sin.alias("hour_sin"),
        hour_cos.alias("hour_cos"),
        "source_file",
        "line_no",
        "file_no",
    )


def numbered_trip_files(raw: RawTables) -> DataFrame:
    """Trip files of season folders numbered in path order (fixes id ranges)."""
    return number_files(file_sections(files_of_kind(raw.source_files, KIND_TRIPS), raw.trip_records))


def ingest_enriched_trips(
    raw: RawTables,
    *,
    output_dir: str | None = None,
    with_weather: bool = True,
    weather_how: str = "inner",
    hour_period: float = FEATURE_HOUR_PERIOD,
) -> Enriched:
    """Run the ingest job over one data folder.

    Fails before reading any line if a trip or station file lacks or adds a
    column.  With ``output_dir`` the enriched trips and the station catalogue
    are written there as Parquet tables (``enriched_trips``,
    ``station_catalogue``) and the returned frames read them back.
    """
    require_valid_headers(raw.source_files)
    dims = prepare_dimensions(raw, with_weather)
    trips = enrich_trip_records(raw.trip_records, dims, weather_how=weather_how, hour_period=hour_period)
    catalogue = station_catalogue(dims.all_stations)
    if output_dir is None:
        return Enriched(trips, catalogue)
    spark = trips.sparkSession
    trips.write.mode("overwrite").parquet(f"{output_dir}/enriched_trips")
    catalogue.write.mode("overwrite").parquet(f"{output_dir}/station_catalogue")
    return Enriched(
        spark.read.parquet(f"{output_dir}/enriched_trips"),
        spark.read.parquet(f"{output_dir}/station_catalogue"),
    )

"""Build the four raw tables from a folder of exported CSV files.

A data folder as the system delivers it::

    <root>/<season>/OD_<season>-<MM>.csv     monthly trip files
    <root>/<season>/Stations_<season>.csv    the season's station list
    <root>/weather/<name>.csv                hourly weather readings

Every line is kept with its file and 1-based line number (the header is
line 1), so malformed lines can be counted and quarantined later instead of
vanishing at read time.  The lines are read once and kept as a table.  Line
numbers come from the text source's file splits: lines are counted per split, splits are ordered by their start
offset within the file, and a line's number is its split's offset plus its
position in the split.  No global sort or single-task step is involved.

Fields are split at commas outside double quotes; each file's columns are
mapped by the names in its own header, so a file with reordered columns is
read correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, stored
from tripflow.sources.tables import RawTables

# A comma that is followed by an even number of double quotes is outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

TRIP_COLUMNS = {  # table column -> (header name, type)
    "start_date": ("start_date", "string"),
    "start_station_code": ("start_station_code", "string"),
    "end_date": ("end_date", "string"),
    "end_station_code": ("end_station_code", "string"),
    "duration_sec": ("duration_sec", "int"),
    "is_member": ("is_member", "int"),
}
STATION_COLUMNS = {
    "code": ("code", "string"),
    "name": ("name", "string"),
    "latitude": ("latitude", "string"),
    "longitude": ("longitude", "string"),
}
WEATHER_COLUMNS = {
    "date_time": ("Local Hour", "string"),
    "year": ("Year", "int"),
    "month": ("Month", "string"),
    "day": ("Day", "string"),
    "time": ("Time", "string"),
    "temp_c": ("Temp (°C)", "double"),
    "temp_flag": ("Temp Qual", "string"),
    "dew_point_c": ("Dew Pt (°C)", "double"),
    "rel_hum_pct": ("Humidity (%)", "int"),
    "wind_spd_kmh": ("Wind (km/h)", "int"),
    "visibility_km": ("Vis (km)", "double"),
    "stn_press_kpa": ("Pressure (kPa)", "double"),
    "weather": ("Weather", "string"),
}


def relative_path(path: Column) -> Column:
    """The last two components of a file path: ``<folder>/<file>``."""
    return F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)


def scan_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the matching text files, read once and kept as a table.

    ``block`` is where the line's file split starts, ``place`` its order there.
    """
    lines = spark.read.text(pattern).select(
        relative_path(F.col("_metadata.file_path")).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    return stored(lines, "csv_lines")


def file_headers(scanned: DataFrame) -> DataFrame:
    """First line of each file (source_file, header), read from the files' first splits."""
    return scanned.where("block = 0").groupBy("source_file").agg(F.min_by("value", "place").alias("header"))


def number_lines(scanned: DataFrame) -> DataFrame:
    """The scanned lines with ``source_file``, ``line_no`` and ``value``.

    The offsets of the splits, one row each, are counted without reading the lines.
    """
    splits = scanned.groupBy("source_file", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return scanned.join(bounded_broadcast(offsets), ["source_file", "block"]).select(
        "source_file", (F.col("offset") + F.col("place")).cast("bigint").alias("line_no"), "value"
    )


def numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the matching text files with ``source_file`` and ``line_no``."""
    return number_lines(scan_lines(spark, pattern))


def _fields(text: Column) -> Column:
    return F.split(text, FIELD_SEPARATOR, -1)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(field, r'^"(.*)"$', "$1"), '""', '"')
    return F.when(field == "", F.lit(None)).otherwise(inner)


def _table(scanned: DataFrame, columns: dict[str, tuple[str, str]], with_count: bool) -> DataFrame:
    positions = file_headers(scanned).withColumn("header", _fields(F.col("header"))).select(
        "source_file",
        *[F.array_position("header", name).cast("int").alias(f"_p_{col}") for col, (name, _) in columns.items()],
    )
    body = number_lines(scanned).where(F.col("line_no") > 1).withColumn("_f", _fields(F.col("value")))
    joined = body.join(bounded_broadcast(positions), "source_file")
    out = [F.col("source_file"), F.col("line_no")]
    for col, (_, kind) in columns.items():
        pos = F.col(f"_p_{col}")
        value = _unquote(F.when(pos > 0, F.try_element_at(F.col("_f"), pos)))
        out.append((value if kind == "string" else F.trim(value).try_cast(kind)).alias(col))
    if with_count:
        out.append(F.size("_f").cast("int").alias("n_fields"))
    return joined.select(*out)


def _trip_records(scanned: DataFrame) -> DataFrame:
    return _table(scanned.where(F.col("source_file").rlike("^[^/]+/OD[^/]*$")), TRIP_COLUMNS, with_count=True)


def _station_listings(scanned: DataFrame) -> DataFrame:
    own = scanned.where(F.col("source_file").rlike("^[^/]+/Station[^/]*$"))
    return _table(own, STATION_COLUMNS, with_count=False).drop("line_no")


def _weather_hourly(scanned: DataFrame) -> DataFrame:
    own = scanned.where(F.col("source_file").startswith("weather/"))
    return _table(own, WEATHER_COLUMNS, with_count=False).drop("line_no")


def read_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of the trip files under ``root`` (header excluded)."""
    return _trip_records(scan_lines(spark, f"{root.rstrip('/')}/*/OD*.csv"))


def read_station_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of the station files under ``root`` (header excluded)."""
    return _station_listings(scan_lines(spark, f"{root.rstrip('/')}/*/Station*.csv"))


def read_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of the weather files under ``root`` (header excluded)."""
    return _weather_hourly(scan_lines(spark, f"{root.rstrip('/')}/weather/*.csv"))


def read_source_files(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """The listing of the data folder: path, folder, name, header line, size and time.

    File contents are not read (only the listing columns are selected); the
    header is the first line of each CSV file.  Hidden files (names starting
    with a dot) are not listed.  ``scanned`` holds the lines if they have been read already.
    """
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base).select(
        "path", "length", "modificationTime"
    )
    rel = F.regexp_extract(F.col("path"), r"^(?:.*?/)?(" + _escape(base.split("/")[-1]) + r")/(.*)$", 2)
    listing = files.select(
        rel.alias("file_path"),
        F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1)).otherwise(F.lit("")).alias("folder"),
        F.substring_index(rel, "/", -1).alias("file_name"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    headers = file_headers(scan_lines(spark, f"{base}/*/*.csv") if scanned is None else scanned).withColumnRenamed("source_file", "file_path")
    return listing.join(headers, "file_path", "left").select(
        "file_path", "folder", "file_name", "header", "size_bytes", "modified_at"
    )


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def read_data_folder(spark: SparkSession, root: str) -> RawTables:
    """The four raw tables of a folder of exported CSV files, whose lines are read once."""
    scanned = scan_lines(spark, f"{root.rstrip('/')}/*/*.csv")
    return RawTables(
        trip_records=_trip_records(scanned),
        station_listings=_station_listings(scanned),
        weather_hourly=_weather_hourly(scanned),
        source_files=read_source_files(spark, root, scanned),
    )

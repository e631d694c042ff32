"""Reload single monthly trip files into the enriched trip table.

A corrected or late trip file replaces that file's earlier rows and nothing
else.  The table keeps every load as a *version* folder and a small commit
log (one row per file and load) says which version of each file is current:

    <table>/data/version=<id>/part-*.parquet
    <table>/commits/commit=<time>/part-*.parquet   (source_file, version)
    <table>/files/part-*.parquet                   (source_file, section, file_no)

Versions belong to file paths, and file numbers come from the table's own
registry, so a late file never takes the place of another one.

A refresh writes its version folder first and commits last, so a stopped
run leaves the table as it was, and a finished one as it should be; a rerun
commits an identical version.  Nothing is deleted: superseded versions stay
until an operator removes them.  The first load writes every file in one
distributed job; later refreshes read only the lines of their file (a
pushed-down filter).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.ids import SECTION_KEYS, file_sections, register_files
from tripflow.plans import enrich
from tripflow.session import small_table
from tripflow.sources.tables import RawTables

REFRESH_COLUMNS = [
    "trip_id", "source_file", "line_no", "season", "start_ts", "end_ts",
    "start_name", "end_name", "temperature", "weather",
]


def _enriched_rows(trip_lines: DataFrame, dims: enrich.Dimensions) -> DataFrame:
    return enrich.enrich_trip_records(trip_lines, dims)


def _commit(spark: SparkSession, table_dir: str, version: str, files: DataFrame) -> None:
    stamp = f"{time.time_ns():020d}"
    entries = files.select("source_file").distinct().select("source_file", F.lit(version).alias("version"), F.lit(stamp).alias("stamp"))
    entries.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/commits/commit={stamp}")


def _with_registry(dims: enrich.Dimensions, table_dir: str, lines: DataFrame) -> enrich.Dimensions:
    """The same dimensions with the file numbers that this table keeps, for these trip lines."""
    listed = file_sections(dims.trip_files.df.select("source_file").distinct(), lines)
    numbered = register_files(listed, f"{table_dir}/files").join(listed, SECTION_KEYS, "left_semi")
    return replace(dims, trip_files=small_table(numbered))


def load_all_files(raw: RawTables, table_dir: str) -> None:
    """First load: enrich every trip file in one job and commit them all."""
    spark = raw.trip_records.sparkSession
    enrich.require_valid_headers(raw.source_files)
    dims = _with_registry(enrich.prepare_dimensions(raw), table_dir, raw.trip_records)
    version = uuid.uuid4().hex
    _enriched_rows(raw.trip_records, dims).write.parquet(f"{table_dir}/data/version={version}")
    _commit(spark, table_dir, version, dims.trip_files.df)


def refresh_file(raw: RawTables, table_dir: str, source_file: str,
                 dims: enrich.Dimensions | None = None) -> None:
    """Replace the rows of one trip file with the enrichment of its current lines.

    ``dims`` lets a caller that reloads several files prepare the station,
    weather and file tables once.
    """
    spark = raw.trip_records.sparkSession
    if dims is None:
        enrich.require_valid_headers(raw.source_files)
        dims = enrich.prepare_dimensions(raw)
    lines = raw.trip_records.where(F.col("source_file") == source_file)
    dims = _with_registry(dims, table_dir, lines)
    files = dims.trip_files.df.where(F.col("source_file") == source_file)
    if files.isEmpty():
        raise ValueError(f"not a trip file of a season folder: {source_file}")
    version = uuid.uuid4().hex
    _enriched_rows(lines, dims).write.parquet(f"{table_dir}/data/version={version}")
    _commit(spark, table_dir, version, files)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The enriched rows of the current version of every committed file."""
    commits = spark.read.parquet(f"{table_dir}/commits")
    # One row per trip file, so the list of versions is bounded by the number of files.
    latest = commits.groupBy("source_file").agg(F.max_by("version", "stamp").alias("version")).collect()
    data = spark.read.option("basePath", f"{table_dir}/data").parquet(*sorted({f"{table_dir}/data/version={r.version}" for r in latest}))
    current = spark.createDataFrame(latest, "source_file string, version string")
    return data.join(F.broadcast(current), ["source_file", "version"], "left_semi").select(*REFRESH_COLUMNS)

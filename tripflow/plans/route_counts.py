"""Trip counts of all routes, kept current when single trip files are loaded again.

A refresh counts the routes of its files only, takes out what the same files
added before and writes new counts for their seasons:

    <table>/files/version=<id>/    routes of each file loaded in that run
    <table>/routes/version=<id>/   all routes of the seasons it touched
    <table>/commits/commit=<time>/ (source_file, season, version, stamp)

The commit comes last, so a stopped run leaves the table as it was.  One writer
at a time; superseded versions stay on disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.files import season_of
from tripflow.operators.ingest import typed_trips
from tripflow.operators.joins import join_trip_endpoints
from tripflow.session import SmallTable

ROUTE = ["season", "start_name", "end_name"]
_ROUTE_SCHEMA = "season int, start_name string, end_name string, trips long, version string"


def _current(spark: SparkSession, table_dir: str, part: str, key: str) -> DataFrame | None:
    """Rows of ``part`` in the last committed version of each ``key``, or None before the first commit."""
    try:
        commits = spark.read.parquet(f"{table_dir}/commits")
    except AnalysisException:
        return None
    latest = commits.groupBy(key).agg(F.max_by("version", "stamp").alias("version"))
    schema = _ROUTE_SCHEMA if part == "routes" else f"source_file string, {_ROUTE_SCHEMA}"
    rows = spark.read.schema(schema).parquet(f"{table_dir}/{part}")
    # One row per file or season; versions without one aren't read.
    return rows.join(F.broadcast(latest), [key, "version"], "left_semi").drop("version")


def refresh_route_counts(trip_records: DataFrame, stations: DataFrame | SmallTable, table_dir: str, source_files: list[str]) -> None:
    """Put the current lines of the given trip files into the counts, in place of their earlier ones."""
    spark, version = trip_records.sparkSession, uuid.uuid4().hex
    own = F.col("source_file").isin(source_files)
    located = join_trip_endpoints(typed_trips(trip_records.where(own)), stations)
    counted = f"{table_dir}/files/version={version}"
    located.groupBy("source_file", *ROUTE).agg(F.count("*").alias("trips")).write.parquet(counted)
    changes = spark.read.schema("season int, start_name string, end_name string, trips long").parquet(counted)
    files = spark.createDataFrame([(f,) for f in source_files], "source_file string").withColumn("season", season_of(F.col("source_file")))
    before = _current(spark, table_dir, "files", "source_file")
    if before is not None:
        taken_out = before.where(own).select(*ROUTE, (-F.col("trips")).alias("trips"))
        others = _current(spark, table_dir, "routes", "season").join(F.broadcast(files.select("season").distinct()), "season", "left_semi")
        changes = changes.unionByName(taken_out).unionByName(others.select(*ROUTE, "trips"))
    routes = changes.groupBy(*ROUTE).agg(F.sum("trips").alias("trips")).where("trips > 0")
    routes.write.parquet(f"{table_dir}/routes/version={version}")
    stamp = f"{time.time_ns():020d}"
    commit = files.select("source_file", "season", F.lit(version).alias("version"), F.lit(stamp).alias("stamp"))
    commit.coalesce(1).write.parquet(f"{table_dir}/commits/commit={stamp}")


def route_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per season, start and end station over the files loaded so far."""
    current = _current(spark, table_dir, "routes", "season")
    return spark.createDataFrame([], _ROUTE_SCHEMA).drop("version") if current is None else current.select(*ROUTE, "trips")

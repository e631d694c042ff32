"""Approximate counts, quantiles and top lists with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import approx
from tripflow.plans.context import TripData


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct station-to-station routes per season (HLL++, 1% rsd)."""
    located = TripData(spark, data_dir).located
    return approx.approx_distinct_pairs(located, "season", "start_name", "end_name").withColumnRenamed(
        "estimate", "routes_estimate"
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile durations per season and rider type."""
    typed = TripData(spark, data_dir).typed.where(
        F.col("duration_sec").isNotNull() & F.col("is_member").isNotNull()
    )
    q = approx.approx_quantiles(typed, ["season", "is_member"], "duration_sec", [0.5, 0.9, 0.99])
    return q.select(
        "season", "is_member", "n",
        F.col("q")[0].cast("int").alias("q50"),
        F.col("q")[1].cast("int").alias("q90"),
        F.col("q")[2].cast("int").alias("q99"),
    )


def approx_top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's ten busiest start stations from frequent-item sketches."""
    located = TripData(spark, data_dir).located
    top = approx.approx_top_k(located, "season", "start_name", 10)
    return top.select("season", "rank", "start_name", F.col("estimate").cast("bigint").alias("trips_estimate"))

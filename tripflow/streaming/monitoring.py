"""Live station demand: hourly departures and daily net flow per station.

Both are stateful streaming aggregations without a watermark: a line that
arrives late, however far behind, still updates its hour or day.  The state
holds one entry per (season, station, hour or day), bounded by the station
list and the calendar, not by the number of trips.  Updated counts are
appended per batch to an update log; the current table keeps, per key, the
value of the latest batch.  Compaction writes the current values as a
snapshot, after which reads skip the update batches it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.time import hour_start
from tripflow.operators.ingest import typed_trips
from tripflow.operators.joins import join_trip_endpoints
from tripflow.streaming.sources import compact, current_values, start_with_disk_state, write_batch

DEPARTURE_KEYS = ["season", "start_name", "window_start"]
NET_FLOW_KEYS = ["season", "name", "day"]


def _start_update_stream(counts: DataFrame, output_dir: str, available_now: bool) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output_dir}/updates", batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_disk_state(writer, counts.sparkSession)


def station_departures_hourly(trip_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Streaming counts of departures per (season, start station, hour)."""
    located = join_trip_endpoints(typed_trips(trip_lines), stations)
    return (
        located.where(F.col("start_ts").isNotNull())
        .groupBy("season", "start_name", hour_start(F.col("start_ts")).alias("window_start"))
        .agg(F.count("*").alias("trips"))
    )


def start_departures_stream(trip_lines: DataFrame, stations: DataFrame, output_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    return _start_update_stream(station_departures_hourly(trip_lines, stations), output_dir, available_now)


def departures_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current hourly departures written by the departures stream."""
    return current_values(spark, output_dir, DEPARTURE_KEYS, ["trips"])


def compact_departures(spark: SparkSession, output_dir: str) -> int | None:
    return compact(spark, output_dir, DEPARTURE_KEYS, ["trips"])


def station_net_flow_daily(trip_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Streaming departures and arrivals per (season, station, day).

    Each located trip yields a departure event on its start day and an
    arrival event on its end day (a null time yields none), via a generator.
    """
    located = join_trip_endpoints(typed_trips(trip_lines), stations)
    events = located.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("start_name").alias("name"), F.to_date("start_ts").alias("day"),
                         F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_name").alias("name"), F.to_date("end_ts").alias("day"),
                         F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e"),
    ).where(F.col("e.day").isNotNull())
    return events.groupBy("season", F.col("e.name").alias("name"), F.col("e.day").alias("day")).agg(
        F.sum("e.dep").cast("bigint").alias("departures"), F.sum("e.arr").cast("bigint").alias("arrivals")
    )


def start_net_flow_stream(trip_lines: DataFrame, stations: DataFrame, output_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    return _start_update_stream(station_net_flow_daily(trip_lines, stations), output_dir, available_now)


def net_flow_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current daily departures, arrivals and net inflow written by the net-flow stream."""
    current = current_values(spark, output_dir, NET_FLOW_KEYS, ["departures", "arrivals"])
    return current.withColumn("net_inflow", F.col("arrivals") - F.col("departures"))


def compact_net_flow(spark: SparkSession, output_dir: str) -> int | None:
    return compact(spark, output_dir, NET_FLOW_KEYS, ["departures", "arrivals"])

"""Streaming jobs over a data folder: the trip table is read as a stream of files.

Each job starts its query with an ``availableNow`` trigger, waits until every
available line is processed, and returns the resulting table.  Run again
with the same output folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.context import TripData
from tripflow.plans.planning_jobs import RIDES_SQL
from tripflow.plans.sql_views import TYPED_STATIONS_SQL
from tripflow.plans.model_jobs import fit_zone_classifier, save_model
from tripflow.session import cut_lineage, new_output_dir
from tripflow.sources.tables import TRIP_RECORDS
from tripflow.streaming import busy_spells, ingest, monitoring, scoring
from tripflow.streaming.sources import table_glob, trip_line_stream


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_line_stream(spark, table_glob(data_dir, TRIP_RECORDS), max_bytes_per_trigger=1 << 30)


def stream_ingest_trip_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Enrich trip lines as they land and append them to the enriched trip table."""
    out = output_dir or new_output_dir(spark, "stream_ingest")
    data = TripData(spark, data_dir)
    ingest.start_ingest_stream(data.raw, _lines(spark, data_dir), out).awaitTermination()
    return ingest.enriched_table(spark, out)


def stream_station_departures_hourly(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly departures per station, maintained as trip lines stream in."""
    out = output_dir or new_output_dir(spark, "stream_departures")
    stations = cut_lineage(TripData(spark, data_dir).stations)
    monitoring.start_departures_stream(_lines(spark, data_dir), stations, out).awaitTermination()
    monitoring.compact_departures(spark, out)
    return monitoring.departures_table(spark, out)


def stream_station_net_flow_daily(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily departures, arrivals and net inflow per station, maintained as lines stream in."""
    out = output_dir or new_output_dir(spark, "stream_net_flow")
    stations = cut_lineage(TripData(spark, data_dir).stations)
    monitoring.start_net_flow_stream(_lines(spark, data_dir), stations, out).awaitTermination()
    monitoring.compact_net_flow(spark, out)
    return monitoring.net_flow_table(spark, out)


def stream_score_trips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score each streamed trip with the zone tree fitted on the same data folder."""
    out = output_dir or new_output_dir(spark, "stream_scores")
    data = TripData(spark, data_dir)
    model = PipelineModel.load(save_model(fit_zone_classifier(data, "tree").model, spark, "zone_tree_model"))
    query = scoring.start_scoring_stream(data.raw, _lines(spark, data_dir), data.zones, model, out)
    query.awaitTermination()
    return scoring.predictions_table(spark, out)


def stream_station_busy_spells(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Spells of quick departures per station, kept current as trip lines stream in."""
    out = output_dir or new_output_dir(spark, "stream_busy_spells")
    busy_spells.start_busy_spells_stream(_lines(spark, data_dir), TripData(spark, data_dir).stations, out).awaitTermination()
    busy_spells.compact_busy_spells(spark, out)
    return busy_spells.busy_spells_table(spark, out)


BUSY_SPELLS_SQL = "WITH " + RIDES_SQL + "," + TYPED_STATIONS_SQL + """,
listed AS (SELECT DISTINCT season, code, name FROM typed_stations WHERE name IS NOT NULL),
departures AS (
  SELECT r.season, name, start_ts FROM rides r JOIN listed l ON l.season = r.season AND l.code = r.start_station_code
  WHERE start_ts IS NOT NULL
),
marked AS (
  SELECT *, coalesce(start_ts > lag(start_ts) OVER (PARTITION BY season, name ORDER BY start_ts) + INTERVAL 15 MINUTE, true) AS opens
  FROM departures
),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY season, name ORDER BY start_ts) AS spell FROM marked)
SELECT season, name, min(start_ts) AS spell_start, max(start_ts) AS spell_end, count(*) AS departures
FROM numbered GROUP BY season, name, spell HAVING count(*) >= 3"""

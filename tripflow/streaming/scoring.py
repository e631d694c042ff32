"""Score trips with a fitted destination-zone model as their lines stream in."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.joins import join_trip_zones
from tripflow.operators.models import score
from tripflow.session import cut_lineage
from tripflow.sources.tables import RawTables
from tripflow.streaming.ingest import StreamEnricher
from tripflow.streaming.sources import read_batches, write_batch


def start_scoring_stream(raw: RawTables, trip_lines: DataFrame, zones: DataFrame, model: PipelineModel,
                         output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Enrich each micro-batch, label zones, score with ``model`` and append predictions."""
    enricher = StreamEnricher(raw, output_dir)
    zone_table = cut_lineage(zones)

    def process(batch: DataFrame, batch_id: int) -> None:
        trips = join_trip_zones(enricher.enrich_batch(batch, batch_id), zone_table)
        scored = score(model, trips).selectExpr(
            "trip_id", "end_zone", "CAST(prediction AS INT) AS predicted_zone"
        )
        write_batch(scored, f"{output_dir}/predictions", batch_id)

    writer = trip_lines.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def predictions_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, f"{output_dir}/predictions").select("trip_id", "end_zone", "predicted_zone")

"""Continuous ingest: trip lines stream in, enriched trips are appended.

Each micro-batch is enriched exactly like the batch job (broadcast stations
and weather, same ids).  A line can arrive again in a later batch; a small
*copy ledger* (lines and copy counts per batch, partitioned by file number)
gives every new copy the next copy number, so ids stay distinct across
batches.  Ledger lookups only read the partitions of the files present in
the batch and of earlier batches, so a replayed batch sees exactly what its
first attempt saw.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.ids import SECTION_KEYS, count_copies, file_sections, line_section, register_files
from tripflow.operators.ingest import parse_trip_times, scan_trips
from tripflow.plans import enrich
from tripflow.session import cut_lineage, small_table
from tripflow.sources.listing import KIND_TRIPS, require_valid_headers, scan_seasons
from tripflow.sources.tables import RawTables
from tripflow.streaming.sources import read_batches, write_batch


class StreamEnricher:
    """Enrich micro-batches of trip lines with stable, distinct trip ids."""

    def __init__(self, raw: RawTables, state_dir: str):
        self.spark: SparkSession = raw.trip_records.sparkSession
        self.ledger = f"{state_dir}/copy_ledger"
        self.files = f"{state_dir}/trip_files"
        require_valid_headers(raw.source_files)
        # Static sides are small; they are stored and counted once for all batches.
        self.dims = enrich.prepare_dimensions(raw)

    def _prior_copies(self, lines: DataFrame, batch_id: int) -> DataFrame | None:
        try:
            ledger = self.spark.read.parquet(self.ledger)
        except AnalysisException:
            return None  # no earlier batch has written the ledger yet
        file_nos = [r.file_no for r in lines.select("file_no").distinct().collect()]
        earlier = ledger.where((F.col("batch_id") < batch_id) & F.col("file_no").isin(file_nos))
        return earlier.groupBy("source_file", "line_no").agg(F.sum("copies").alias("copy_base"))

    def _register(self, lines: DataFrame) -> enrich.Dimensions:
        """Number the batch's trip files, also those that no listing has named yet."""
        paths = lines.select("source_file").distinct()
        entries = paths.select(
            F.col("source_file").alias("file_path"),
            F.regexp_extract("source_file", "^([^/]*)/", 1).alias("folder"),
            F.element_at(F.split("source_file", "/"), -1).alias("file_name"),
        )
        trips = scan_seasons(entries).where(F.col("kind") == KIND_TRIPS).select(F.col("file_path").alias("source_file"))
        listed = self.dims.trip_files.df.select("source_file").distinct().unionByName(trips)
        numbered = register_files(file_sections(listed, lines), self.files)
        return replace(self.dims, trip_files=small_table(numbered))

    def enrich_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Stored once: numbering the files, the ledger and the enrichment all read these lines.
        lines = cut_lineage(parse_trip_times(count_copies(scan_trips(batch))))
        dims = self._register(lines)
        lines = lines.withColumn("section", line_section()).join(dims.trip_files.side(), SECTION_KEYS)
        prior = self._prior_copies(lines, batch_id)
        # Rebalanced, so that a trip file's lines don't end up in one small file per task.
        seen = lines.select("file_no", "source_file", "line_no", "copies").hint("rebalance", F.col("file_no"))
        seen.write.mode("overwrite").partitionBy("file_no").parquet(f"{self.ledger}/batch_id={batch_id}")
        if prior is not None:
            lines = lines.join(prior, ["source_file", "line_no"], "left").withColumn(
                "copy_base", F.coalesce(F.col("copy_base"), F.lit(0)).cast("bigint")
            )
        return enrich.enrich_counted_lines(lines.drop("file_no", "section"), dims)


def start_ingest_stream(raw: RawTables, trip_lines: DataFrame, output_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; enriched trips land under ``output_dir/trips``."""
    enricher = StreamEnricher(raw, output_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(enricher.enrich_batch(batch, batch_id), f"{output_dir}/trips", batch_id)

    writer = trip_lines.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def enriched_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The enriched trips written so far by the ingest stream."""
    return read_batches(spark, f"{output_dir}/trips").select(*enrich.ENRICHED_COLUMNS)

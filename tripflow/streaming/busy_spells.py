"""Spells in which a station loses bikes in quick succession, from streamed trip lines.

A spell is a longest run of departures at most 15 minutes apart.  Each batch
merges its departures with the spells around them and logs what changed, so a
late departure can lengthen a spell or join two, and reads only touch that time:

    <out>/updates/          all spells, also short ones; no departures: withdrawn
    <out>/reports/          busy spells that are over, and corrections of earlier reports
    <out>/late_departures/  departures that changed a spell already reported
    <out>/clock/            latest departure seen up to each batch
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.ingest import parse_trip_times, scan_trips
from tripflow.operators.quality import COPY_KEY
from tripflow.session import cut_lineage, small_table
from tripflow.streaming.sources import compact, current_values, read_batches, start_with_disk_state, write_batch

GAP = dt.timedelta(minutes=15)
BUSY_DEPARTURES = 3
SPELL_KEYS = ["season", "name", "spell_start"]
_SPELL = [*SPELL_KEYS, "spell_end", "departures"]


def _named_departures(trips: DataFrame, listed: DataFrame) -> DataFrame:
    """Departures per station name and second: season, name, at, departures."""
    timed = parse_trip_times(trips).where("start_ts is not null").withColumnRenamed("start_station_code", "code")
    return timed.join(listed, ["season", "code"]).groupBy("season", "name", F.col("start_ts").alias("at")).agg(F.count("*").alias("departures"))


def merge_spells(known: DataFrame, departures: DataFrame, is_reported: Column) -> DataFrame:
    """Known spells and new departures, each with the spell that it now belongs to.

    Adds first, last and total of that spell; changed (it has new departures);
    corrects (it holds a reported spell).  ``is_reported`` is about known spells.
    """
    old = known.select(*_SPELL, F.lit(True).alias("known"), is_reported.alias("reported"))
    new = departures.select("season", "name", F.col("at").alias("spell_start"), F.col("at").alias("spell_end"), "departures",
                            F.lit(False).alias("known"), F.lit(False).alias("reported"))
    station = Window.partitionBy("season", "name").orderBy("spell_start", "spell_end", "known")
    reached = F.max("spell_end").over(station.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("spell_start") > reached + F.lit(GAP), F.lit(True)).cast("int")
    numbered = old.unionByName(new).withColumn("opens", opens).withColumn("spell", F.sum("opens").over(station.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("season", "name", "spell")
    return numbered.select(
        *_SPELL, "known", "reported", F.min("spell_start").over(whole).alias("first"), F.max("spell_end").over(whole).alias("last"),
        F.sum("departures").over(whole).alias("total"), F.max(~F.col("known")).over(whole).alias("changed"),
        F.max("reported").over(whole).alias("corrects"),
    )


def _spells_before(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame:
    try:
        return current_values(spark, output_dir, SPELL_KEYS, ["spell_end", "departures"], before=batch_id).where("departures > 0")
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], "season int, name string, spell_start timestamp_ntz, spell_end timestamp_ntz, departures long")


def _clock_before(spark: SparkSession, output_dir: str, batch_id: int) -> dt.datetime | None:
    try:
        return read_batches(spark, f"{output_dir}/clock").where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
    except AnalysisException:
        return None


def process_batch(trips: DataFrame, batch_id: int, listed: DataFrame, output_dir: str) -> None:
    """Merge one batch of distinct trips into the spells.  A repeated batch writes the same again."""
    spark = trips.sparkSession
    departures = cut_lineage(_named_departures(trips, listed))
    earliest, latest = departures.agg(F.min("at"), F.max("at")).first()
    clock = _clock_before(spark, output_dir, batch_id)
    now = max((t for t in (clock, latest) if t is not None), default=None)
    before = _spells_before(spark, output_dir, batch_id)

    def over(at: dt.datetime | None, end: str) -> Column:
        return F.lit(False) if at is None else F.col(end) + F.lit(GAP) < F.lit(at)

    busy = F.col("departures") >= BUSY_DEPARTURES
    near = before.where(F.lit(False))
    if latest is not None:
        near = before.where((F.col("spell_end") >= F.lit(earliest - GAP)) & (F.col("spell_start") <= F.lit(latest + GAP)))
    merged = cut_lineage(merge_spells(near, departures, busy & over(clock, "spell_end")).where("changed"))
    spells = merged.groupBy("season", "name", F.col("first").alias("spell_start")).agg(
        F.max("last").alias("spell_end"), F.max("total").alias("departures"), F.max("corrects").alias("corrects"))
    gone = merged.where("known and spell_start != first").withColumn("departures", F.lit(0).cast("long"))
    write_batch(spells.select(*_SPELL).unionByName(gone.select(*_SPELL)), f"{output_dir}/updates", batch_id)

    # Reported now: changed spells that are over, and others that time has ended since the last batch.
    touched = merged.where("known").select(*[F.col(c).alias(c) for c in SPELL_KEYS])
    ended = before.where(busy & over(now, "spell_end") & ~over(clock, "spell_end")).join(touched, SPELL_KEYS, "left_anti")
    open_again = spells.where(F.col("corrects") & ~over(now, "spell_end")).withColumn("departures", F.lit(0).cast("long"))
    reports = spells.where(busy & over(now, "spell_end")).select(*_SPELL).unionByName(ended.select(*_SPELL))
    reports = reports.unionByName(gone.where("reported").select(*_SPELL)).unionByName(open_again.select(*_SPELL))
    write_batch(reports, f"{output_dir}/reports", batch_id)
    late = merged.where("corrects and not known").select("season", "name", F.col("spell_start").alias("departed_at"), "departures")
    write_batch(late, f"{output_dir}/late_departures", batch_id)
    write_batch(spark.createDataFrame([(now,)], "latest timestamp_ntz"), f"{output_dir}/clock", batch_id)


def start_busy_spells_stream(trip_lines: DataFrame, stations: DataFrame, output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the spells under ``output_dir`` current as trip lines arrive, in any order.

    Copies of a trip count once however late they come, so the query's state
    holds the key of every distinct trip.
    """
    names = stations.where("code is not null and name is not null").select("season", "code", "name").distinct()
    listed = small_table(names).side()
    writer = scan_trips(trip_lines).dropDuplicates(COPY_KEY).writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, listed, output_dir)
    ).option("checkpointLocation", f"{output_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_disk_state(writer, trip_lines.sparkSession)


def busy_spells_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """All spells of three departures or more, as of the last batch."""
    return current_values(spark, output_dir, SPELL_KEYS, ["spell_end", "departures"]).where(F.col("departures") >= BUSY_DEPARTURES).select(*_SPELL)


def compact_busy_spells(spark: SparkSession, output_dir: str) -> int | None:
    return compact(spark, output_dir, SPELL_KEYS, ["spell_end", "departures"])

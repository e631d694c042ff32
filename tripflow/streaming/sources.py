"""Streaming sources and batch-keyed sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: Schema of a trip line as the landing files deliver it.
TRIP_LINE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("start_date", StringType()),
    StructField("start_station_code", StringType()),
    StructField("end_date", StringType()),
    StructField("end_station_code", StringType()),
    StructField("duration_sec", IntegerType()),
    StructField("is_member", IntegerType()),
    StructField("n_fields", IntegerType()),
])


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching the Parquet table ``name`` (file or folder) of ``data_dir``.

    File stream sources need a folder or a pattern, never a single file path.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def trip_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Trip lines as a stream of Parquet files landing under ``path``.

    A micro-batch takes the files up to one of the two limits, if any; a
    limit on bytes keeps many small files from becoming as many batches.
    """
    reader = spark.readStream.schema(TRIP_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def start_with_disk_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state lives in RocksDB on the executors' disks, so it can outgrow their memory.

    A query resumed from a checkpoint keeps the kind of store it began with.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batch partitions written by :func:`write_batch` (``batch_id`` as a column)."""
    return spark.read.parquet(path)


def latest_values(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each key from an update log: the row of its highest batch_id."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    try:
        snaps = spark.read.parquet(f"{folder}/snapshots")
    except AnalysisException:
        return None  # not compacted yet
    # Only the partition column is read: one value per snapshot folder.
    return (snaps if before is None else snaps.where(F.col("upto") < before)).agg(F.max("upto")).first()[0]


def current_values(spark: SparkSession, folder: str, keys: list[str], values: list[str], before: int | None = None) -> DataFrame:
    """Current values of an update log kept under ``folder``.

    Reads the latest snapshot (if any) and only the update batches after it,
    so the cost of a read does not grow with the number of batches.  With
    ``before`` the values are those before that batch.
    """
    updates = read_batches(spark, f"{folder}/updates")
    if before is not None:
        updates = updates.where(F.col("batch_id") < before)
    upto = _latest_snapshot(spark, folder, before)
    if upto is None:
        return latest_values(updates, keys, values)
    snap = spark.read.parquet(f"{folder}/snapshots").where(F.col("upto") == upto).select(
        *keys, *values, F.col("upto").alias("batch_id")
    )
    newer = updates.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id")
    return latest_values(snap.unionByName(newer), keys, values)


def compact(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> int | None:
    """Write the current values as a snapshot up to the last written batch.

    Earlier update batches stay on disk but are no longer read.  Returns
    the batch id the snapshot covers.
    """
    last = read_batches(spark, f"{folder}/updates").agg(F.max("batch_id")).first()[0]
    if last is None or last == _latest_snapshot(spark, folder):
        return last
    current = current_values(spark, folder, keys, values)
    current.write.mode("overwrite").parquet(f"{folder}/snapshots/upto={last}")
    return last

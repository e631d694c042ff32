"""Global ordering and numbering without a single-partition window.

``row_number()`` over an unpartitioned window would move every row into one
task.  Instead rows are range-partitioned and sorted on the order keys, each
partition is counted (one number per partition), and a row's position is its
partition's offset plus its index within the partition.  The sorted,
numbered rows are checkpointed so the count and the numbering see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import cut_lineage


def number_in_order(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ascending ``order`` (no ties allowed)."""
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    sorted_rows = cut_lineage(sorted_rows)
    # Index within a partition: monotonically_increasing_id counts rows from the
    # partition's base value (partition id << 33) in iteration order.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_mono", "_off")

"""Stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import new_output_dir

#: A join side is broadcast only when its estimated size is at most this.
MAX_BROADCAST_BYTES = 48 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(table: DataFrame, items: Column | None = None) -> DataFrame:
    """``table`` marked for broadcast if it is small enough, else as it is.

    ``table`` should be stored, since it is read to measure it.  ``items`` gives
    the number of array elements of a row, for tables that hold arrays.  Beyond
    the limit the join shuffles.
    """
    size = F.lit(64) + (F.lit(0) if items is None else 32 * items)
    measured = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if measured <= MAX_BROADCAST_BYTES else table

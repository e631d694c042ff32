"""Approximate aggregates with stated error bounds.

* distinct routes: HyperLogLog++ (``approx_count_distinct``), relative
  standard deviation 1%, deterministic for a given input;
* duration quantiles: Greenwald-Khanna (``percentile_approx``) with rank
  error at most n / accuracy;
* busiest stations: frequent-item sketches (``approx_top_k``), exact up to
  the number of tracked items and off by a few N / TRACKED_ITEMS beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items that a group's sketch tracks.
TRACKED_ITEMS = 10_000


def approx_distinct_pairs(df: DataFrame, group: str, a: str, b: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (a, b) pairs per group."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(F.struct(a, b), rsd=rsd).cast("bigint").alias("estimate")
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (values that occur) per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, qs, accuracy).alias("q"),
    )


def approx_top_k(df: DataFrame, group: str, item: str, k: int = 10) -> DataFrame:
    """Top ``k`` items per group by estimated count (ties by item), ranked 1..k.

    More items than asked for are taken from the sketch, so that ties at the
    end of the list go by item too.  Null counts as an item.
    """
    top = df.groupBy(group).agg(
        F.expr(f"approx_top_k(`{item}`, {10 * k}, {TRACKED_ITEMS})").alias("top")
    )
    found = top.select(group, F.explode("top").alias("t")).select(group, F.col("t.item").alias(item), F.col("t.count").alias("estimate"))
    w = Window.partitionBy(group).orderBy(F.col("estimate").desc(), F.col(item).asc())
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)

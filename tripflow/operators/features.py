"""Feature checks before training: invalid rows and categorical slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_invalid_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Drop rows with a null or NaN value in any listed feature; labels are not checked."""
    cond = F.lit(True)
    for name in features:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def index_categorical_features(df: DataFrame, features: list[str], max_categories: int = 20) -> DataFrame:
    """Which integer features count as categorical (at most ``max_categories`` values).

    Returns ``feature, n_distinct, categorical, categories``; the value list is
    collected only for features under the limit, so it stays small.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value")) for f in features])
        ).alias("p")
    ).select("p.feature", "p.value").where(F.col("value").isNotNull()).distinct()
    totals = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    # One row per feature, so the broadcast is bounded by the feature list.
    under = F.broadcast(totals.where(F.col("n_distinct") <= max_categories).select("feature"))
    small = (
        pairs.join(under, "feature")
        .groupBy("feature")
        .agg(F.array_sort(F.collect_list("value")).alias("categories"))
    )
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (
        names.join(totals, "feature", "left")
        .join(small, "feature", "left")
        .select(
            "feature",
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            (F.coalesce("n_distinct", F.lit(0)) <= max_categories).alias("categorical"),
            F.coalesce("categories", F.array().cast("array<int>")).alias("categories"),
        )
    )

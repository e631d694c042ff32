"""Repeatable splitting, folding and class balancing.

Whether a row goes to the test set, to a fold or survives undersampling is a
function of its key and a seed only (see :mod:`tripflow.functions.hashing`),
so results do not change with partitioning, row order or reruns, and no
row-level randomness leaks across tasks.  The per-class fractions of
undersampling form a table with one row per class, broadcast to the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.hashing import FOLD_SALT, SAMPLE_SALT, SPLIT_SALT, uniform01

DEFAULT_SEED = 42
TEST_FRACTION = 0.2


def with_side(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED,
              key: str = "trip_id") -> DataFrame:
    """Add ``side``: ``test`` for about ``test_fraction`` of keys, else ``train``."""
    u = uniform01(SPLIT_SALT, seed, F.col(key))
    return df.withColumn("side", F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def train_test_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED,
                     key: str = "trip_id") -> tuple[DataFrame, DataFrame]:
    """(train, test) frames of an 80/20 (by default) keyed split."""
    sided = with_side(df, test_fraction, seed, key)
    return (
        sided.where(F.col("side") == "train").drop("side"),
        sided.where(F.col("side") == "test").drop("side"),
    )


def with_fold(df: DataFrame, k: int, seed: int = DEFAULT_SEED, key: str = "trip_id") -> DataFrame:
    """Add ``fold`` in 0..k-1, the same for every row of one key."""
    u = uniform01(FOLD_SALT, seed, F.col(key))
    return df.withColumn("fold", F.least(F.floor(u * F.lit(k)), F.lit(k - 1)).cast("int"))


def class_fractions(df: DataFrame, label: str, ratio: float) -> DataFrame:
    """Per class: ``trips_before`` and the keep fraction ``min(1, ratio * n_min / n_c)``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("trips_before"))
    n_min = counts.agg(F.min("trips_before")).first()[0]
    if n_min is None:
        return counts.withColumn("fraction", F.lit(1.0))
    return counts.withColumn(
        "fraction",
        F.least(F.lit(1.0), F.lit(float(ratio) * n_min) / F.col("trips_before")),
    )


def undersample(
    df: DataFrame,
    label: str = "end_zone",
    ratio: float = 2.0,
    seed: int = DEFAULT_SEED,
    keys: tuple[str, ...] = ("trip_id", "start_zone", "end_zone"),
    fractions: DataFrame | None = None,
) -> DataFrame:
    """Keep each row of class c with probability ``min(1, ratio * n_min / n_c)``.

    Rows are kept independently of the train/test split (another salt).
    """
    fractions = fractions if fractions is not None else class_fractions(df, label, ratio)
    table = F.broadcast(fractions.select(label, "fraction"))  # one row per class
    u = uniform01(SAMPLE_SALT, seed, *[F.col(k) for k in keys])
    return df.join(table, label).where(u < F.col("fraction")).drop("fraction")


def undersample_report(df: DataFrame, label: str = "end_zone", ratio: float = 2.0,
                       seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(kept rows, per-class ``trips_before, fraction, trips_after``)."""
    fractions = class_fractions(df, label, ratio)
    kept = undersample(df, label, ratio, seed, fractions=fractions)
    after = kept.groupBy(label).agg(F.count(F.lit(1)).alias("trips_after"))
    report = fractions.join(after, label, "left").select(
        label, "trips_before", "fraction",
        F.coalesce("trips_after", F.lit(0)).cast("bigint").alias("trips_after"),
    )
    return kept, report

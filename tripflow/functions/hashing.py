"""Repeatable pseudo-random numbers keyed by row content.

Sampling and splitting must not depend on partitioning or row order, so the
random number of a row is derived from its key: the first 32 bits of
``md5('<salt>:<seed>:<key>')`` as a fraction of 2**32, uniform in [0, 1).
Different purposes use different salts, so that, for example, the rows kept
by undersampling are independent of the rows put in the test set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"
FOLD_SALT = "fold"


def uniform01(salt: str, seed: int, *keys: Column) -> Column:
    """A number in [0, 1) determined by ``salt``, ``seed`` and the key columns."""
    parts = [F.coalesce(k.cast("string"), F.lit("\u0000")) for k in keys]
    text = F.concat(F.lit(f"{salt}:{seed}:"), F.concat_ws(":", *parts))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)

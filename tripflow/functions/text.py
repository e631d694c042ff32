"""Text keys for comparing station names written in different forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def name_key(name: Column) -> Column:
    """NFC form, trimmed, runs of white space made one space, lower case.

    Spark has no Unicode normaliser, so NFC runs in an Arrow-batched pandas
    function; it is applied to station lists only, never to trip rows.
    """
    return F.lower(F.trim(F.regexp_replace(_nfc(name), r"\s+", " ")))

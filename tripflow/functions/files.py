"""Facts encoded in file paths such as ``2018/OD_2018-06.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_of(source_file: Column) -> Column:
    """The integer before the first '/' of a path relative to the data folder."""
    return F.substring_index(source_file, "/", 1).try_cast("int")


def file_year_month(source_file: Column) -> tuple[Column, Column]:
    """Year and month written in a trip file name ``OD_YYYY-MM.csv``."""
    pattern = r"OD_(\d{4})-(\d{2})\.csv$"
    return (
        F.regexp_extract(source_file, pattern, 1).try_cast("int"),
        F.regexp_extract(source_file, pattern, 2).try_cast("int"),
    )

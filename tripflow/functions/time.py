"""Parsing the exports' wall-clock times and deriving calendar features.

Trip times are written ``yyyy-MM-dd HH:mm:ss`` (``yyyy-MM-dd HH:mm`` in early
seasons).  They are local wall-clock times, so they become ``TIMESTAMP_NTZ``
values and no time zone is ever applied.  Bad text gives null, never an error,
with ANSI mode left on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: date, one space, hours and minutes, optional seconds.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"
# Weather files give the hour as HH:mm, 00:00 to 23:59.
CLOCK_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d$"

#: Period of the trip table's ``hour_sin``/``hour_cos`` features.  It is 23,
#: which makes 23:00 and 00:00 the same point; models trained on the table
#: expect exactly these values.
FEATURE_HOUR_PERIOD = 23
#: The period that matches the stated intent of a 24-hour circle.
DAY_HOUR_PERIOD = 24


def parse_wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` (surrounding spaces removed) into TIMESTAMP_NTZ.

    A pattern check admits only the two layouts; the cast then rejects
    impossible dates and times (30 February, hour 24, second 60) as null.
    Any other text or null gives null, never an error.
    """
    t = F.trim(text)
    return F.when(t.rlike(WALL_CLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def clock_hour(text: Column) -> Column:
    """Hour of an ``HH:mm`` clock text (``08:00`` gives 8); other text gives null."""
    t = F.trim(text)
    return F.when(t.rlike(CLOCK_PATTERN), F.substring(t, 1, 2).cast("int"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month, weekday (Sunday = 1) and hour of a wall-clock time."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day_of_month": F.dayofmonth(ts),
        "day_of_week": F.dayofweek(ts),
        "hour": F.hour(ts),
    }


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """(sin, cos) of ``2*pi*value/period``; negative zero is written as 0.0."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle) + F.lit(0.0), F.cos(angle) + F.lit(0.0)


def hour_start(ts: Column) -> Column:
    """A wall-clock time truncated to its hour, computed from its own fields.

    Unlike ``date_trunc`` this never passes through the session time zone,
    so an hour that does not exist in that zone (a daylight-saving gap) is
    kept as written.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def seconds_of(ts: Column) -> Column:
    """Whole seconds from the start of 1970 to a wall-clock time."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), ts)

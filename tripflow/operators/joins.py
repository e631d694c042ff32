"""The equi-joins that locate trips, attach weather and label zones.

All dimension sides (stations of a season, weather hours, the zone table)
are small and fixed in size, so each is broadcast after a row-count check;
the trip side never shuffles.  A start station that carries a third of all
trips therefore causes no skew.  Joins are inner: null or unmatched keys drop
the trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import calendar_parts
from tripflow.session import SmallTable, small_table

_WEATHER_KEYS = ("year", "month", "day_of_month", "hour")


def with_alternatives(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Number the rows that share a join key: ``alt`` in 0..n_alt-1 and ``n_alt``.

    Used on the small dimension tables, so that every row a join produces
    can be told apart (see :mod:`tripflow.operators.ids`).
    """
    w = Window.partitionBy(*keys)
    ordered = w.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("alt", (F.row_number().over(ordered) - 1).cast("int")).withColumn(
        "n_alt", F.count(F.lit(1)).over(w).cast("int")
    )


def _role(stations: DataFrame, prefix: str) -> DataFrame:
    cols = [F.col("season")]
    for c in stations.columns:
        if c == "season":
            continue
        target = f"{prefix}_station_code" if c == "code" else f"{prefix}_{c}"
        cols.append(F.col(c).alias(target))
    return stations.select(*cols)


def join_trip_endpoints(trips: DataFrame, stations: DataFrame | SmallTable) -> DataFrame:
    """Look up both trip ends in the same season's station rows.

    One row per (trip, matching start station row, matching end station row):
    codes compare as exact text within a season, so a code listed twice gives
    two rows and a null or unknown code drops the trip.  Station columns come
    out prefixed ``start_`` and ``end_``.
    """
    table = small_table(stations)
    keyed = table.df.where(F.col("code").isNotNull() & F.col("season").isNotNull())
    start = table.side(_role(keyed, "start"))
    end = table.side(_role(keyed, "end"))
    return trips.join(start, ["season", "start_station_code"]).join(
        end, ["season", "end_station_code"]
    )


def join_hourly_weather(located: DataFrame, weather: DataFrame | SmallTable, how: str = "inner") -> DataFrame:
    """Attach the weather reading(s) of the hour in which each trip started.

    A trip matches a reading when year, month, day and hour of ``start_ts``
    equal the reading's; minutes are ignored.  An hour with two readings gives
    two rows; with ``how='inner'`` a trip without a reading is dropped.
    Reading columns other than the keys (``temperature``, ``weather``, ...)
    are added to the trip.
    """
    parts = calendar_parts(F.col("start_ts"))
    keyed = located.select("*", *[parts[k].alias(f"_w_{k}") for k in _WEATHER_KEYS])
    table = small_table(weather)
    readings = table.df.where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("day_of_month").isNotNull() & F.col("hour").isNotNull()
    )
    readings = readings.select(
        *[F.col(k).alias(f"_w_{k}") for k in _WEATHER_KEYS],
        *[F.col(c) for c in readings.columns if c not in _WEATHER_KEYS],
    )
    joined = keyed.join(table.side(readings), [f"_w_{k}" for k in _WEATHER_KEYS], how)
    return joined.drop(*[f"_w_{k}" for k in _WEATHER_KEYS])


def join_trip_zones(trips: DataFrame, zones: DataFrame | SmallTable, by_position: bool = False) -> DataFrame:
    """Label trips with the zone of their start and end stations.

    By default zones are looked up by name alone, which is how the zone tables are keyed:
    a name listed at several positions multiplies the trip, and a name
    without a zone drops it.  With ``by_position`` the lookup also matches
    the station's coordinates, so every trip appears once.
    """
    table = small_table(zones)
    cols = ["name", "latitude", "longitude"] if by_position else ["name"]
    lookup = table.df.select(*cols, "zone").where(F.col("name").isNotNull())

    def side(prefix: str) -> DataFrame:
        renamed = [F.col(c).alias(f"{prefix}_{c}") for c in cols] + [F.col("zone").alias(f"{prefix}_zone")]
        return table.side(lookup.select(*renamed))

    return trips.join(side("start"), [f"start_{c}" for c in cols]).join(side("end"), [f"end_{c}" for c in cols])

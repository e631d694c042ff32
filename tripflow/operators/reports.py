"""Aggregate reports over located, enriched or zone-labelled trips.

Every report is a ``groupBy`` whose keys have few distinct values (seasons,
stations, zones, hours); Spark aggregates partially before the shuffle, so a
station with a third of all trips costs one partial row per task.  Rankings
run over the aggregated rows, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _members(col: str = "is_member"):
    return F.count_if(F.col(col) == 1)


def trips_per_zone(zone_trips: DataFrame) -> DataFrame:
    """Trips per destination zone (zones with no trip are absent)."""
    return zone_trips.groupBy("end_zone").agg(F.count("*").alias("trips"))


def destination_share_by_start_zone(zone_trips: DataFrame) -> DataFrame:
    """How the trips of each start zone spread over destination zones.

    ``share`` is the pair's trips over the start zone's trips; ``rank`` 1 is
    the most frequent destination, ties to the smaller zone.
    """
    pairs = zone_trips.groupBy("start_zone", "end_zone").agg(F.count("*").alias("trips"))
    by_start = Window.partitionBy("start_zone")
    ranked = by_start.orderBy(F.col("trips").desc(), F.col("end_zone").asc())
    return pairs.select(
        "start_zone",
        "end_zone",
        "trips",
        (F.col("trips") / F.sum("trips").over(by_start)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def minority_class(per_zone: DataFrame) -> DataFrame:
    """The destination zone with the fewest trips (ties to the smallest zone)."""
    return per_zone.agg(
        F.min_by("end_zone", F.struct("trips", "end_zone")).cast("int").alias("end_zone"),
        F.min("trips").alias("trips"),
    ).where(F.col("end_zone").isNotNull())


def majority_class_baseline(per_zone: DataFrame) -> DataFrame:
    """Accuracy of always predicting the most common destination zone (ties to the smallest)."""
    return per_zone.agg(
        F.max_by("end_zone", F.struct("trips", (-F.col("end_zone")).alias("z"))).cast("int").alias("end_zone"),
        F.max("trips").alias("trips"),
        F.sum("trips").cast("bigint").alias("total"),
    ).where(F.col("end_zone").isNotNull()).withColumn("accuracy", F.col("trips") / F.col("total"))


def zone_flow_by_season(zone_trips: DataFrame) -> DataFrame:
    """Trips, member trips and mean duration per (season, start zone, end zone)."""
    return zone_trips.groupBy("season", "start_zone", "end_zone").agg(
        F.count("*").alias("trips"),
        _members().alias("member_trips"),
        F.avg("duration_sec").alias("mean_duration_sec"),
    )


def top_routes_per_season(located: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most travelled (start_name, end_name) routes of each season."""
    routes = located.groupBy("season", "start_name", "end_name").agg(F.count("*").alias("trips"))
    w = Window.partitionBy("season").orderBy(
        F.col("trips").desc(), F.col("start_name").asc(), F.col("end_name").asc()
    )
    return (
        routes.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("season", "rank", "start_name", "end_name", "trips")
    )


def hourly_departures_by_station(located: DataFrame) -> DataFrame:
    """Departures per (season, start station, hour of day) and the hour's share."""
    counts = (
        located.where(F.col("start_ts").isNotNull())
        .groupBy("season", "start_name", F.hour("start_ts").alias("hour"))
        .agg(F.count("*").alias("trips"), _members().alias("member_trips"))
    )
    station = Window.partitionBy("season", "start_name")
    return counts.withColumn("share_of_station", F.col("trips") / F.sum("trips").over(station))


def member_share_by_weekday_hour(typed: DataFrame) -> DataFrame:
    """Member share of trips per (weekday, hour) of the start time (Sunday = 1)."""
    return (
        typed.where(F.col("start_ts").isNotNull() & F.col("is_member").isNotNull())
        .groupBy(F.dayofweek("start_ts").alias("day_of_week"), F.hour("start_ts").alias("hour"))
        .agg(F.count("*").alias("trips"), _members().alias("member_trips"))
        .withColumn("member_share", F.col("member_trips") / F.col("trips"))
    )


def order_statistics(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact order statistics of ``value`` per group: the ceil(q*n)-th smallest value.

    Each group is first reduced to (value, count) pairs, so a huge group
    costs only its number of distinct values; the running counts then run
    over those pairs.  Returns the keys, ``n``, ``mean``, ``max`` and one
    column per entry of ``qs``.
    """
    hist = df.groupBy(*keys, value).agg(F.count("*").alias("c"))
    g = Window.partitionBy(*keys)
    cum = hist.select(
        *keys,
        value,
        "c",
        F.sum("c").over(g.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(g).alias("n"),
    )

    def order_stat(q: float):
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col(value)))

    return cum.groupBy(*keys).agg(
        F.first("n").alias("n"),
        (F.sum(F.col(value).cast("double") * F.col("c")) / F.first("n")).alias("mean"),
        F.max(value).alias("max"),
        *[order_stat(q).alias(name) for name, q in qs.items()],
    )


def duration_stats_by_season_member(typed: DataFrame) -> DataFrame:
    """Count, mean, median, 90th percentile and maximum duration per season and rider type.

    Percentiles are exact order statistics (values that occur, never
    interpolated); see :func:`order_statistics`.
    """
    base = typed.where(F.col("duration_sec").isNotNull() & F.col("is_member").isNotNull())
    stats = order_statistics(base, ["season", "is_member"], "duration_sec", {"median": 0.5, "p90": 0.9})
    return stats.select(
        "season", "is_member", "n",
        F.col("mean").alias("mean_sec"),
        F.col("median").cast("int").alias("median_sec"),
        F.col("p90").cast("int").alias("p90_sec"),
        F.col("max").cast("int").alias("max_sec"),
    )


def weather_conditions(weather: "F.Column") -> "F.Column":
    """Distinct trimmed parts of a comma-separated condition text; null, empty or NA is unknown."""
    return F.array_distinct(
        F.transform(
            F.split(F.coalesce(weather, F.lit("")), ",", -1),
            lambda p: F.when((F.trim(p) == "") | (F.trim(p) == "NA"), F.lit("unknown")).otherwise(F.trim(p)),
        )
    )


def duration_by_weather(enriched: DataFrame, band_degrees: float = 5.0) -> DataFrame:
    """Trip duration per temperature band and weather condition.

    The band is ``floor(temperature / band_degrees) * band_degrees`` (null
    when the temperature is unknown); a trip counts under each condition of
    its reading.  Median durations are exact order statistics.
    """
    band = (F.floor(F.col("temperature") / F.lit(band_degrees)) * F.lit(band_degrees)).cast("double")
    rows = enriched.where(F.col("duration_sec").isNotNull()).select(
        band.alias("temperature_band"),
        F.explode(weather_conditions(F.col("weather"))).alias("condition"),
        "duration_sec",
    )
    stats = order_statistics(rows, ["temperature_band", "condition"], "duration_sec", {"median": 0.5})
    return stats.select(
        "temperature_band", "condition", F.col("n").alias("trips"),
        F.col("mean").alias("mean_duration_sec"), F.col("median").cast("int").alias("median_duration_sec"),
    )


def daily_ridership_weather(typed: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily trip counts beside the day's temperatures and rainy readings."""
    days = (
        typed.where(F.col("start_ts").isNotNull())
        .groupBy(F.to_date("start_ts").alias("date"))
        .agg(F.count("*").alias("trips"), _members().alias("member_trips"))
    )
    readings = (
        weather.where(
            F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day_of_month").isNotNull()
        )
        .groupBy(F.to_date(F.try_make_timestamp_ntz("year", "month", "day_of_month", F.lit(0), F.lit(0), F.lit(0))).alias("date"))
        .agg(
            F.avg("temperature").alias("mean_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.count_if(F.col("weather").contains("Rain")).alias("rain_readings"),
        )
        .where(F.col("date").isNotNull())
    )
    return days.join(readings, "date", "left").select(
        "date",
        "trips",
        "member_trips",
        "mean_temperature",
        "min_temperature",
        "max_temperature",
        F.coalesce("rain_readings", F.lit(0)).cast("bigint").alias("rain_readings"),
    )


def ridership_by_weather_condition(enriched: DataFrame) -> DataFrame:
    """Trips, mean temperature and member share per reported weather condition.

    The text is split at commas; parts are trimmed, a part repeated in one
    text counts once, and null, empty or ``NA`` becomes ``unknown``.
    """
    return (
        enriched.select(F.explode(weather_conditions(F.col("weather"))).alias("condition"), "temperature", "is_member")
        .groupBy("condition")
        .agg(
            F.count("*").alias("trips"),
            F.avg("temperature").alias("mean_temperature"),
            (_members() / F.count("is_member")).alias("member_share"),
        )
    )


def station_activity_by_season(located: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per (season, station name).

    Each located trip yields one departure and one arrival event, produced by
    a generator (no self-join), then counted per key.
    """
    events = located.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("start_name").alias("name"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_name").alias("name"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e"),
    )
    return (
        events.groupBy("season", F.col("e.name").alias("name"))
        .agg(F.sum("e.dep").cast("bigint").alias("departures"), F.sum("e.arr").cast("bigint").alias("arrivals"))
        .withColumn("net_inflow", F.col("arrivals") - F.col("departures"))
    )


def zone_hour_net_flow(zone_trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per (zone, hour of day).

    A trip departs its start zone in the hour of ``start_ts`` and arrives in
    its end zone in the hour of ``end_ts``; a null time yields no event.
    """
    events = zone_trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_zone").alias("zone"), F.hour("start_ts").alias("hour"),
                         F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_zone").alias("zone"), F.hour("end_ts").alias("hour"),
                         F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e")
    ).where(F.col("e.hour").isNotNull())
    return (
        events.groupBy(F.col("e.zone").alias("zone"), F.col("e.hour").alias("hour"))
        .agg(F.sum("e.dep").cast("bigint").alias("departures"), F.sum("e.arr").cast("bigint").alias("arrivals"))
        .withColumn("net_inflow", F.col("arrivals") - F.col("departures"))
    )


def trip_distance_by_member(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Straight-line trip distance per season and rider type.

    ``n`` trips with both positions known, mean and approximate median
    distance (Greenwald-Khanna, rank error at most n / accuracy) and the
    share of round trips (distance 0).
    """
    from tripflow.functions.geo import haversine_m

    located = enriched.where(
        F.col("is_member").isNotNull() & F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull()
        & F.col("end_latitude").isNotNull() & F.col("end_longitude").isNotNull()
    ).withColumn("d", haversine_m(F.col("start_latitude"), F.col("start_longitude"),
                                  F.col("end_latitude"), F.col("end_longitude")))
    return located.groupBy("season", "is_member").agg(
        F.count("*").alias("n"),
        F.avg("d").alias("mean_distance_m"),
        F.percentile_approx("d", 0.5, accuracy).alias("median_distance_m"),
        (F.count_if(F.col("d") == 0) / F.count("*")).alias("round_trip_share"),
    )


def station_idle_time_daily(located: DataFrame) -> DataFrame:
    """Per station and day: departures, first and last departure, longest gap between them.

    The gap is the longest time between consecutive departures of the day,
    in minutes (null with a single departure).  Departures at the same second
    are counted together first, so a group holds a day's seconds at most.
    """
    from tripflow.functions.time import seconds_between

    rows = located.where(F.col("start_ts").isNotNull()).select(
        "season", "start_name", F.to_date("start_ts").alias("date"), "start_ts"
    ).groupBy("season", "start_name", "date", "start_ts").agg(F.count("*").alias("n"))
    day = Window.partitionBy("season", "start_name", "date").orderBy("start_ts")
    gap = seconds_between(F.lag("start_ts").over(day), F.col("start_ts"))
    gaps = rows.withColumn("gap_sec", F.when(F.col("n") > 1, F.coalesce(gap, F.lit(0))).otherwise(gap))
    return gaps.groupBy("season", "start_name", "date").agg(
        F.sum("n").alias("departures"),
        F.min("start_ts").alias("first_departure"),
        F.max("start_ts").alias("last_departure"),
        (F.max("gap_sec") / F.lit(60.0)).alias("longest_gap_min"),
    )


def ridership_subtotals(zone_trips: DataFrame) -> DataFrame:
    """Trips and distinct routes by season, start zone and rider type, with all subtotals.

    ``level`` names the columns that a row is about; the others are null.
    Trips are first counted per route, so the eight groupings run over routes,
    not trips.  Routes are estimated with an error of about 1%, the same on every run.
    """
    columns = ["season", "start_zone", "is_member"]
    routes = zone_trips.groupBy(*columns, "start_name", "end_name").agg(F.count("*").alias("trips"))
    cubed = routes.cube(*columns).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).alias("level"),
        F.sum("trips").alias("trips"),
        F.approx_count_distinct(F.struct("start_name", "end_name"), 0.01).alias("routes_estimate"),
    )
    return cubed.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *columns, "trips", "routes_estimate")

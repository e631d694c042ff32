"""Fleet planning from rides: bikes in use, bikes to move between stations, hourly demand.

Rides are deduplicated trips with parsed times.  Each operator first reduces them
to counts per second or hour, so a busy station or day never forms a large group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import calendar_parts, hour_start, seconds_of
from tripflow.operators.ingest import parse_trip_times
from tripflow.operators.quality import dedupe_trip_records
from tripflow.session import bounded_broadcast

DEMAND_FEATURES = ["month", "day_of_week", "hour", "temperature", "rain"]


def rides(scanned: DataFrame) -> DataFrame:
    """One row per distinct trip, loaded or exported once or more, with parsed times."""
    return parse_trip_times(dedupe_trip_records(scanned).drop("copies", "files"))


def _ends(trips: DataFrame) -> DataFrame:
    """The departure and the arrival of every ride: season, code, ts, departures, arrivals."""
    ends = [
        F.struct(F.col(f"{end}_station_code").alias("code"), F.col(f"{end}_ts").alias("ts"),
                 F.lit(departs).alias("departures"), F.lit(1 - departs).alias("arrivals"))
        for end, departs in (("start", 1), ("end", 0))
    ]
    return trips.select("season", F.explode(F.array(*ends)).alias("end")).select("season", "end.*")


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per day: rides in progress, the most at the same instant and when that was first so.

    A bike is in use from its start up to, but not including, its end.  Rides
    without both times, or that don't end after they start, are left out.
    Running counts stay within a day; what a day takes over from earlier ones
    comes from the daily totals, one row per calendar day.
    """
    valid = trips.where(F.col("end_ts") > F.col("start_ts"))
    moments = _ends(valid).groupBy("ts").agg(F.sum("departures").alias("out"), F.sum("arrivals").alias("back"))
    midnight = F.col("day").cast("timestamp_ntz")
    moments = moments.withColumn("day", F.to_date("ts"))
    within_day = Window.partitionBy("day").orderBy("ts")
    days = moments.withColumn("more", F.sum(F.col("out") - F.col("back")).over(within_day)).groupBy("day").agg(
        F.sum("out").alias("started"),
        F.sum(F.col("out") - F.col("back")).alias("net"),
        F.sum(F.when(F.col("ts") == midnight, F.col("back")).otherwise(0)).alias("ended_at_midnight"),
        F.min("ts").alias("first"),
        F.min(F.struct((-F.col("more")).alias("fewer"), "ts")).alias("top"),
    )
    by_day = Window.orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0))).withColumn("next_day", F.lead("day").over(by_day))
    at_midnight = (F.col("first") > midnight) & (F.col("top.fewer") >= 0)
    active = days.select(
        "day",
        (F.col("before") - F.col("ended_at_midnight") + F.col("started")).alias("trips"),
        (F.col("before") + F.when(at_midnight, 0).otherwise(-F.col("top.fewer"))).alias("peak_bikes"),
        F.when(at_midnight, midnight).otherwise(F.col("top.ts")).alias("peak_at"),
    ).where("trips > 0")
    # Days on which no ride starts or ends, though some go on.
    still_out = F.col("before") + F.col("net")
    between = F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))
    quiet = days.where((still_out > 0) & (F.date_add("day", 1) < F.col("next_day"))).select(F.explode(between).alias("day"), still_out.alias("trips"))
    return active.unionByName(quiet.select("day", "trips", F.col("trips").alias("peak_bikes"), midnight.alias("peak_at")))


def station_standing_times(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """How long returned bikes stand at each station of a season until someone takes them.

    A departure takes the bike that came first; if none stands there, the bike
    was brought.  So the bikes taken are the station's first arrivals, in order,
    and the n-th bike taken is the n-th that arrived.  Events are counted per
    second first, so even the busiest station has few rows.
    """
    station = ["season", "name"]
    listed = stations.where("code is not null and name is not null").select("season", "code", "name").distinct()
    # Joined after the count per code and second, in which null codes and times have no place.
    by_code = _ends(trips).where("code is not null and ts is not null").groupBy("season", "code", "ts").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    moments = by_code.join(bounded_broadcast(listed), ["season", "code"]).groupBy(*station, seconds_of(F.col("ts")).alias("ts")).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    in_time = Window.partitionBy(*station).orderBy("ts")
    moments = moments.select("*", F.sum("arrivals").over(in_time).alias("arrived"), F.sum("departures").over(in_time).alias("departed"))
    brought = F.greatest(F.max(F.col("departed") - F.col("arrived")).over(in_time), F.lit(0))
    moments = moments.withColumn("brought", brought).withColumn("taken", F.col("departed") - F.col("brought"))
    moments = moments.withColumn("taken_before", F.coalesce(F.lag("taken").over(in_time), F.lit(0)))
    moments = moments.withColumn("all_taken", F.max("taken").over(Window.partitionBy(*station)))
    # A second's arrivals and its taken bikes each start at some place in the order of bikes.
    came = F.struct((F.col("arrived") - F.col("arrivals")).alias("bike"), F.lit(0).alias("kind"), F.col("ts").alias("came_at"))
    went = F.struct(F.col("taken_before").alias("bike"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("came_at"))
    events = F.array_compact(F.array(F.when(F.col("arrivals") > 0, came), F.when(F.col("taken") > F.col("taken_before"), went)))
    in_order = Window.partitionBy(*station).orderBy("event.bike", "event.kind")
    placed = moments.withColumn("event", F.explode_outer(events)).withColumn("came_at", F.last("event.came_at", ignorenulls=True).over(in_order))
    arrives, leaves = F.col("event.kind") == 0, F.col("event.kind") == 1
    came_and_taken = F.greatest(F.least("arrived", "all_taken") - (F.col("arrived") - F.col("arrivals")), F.lit(0))
    first = F.coalesce(F.col("event.kind") == 0, F.lit(True)) | (F.col("arrivals") == 0)
    standing = F.sum(F.when(leaves, (F.col("taken") - F.col("taken_before")) * F.col("ts")).otherwise(0)) - F.sum(
        F.when(arrives, came_and_taken * F.col("ts")).otherwise(0))
    totals = placed.groupBy(*station).agg(
        F.sum(F.when(first, F.col("arrivals")).otherwise(0)).alias("arrivals"),
        F.sum(F.when(first, F.col("departures")).otherwise(0)).alias("departures"),
        F.max("brought").alias("brought"),
        F.max("all_taken").alias("taken"),
        standing.alias("standing"),
        F.max(F.when(leaves, F.col("ts") - F.col("came_at"))).alias("longest_standing_sec"),
    )
    return totals.select(
        *station, "arrivals", "departures", "brought", (F.col("arrivals") - F.col("taken")).alias("left_over"),
        F.when(F.col("taken") > 0, F.col("standing") / F.col("taken")).alias("mean_standing_sec"), "longest_standing_sec",
    )


def station_needs(trips: DataFrame, stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Bikes that each zoned station lacks by the end of its busiest hour, per day.

    The need is departures minus arrivals from midnight to the end of the clock
    hour with most departures (the earliest of several), at least 0.  Ends whose
    code the season doesn't list, or whose station has no zone, are ignored.
    """
    station = ["name", "latitude", "longitude", "zone"]
    hourly = _ends(trips).where("code is not null and ts is not null").groupBy(
        "season", "code", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")
    ).agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    listed = stations.select("season", "code", "name", "latitude", "longitude").distinct().alias("s")
    same = (F.col("s.name").eqNullSafe(F.col("z.name")) & (F.col("s.latitude") == F.col("z.latitude"))
            & (F.col("s.longitude") == F.col("z.longitude")))
    zoned = listed.join(zones.alias("z"), same).select("season", "code", "s.name", "s.latitude", "s.longitude", "zone")
    flows = hourly.join(bounded_broadcast(zoned), ["season", "code"]).groupBy(*station, "day", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    so_far = Window.partitionBy(*station, "day").orderBy("hour")
    flows = flows.withColumn("lacking", F.sum(F.col("departures") - F.col("arrivals")).over(so_far))
    days = flows.groupBy(*station, "day").agg(
        F.max_by("lacking", F.struct("departures", -F.col("hour"))).alias("lacking"),
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
    )
    need = F.when(F.col("departures") > 0, F.greatest("lacking", F.lit(0))).otherwise(0).cast("long")
    return days.select(*station, "day", "departures", "arrivals", need.alias("need"))


def rebalancing_plan(needs: DataFrame) -> DataFrame:
    """Bikes to bring to the stations of each zone, per day."""
    return needs.groupBy("zone", "day").agg(
        F.count("*").alias("stations"), F.count_if(F.col("need") > 0).alias("stations_short"),
        F.sum("need").alias("bikes_to_move"), F.sum(F.col("arrivals") - F.col("departures")).alias("net_inflow"),
    )


def hourly_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Departures of every hour of each season, those without any too, with calendar and weather.

    A season runs from the day of its first start to that of its last.  Several
    readings of an hour are averaged; temperature is null without a reading.
    """
    started = trips.where("start_ts is not null").groupBy("season", hour_start(F.col("start_ts")).alias("hour_start")).agg(F.count("*").alias("departures"))
    first, last = (F.to_date(f("hour_start")).cast("timestamp_ntz") for f in (F.min, F.max))
    spans = started.groupBy("season").agg(first.alias("first"), (last + F.expr("INTERVAL '23' HOUR")).alias("last"))
    hours = spans.select("season", F.explode(F.sequence("first", "last", F.expr("INTERVAL '1' HOUR"))).alias("hour_start"))
    counted = hours.join(started, ["season", "hour_start"], "left")
    parts = calendar_parts(F.col("hour_start"))
    keys = ["year", "month", "day_of_month", "hour"]
    readings = weather.groupBy(*keys).agg(
        F.avg(F.when(~F.isnan("temperature"), F.col("temperature"))).alias("temperature"),
        F.max(F.coalesce(F.col("weather").contains("Rain"), F.lit(False)).cast("int")).alias("rain"),
    )
    return counted.select("season", "hour_start", F.coalesce("departures", F.lit(0)).alias("departures"), *[c.alias(n) for n, c in parts.items()]).join(
        readings, keys, "left").withColumn("rain", F.coalesce("rain", F.lit(0)))


def forecast_demand(hours: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Forecast of every hour of the latest season by a forest learned from all earlier ones.

    A missing temperature counts as the earlier seasons' mean.  Without an
    earlier season there is no model, and every forecast is 0.
    """
    latest = hours.agg(F.max("season")).first()[0]
    train, test = hours.where(F.col("season") < F.lit(latest)), hours.where(F.col("season") == F.lit(latest))
    seen, mean = train.agg(F.count("*"), F.avg("temperature")).first()
    if not seen:
        return test.select("hour_start", "departures", F.lit(0.0).alias("forecast")), None
    forest = RandomForestRegressor(labelCol="departures", predictionCol="forecast", numTrees=20, maxDepth=8, maxBins=32, featureSubsetStrategy="all", seed=7)
    known = {"temperature": mean or 0.0}
    model = Pipeline(stages=[VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features"), forest]).fit(train.fillna(known))
    return model.transform(test.fillna(known)).select("hour_start", "departures", "forecast"), model

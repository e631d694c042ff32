"""Weather beyond the hourly join: the latest earlier reading, and spells of rain.

Trips meet the weather through counts or lookups per clock hour.  Windows run
over clock hours only, of which there are 8,760 a year however many trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import clock_hour, hour_start, seconds_of
from tripflow.session import small_table



def _hours(count: int) -> Column:
    return F.expr(f"INTERVAL '{count}' HOUR")


def hourly_readings(weather_hourly: DataFrame) -> DataFrame:
    """One reading per hour that has any: reading_at, temperature, weather.

    Of several, one with a temperature goes first, then one that isn't marked
    as estimated, the lower temperature and the smaller weather text.  Readings
    without a valid date and hour are left out.
    """
    day = F.try_make_timestamp_ntz(
        F.col("year"), F.col("month").try_cast("int"), F.col("day").try_cast("int"), clock_hour(F.col("time")), F.lit(0), F.lit(0)
    )
    estimated = F.coalesce(F.col("temp_flag") == "E", F.lit(False))
    order = F.struct(
        F.col("temp_c").isNull().alias("no_temperature"), estimated.alias("estimated"), "temp_c",
        F.col("weather").isNull().alias("no_weather"), "weather",
    )
    readings = weather_hourly.select(day.alias("reading_at"), order.alias("reading")).where("reading_at is not null")
    best = readings.groupBy("reading_at").agg(F.min("reading").alias("reading"))
    return best.select("reading_at", F.col("reading.temp_c").alias("temperature"), "reading.weather")


def attach_latest_weather(trips: DataFrame, start_times: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the latest reading whose hour doesn't begin after the trip's start.

    Every trip stays one row; without a start or an earlier reading the three
    new columns are null.  ``start_times`` holds a ``start_ts`` for each hour in
    which trips start, so the latest reading is looked up once per hour.
    """
    hours = start_times.select(hour_start(F.col("start_ts")).alias("hour")).where("hour is not null").distinct()
    reading = F.struct("reading_at", "temperature", "weather")
    known = readings.select(F.col("reading_at").alias("hour"), reading.alias("reading"))
    both = hours.withColumn("reading", F.lit(None).cast(known.schema["reading"].dataType)).unionByName(known)
    both = both.groupBy("hour").agg(F.max("reading").alias("reading"))
    latest = F.last("reading", ignorenulls=True).over(Window.orderBy("hour"))
    table = small_table(both.select(F.col("hour").alias("_hour"), latest.alias("_reading")))
    joined = trips.join(table.side(), hour_start(F.col("start_ts")) == F.col("_hour"), "left")
    return joined.select(*[trips[c] for c in trips.columns], "_reading.reading_at", "_reading.temperature", "_reading.weather")


def rain_spells(weather: DataFrame) -> DataFrame:
    """Longest runs of consecutive hours with rain in any reading: spell_start, spell_end."""
    hour = F.try_make_timestamp_ntz("year", "month", "day_of_month", "hour", F.lit(0), F.lit(0))
    rainy = weather.where(F.col("weather").contains("Rain")).select(hour.alias("hour")).where("hour is not null").distinct()
    in_order = Window.orderBy("hour")
    opens = F.coalesce(F.col("hour") > F.lag("hour").over(in_order) + _hours(1), F.lit(True))
    spells = rainy.withColumn("opens", opens.cast("int")).withColumn("spell", F.sum("opens").over(in_order))
    return spells.groupBy("spell").agg(F.min("hour").alias("spell_start"), (F.max("hour") + _hours(1)).alias("spell_end")).drop("spell")


def trips_in_rain_spells(rides: DataFrame, spells: DataFrame) -> DataFrame:
    """Rides under way in each spell, those caught on the road by it, and their seconds within it.

    Rides and spells never meet in a join.  Those under way in a spell are the
    ones that started before its end less the ones that ended by its start, so
    running totals per hour are enough, also for rides that last days.
    """
    def at(moment: str, **sums: Column) -> Column:
        names = ("starts", "start_seconds", "ends", "end_seconds")
        return F.struct(F.col(moment).alias("ts"), *[sums.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    rides = rides.where(F.col("end_ts") > F.col("start_ts"))
    moments = rides.select(F.explode(F.array(
        at("start_ts", starts=F.lit(1), start_seconds=seconds_of(F.col("start_ts"))),
        at("end_ts", ends=F.lit(1), end_seconds=seconds_of(F.col("end_ts"))),
    )).alias("m")).select("m.*")
    # A ride that starts on the hour isn't under way before it; one that ends on the hour is over by then.
    on_the_hour = F.col("ts") == hour_start(F.col("ts"))
    by_hour = hour_start(F.col("ts")) + F.when(on_the_hour & (F.col("ends") > 0), _hours(0)).otherwise(_hours(1))
    totals = ["starts", "start_seconds", "ends", "end_seconds"]
    hourly = moments.groupBy(by_hour.alias("hour")).agg(*[F.sum(c).alias(c) for c in totals])
    edges = spells.select("spell_start", "spell_end", F.explode(F.array("spell_start", "spell_end")).alias("hour"))
    both = hourly.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("spell_start", "spell_end")}).unionByName(
        edges.withColumns({c: F.lit(0).cast("long") for c in totals}))
    running = both.select("hour", "spell_start", "spell_end", *[F.sum(c).over(Window.orderBy("hour")).alias(c) for c in totals])
    seconds = seconds_of(F.col("hour"))
    ridden = F.col("starts") * seconds - F.col("start_seconds") - F.col("ends") * seconds + F.col("end_seconds")
    edge = running.where("spell_start is not null").withColumn("ridden", ridden)
    first, last = F.col("hour") == F.col("spell_start"), F.col("hour") == F.col("spell_end")

    def value(column: str, when: Column) -> Column:
        return F.max(F.when(when, F.col(column)))

    return edge.groupBy("spell_start", "spell_end").agg(
        (value("starts", last) - value("ends", first)).alias("trips"),
        (value("starts", first) - value("ends", first)).alias("caught"),
        (value("ridden", last) - value("ridden", first)).alias("ride_seconds"),
    )

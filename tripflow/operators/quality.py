"""Data-quality reports: what the ingest loses, repeats or finds inconsistent.

All of them aggregate by file, season, month or copy group.  Copy groups are
reduced to one row per (group, file) before any per-group step, so a line
repeated many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.files import file_year_month, season_of
from tripflow.functions.time import calendar_parts, seconds_between
from tripflow.operators.ingest import TRIP_FIELDS


#: Columns whose equality makes two trip lines copies of one trip.
COPY_KEY = [
    "season", "start_date", "start_station_code", "end_date", "end_station_code",
    "duration_sec", "is_member",
]


def dedupe_trip_records(scanned: DataFrame) -> DataFrame:
    """One row per group of copied trip lines, named by its first (file, line).

    ``copies`` counts the group's lines, ``files`` lists its distinct files;
    the copy-key columns are kept, so the result doubles as the deduplicated lines.
    Grouping treats nulls as equal and is pre-aggregated map-side.
    """
    return scanned.groupBy(*COPY_KEY).agg(
        F.min(F.struct("source_file", "line_no")).alias("first"),
        F.count("*").alias("copies"),
        F.array_sort(F.collect_set("source_file")).alias("files"),
    ).select(
        F.col("first.source_file").alias("source_file"),
        F.col("first.line_no").alias("line_no"),
        *COPY_KEY,
        "copies",
        "files",
    )


def duplicate_trip_report(trip_records: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per trip file: lines, lines loaded twice, and trips also present in another file."""
    per_line = trip_records.groupBy("source_file", "line_no").agg(F.count("*").alias("n"))
    lines = per_line.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_lines"),
    )
    # (copy group, file) pairs first: bounded by the number of files per group.
    per_group_file = scanned.groupBy(*COPY_KEY, "source_file").agg(F.count("*").alias("rows"))
    group = Window.partitionBy(*COPY_KEY)
    shared = per_group_file.withColumn("n_files", F.count("*").over(group)).where(F.col("n_files") > 1)
    elsewhere = shared.groupBy("source_file").agg(F.sum("rows").cast("bigint").alias("copies_elsewhere"))
    return lines.join(elsewhere, "source_file", "left").select(
        "source_file",
        "lines",
        "repeated_lines",
        F.coalesce("copies_elsewhere", F.lit(0)).cast("bigint").alias("copies_elsewhere"),
    )


def late_rows_report(typed: DataFrame) -> DataFrame:
    """Per trip file: rows, rows whose start month differs from the file's month, earliest such start."""
    fy, fm = file_year_month(F.col("source_file"))
    late = F.col("start_ts").isNotNull() & (
        (F.year("start_ts") != fy) | (F.month("start_ts") != fm) | fy.isNull() | fm.isNull()
    )
    return typed.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("start_ts"))).alias("earliest_late_start"),
    )


def trip_time_consistency(typed: DataFrame) -> DataFrame:
    """Per season: trips ending before they start, durations off by over a minute, trips over a day."""
    timed = typed.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    elapsed = seconds_between(F.col("start_ts"), F.col("end_ts"))
    return timed.groupBy("season").agg(
        F.count("*").alias("checked"),
        F.count_if(elapsed < 0).alias("ends_before_start"),
        F.count_if(F.col("duration_sec").isNotNull() & (F.abs(F.col("duration_sec") - elapsed) > 60)).alias(
            "duration_mismatch"
        ),
        F.count_if(elapsed > 86400).alias("over_one_day"),
    )


def unmatched_station_codes(typed: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip codes with no station row of their season, per (season, side, code).

    Each trip yields a start and an end probe; an anti-join against the
    (broadcast) distinct codes keeps the unmatched ones.
    """
    from tripflow.session import bounded_broadcast

    codes = bounded_broadcast(
        stations.where(F.col("code").isNotNull()).select("season", "code").distinct()
    )
    probes = typed.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.lit("start").alias("side"), F.col("start_station_code").alias("code")),
                F.struct(F.lit("end").alias("side"), F.col("end_station_code").alias("code")),
            )
        ).alias("p"),
    ).select("season", "p.side", "p.code")
    unmatched = probes.join(codes, ["season", "code"], "left_anti")
    return unmatched.groupBy("season", "side", "code").agg(F.count("*").alias("trips"))


def weather_coverage_report(weather: DataFrame, typed: DataFrame) -> DataFrame:
    """Per weather month: hours with none or several readings and the trips that lose or repeat."""
    keyed = weather.where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    per_hour = (
        keyed.where(F.col("day_of_month").isNotNull() & F.col("hour").isNotNull())
        .groupBy("year", "month", "day_of_month", "hour")
        .agg(F.count("*").alias("readings"))
    )
    months = keyed.groupBy("year", "month").agg(
        F.count_if(F.col("temperature").isNull()).alias("null_temperature")
    )
    hours = per_hour.groupBy("year", "month").agg(
        F.count("*").alias("hours_with_reading"),
        F.count_if(F.col("readings") >= 2).alias("hours_repeated"),
    )
    parts = calendar_parts(F.col("start_ts"))
    trip_hours = (
        typed.where(F.col("start_ts").isNotNull())
        .groupBy(
            parts["year"].alias("year"), parts["month"].alias("month"),
            parts["day_of_month"].alias("day_of_month"), parts["hour"].alias("hour"),
        )
        .agg(F.count("*").alias("trips"))
    )
    trip_cover = (
        trip_hours.join(per_hour, ["year", "month", "day_of_month", "hour"], "left")
        .groupBy("year", "month")
        .agg(
            F.sum(F.when(F.col("readings").isNull(), F.col("trips")).otherwise(0)).alias("trips_without_reading"),
            F.sum(F.when(F.col("readings") >= 2, F.col("trips")).otherwise(0)).alias("trips_in_repeated_hours"),
        )
    )
    days = F.dayofmonth(F.last_day(F.to_date(F.try_make_timestamp_ntz("year", "month", F.lit(1), F.lit(0), F.lit(0), F.lit(0)))))
    return (
        months.join(hours, ["year", "month"], "left")
        .join(trip_cover, ["year", "month"], "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            (days * 24).cast("int").alias("hours_in_month"),
            F.coalesce("hours_with_reading", F.lit(0)).cast("bigint").alias("hours_with_reading"),
            F.coalesce("hours_repeated", F.lit(0)).cast("bigint").alias("hours_repeated"),
            F.col("null_temperature").cast("bigint").alias("null_temperature"),
            F.coalesce("trips_without_reading", F.lit(0)).cast("bigint").alias("trips_without_reading"),
            F.coalesce("trips_in_repeated_hours", F.lit(0)).cast("bigint").alias("trips_in_repeated_hours"),
        )
    )


def quarantine_reasons(trip_records: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Every trip line the ingest loses, with the first reason it is lost.

    Reasons, in order: ``malformed``, ``bad_start_time``,
    ``unknown_start_station``, ``unknown_end_station``, ``no_weather``.
    Station codes and weather hours are looked up in broadcast key sets, so
    each line is checked with narrow operations only.
    """
    from tripflow.functions.time import parse_wall_clock
    from tripflow.session import bounded_broadcast

    codes = stations.where(F.col("code").isNotNull() & F.col("season").isNotNull()).select(
        "season", "code"
    ).distinct()
    start_codes = bounded_broadcast(
        codes.select("season", F.col("code").alias("start_station_code"), F.lit(True).alias("_start_ok"))
    )
    end_codes = bounded_broadcast(
        codes.select("season", F.col("code").alias("end_station_code"), F.lit(True).alias("_end_ok"))
    )
    hours = bounded_broadcast(
        weather.where(
            F.col("year").isNotNull() & F.col("month").isNotNull()
            & F.col("day_of_month").isNotNull() & F.col("hour").isNotNull()
        )
        .select(
            F.col("year").alias("_y"), F.col("month").alias("_m"),
            F.col("day_of_month").alias("_d"), F.col("hour").alias("_h"),
        )
        .distinct()
        .withColumn("_weather_ok", F.lit(True))
    )
    lines = trip_records.select(
        "source_file",
        "line_no",
        "n_fields",
        season_of(F.col("source_file")).alias("season"),
        "start_station_code",
        "end_station_code",
        parse_wall_clock(F.col("start_date")).alias("start_ts"),
    )
    parts = calendar_parts(F.col("start_ts"))
    checked = (
        lines.join(start_codes, ["season", "start_station_code"], "left")
        .join(end_codes, ["season", "end_station_code"], "left")
        .withColumns({"_y": parts["year"], "_m": parts["month"], "_d": parts["day_of_month"], "_h": parts["hour"]})
        .join(hours, ["_y", "_m", "_d", "_h"], "left")
    )
    reason = (
        F.when(F.col("n_fields") != TRIP_FIELDS, F.lit("malformed"))
        .when(F.col("start_ts").isNull(), F.lit("bad_start_time"))
        .when(F.col("_start_ok").isNull(), F.lit("unknown_start_station"))
        .when(F.col("_end_ok").isNull(), F.lit("unknown_end_station"))
        .when(F.col("_weather_ok").isNull(), F.lit("no_weather"))
    )
    return checked.select("source_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())

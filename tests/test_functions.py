"""Column expressions: time parsing, calendar parts, cyclical hour, distances, hashing, name keys."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_m
from tripflow.functions.hashing import uniform01
from tripflow.functions.text import name_key
from tripflow.functions.time import calendar_parts, clock_hour, cyclical, parse_wall_clock


def test_parse_wall_clock_accepts_both_layouts_and_rejects_the_rest(spark):
    texts = [
        ("2018-06-03 08:15:00", dt.datetime(2018, 6, 3, 8, 15, 0)),
        (" 2014-04-15 09:13 ", dt.datetime(2014, 4, 15, 9, 13, 0)),
        ("2019-02-30 12:00:00", None),  # impossible date
        ("0000-00-00 00:00", None),
        ("NULL", None),
        ("6/3/2018 8:15", None),
        ("2018-06-03 24:00", None),
        ("2018-06-03 23:59:60", None),  # second 60 is not a valid time
        ("2018-06-03T08:15:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r.ts for r in df.select(parse_wall_clock(F.col("s")).alias("ts")).collect()]
    assert got == [want for _, want in texts]
    assert df.select(parse_wall_clock(F.col("s")).alias("ts")).schema["ts"].dataType.typeName() == "timestamp_ntz"


def test_clock_hour(spark):
    df = spark.createDataFrame([("08:00",), ("13:00",), ("00:00",), ("8:00",), ("25:00",), ("junk",), (None,)], "t string")
    assert [r.h for r in df.select(clock_hour(F.col("t")).alias("h")).collect()] == [8, 13, 0, None, None, None, None]


def test_calendar_parts_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 6, 3, 8, 59),)], "ts timestamp_ntz")  # a Sunday
    row = df.select(*[c.alias(k) for k, c in calendar_parts(F.col("ts")).items()]).first()
    assert (row.year, row.month, row.day_of_month, row.day_of_week, row.hour) == (2018, 6, 3, 1, 8)


def test_cyclical_hour_periods(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "h int")
    s23, c23 = cyclical(F.col("h"), 23)
    s24, c24 = cyclical(F.col("h"), 24)
    rows = {r.h: r for r in df.select("h", s23.alias("s23"), c23.alias("c23"), s24.alias("s24"), c24.alias("c24")).collect()}
    for r in rows.values():
        assert math.isclose(r.s23 ** 2 + r.c23 ** 2, 1.0, abs_tol=1e-12)
        assert math.isclose(r.s24 ** 2 + r.c24 ** 2, 1.0, abs_tol=1e-12)
        assert math.copysign(1.0, r.s24) == 1.0 or r.s24 != 0.0  # no negative zero
    assert math.isclose(rows[0].s23, rows[23].s23, abs_tol=1e-12) and math.isclose(rows[0].c23, rows[23].c23, abs_tol=1e-12)
    d_23_0 = math.dist((rows[23].s24, rows[23].c24), (rows[0].s24, rows[0].c24))
    d_0_1 = math.dist((rows[0].s24, rows[0].c24), (rows[1].s24, rows[1].c24))
    assert math.isclose(d_23_0, d_0_1, rel_tol=1e-9)


def test_haversine(spark):
    df = spark.createDataFrame([(45.5, -73.6, 45.5, -73.6), (45.5, -73.6, 45.6, -73.5), (45.6, -73.5, 45.5, -73.6)],
                               "a double, b double, c double, d double")
    got = [r.m for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], got[2], rel_tol=1e-12)
    # Independent formula in Python.
    p1, p2 = math.radians(45.5), math.radians(45.6)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(0.1) / 2) ** 2
    assert math.isclose(got[1], 2 * 6371008.8 * math.asin(math.sqrt(a)), rel_tol=1e-12)


def test_uniform01_matches_duckdb(spark):
    keys = [1, 2, 512, 123456789012]
    df = spark.createDataFrame([(k,) for k in keys], "trip_id long")
    got = [r.u for r in df.select(uniform01("split", 42, F.col("trip_id")).alias("u")).collect()]
    want = [duckdb.sql(f"SELECT ('0x' || substr(md5('split:42:' || {k}), 1, 8))::BIGINT / 4294967296e0").fetchall()[0][0]
            for k in keys]
    assert got == want
    assert all(0.0 <= u < 1.0 for u in got)


def test_name_key_folds_unicode_form_space_and_case(spark):
    composed = "Lespérine / Vigne"
    decomposed = "Lespérine / Vigne"
    df = spark.createDataFrame([(composed,), (decomposed,), ("  LESPÉRINE   /  vigne ",), (None,)], "n string")
    keys = [r.k for r in df.select(name_key(F.col("n")).alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] == "lespérine / vigne"
    assert keys[3] is None


def test_hour_start_ignores_the_session_time_zone(spark):
    from tripflow.functions.time import hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        # 02:30 on 11 March 2018 does not exist in that zone (clocks jump to 03:00).
        df = spark.createDataFrame([(dt.datetime(2018, 3, 11, 2, 30),), (dt.datetime(2018, 6, 3, 8, 59, 59),)],
                                   "ts timestamp_ntz")
        got = [r.h for r in df.select(hour_start(F.col("ts")).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2018, 3, 11, 2, 0), dt.datetime(2018, 6, 3, 8, 0)]

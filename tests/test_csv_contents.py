"""Whole CSV files with mixed encodings, quoting and column orders, made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripflow.plans.ingest_jobs import locate_exported_trips
from tripflow.sources.csv_contents import csv_records, export_blocks, read_records, record_blocks

STATIONS = 'name,code,longitude,latitude\r\n"Côte, ""Nord""\nSud",1,-73.5,45.5\r\n\r\nParc,2,x,45.6\r\nParc,2\r\n'
TRIPS = (
    "start_date,end_date,start_station_code,end_station_code,is_member,duration_sec\n"
    "2014-05-01 10:00,2014-05-01 10:05,1,2,1,300\n"
    "2014-05-01 10:00,2014-05-01 10:05,1,2,1,300\n"
    "bad,,2,1,,many\n"
    "2014-05-01 10:00,2014-05-01 10:05,1,2,1,300,extra\n"
    "2014-05-01 10:00,2014-05-01 10:05,9,2,1,300"
)


def _exports(spark, trips=TRIPS):
    rows = [
        ("2014/Stations_2014.csv", bytearray(STATIONS.encode("iso-8859-1"))),
        ("2014/OD_2014-05_01.csv", bytearray(trips.encode("utf-8-sig"))),
        ("2014/notes.txt", bytearray(b"no table")),
        ("2015/OD_2015-05_01.csv", bytearray(TRIPS.splitlines()[0].encode())),
    ]
    return spark.createDataFrame(rows, "file_path string, content binary")


def test_records_follow_quotes_and_line_ends():
    text = 'a,b\r\n"x,""y""\r\nz",\n\n,\n""\nlast,"1"'
    assert list(csv_records(text)) == [["a", "b"], ['x,"y"\r\nz', ""], ["", ""], [""], ["last", "1"]]
    assert list(csv_records("")) == []


def test_exports_become_located_trips(spark):
    located, left_out = locate_exported_trips(_exports(spark))
    north, park = ('Côte, "Nord"\nSud', 45.5, -73.5), ("Parc", 45.6, None)
    times = (datetime(2014, 5, 1, 10, 0), datetime(2014, 5, 1, 10, 5))
    trip = ("2014/OD_2014-05_01.csv", 2014, *times, 300, 1, *north, *park)
    odd = ("2014/OD_2014-05_01.csv", 2014, None, None, None, None, *park, *north)
    assert sorted(map(tuple, located.collect()), key=str) == sorted([trip, trip, odd], key=str)
    assert sorted((r.source_file, r.line_no) for r in left_out.collect()) == [
        ("2014/OD_2014-05_01.csv", 5), ("2014/Stations_2014.csv", 4),
    ]


def test_an_unexpected_column_stops_the_job(spark):
    with pytest.raises(ValueError, match="OD_2014-05_01.csv"):
        locate_exported_trips(_exports(spark, TRIPS.replace("is_member", "member")))


@pytest.mark.parametrize("most", [1, 40, 1 << 20])
def test_blocks_hold_all_records(most):
    for text in (TRIPS, STATIONS, "", "\n\n", "a,b", 'a,b\r\n\r\n"1\n\n2",3\n""\n,\n\n4,5'):
        header, *records = list(csv_records(text)) or [[]]
        found = []
        for first_line, own_header, part in record_blocks(text, most):
            assert own_header == header and first_line == len(found) + 2
            found += csv_records(part)
        assert found == records


def test_many_tasks_parse_one_delivery(spark, monkeypatch):
    monkeypatch.setattr("tripflow.sources.csv_contents.record_blocks", lambda text: record_blocks(text, 1_000))
    trips = TRIPS + "\n" + "\n".join(TRIPS.splitlines()[1] for _ in range(500))
    blocks = export_blocks(_exports(spark, trips).coalesce(1))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = {r.task for r in read_records(blocks, []).where("source_file like '%OD_2014%'").select(F.spark_partition_id().alias("task")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(tasks) > 4

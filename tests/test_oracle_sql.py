"""Every job with a DuckDB statement of its result matches it row for row."""

from __future__ import annotations

import pytest
from tripflow.plans import ingest_jobs as ing
from tripflow.plans import report_jobs as rep
from tripflow.testing import diff, duckdb_connection, duckdb_rows, rows_of


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_trip_distance_counts_match_duckdb(spark, small_dir):
    result = rep.trip_distance_by_member(spark, small_dir).drop("median_distance_m")
    con = duckdb_connection(small_dir)
    got = rows_of(result, digits=6)
    want = duckdb_rows(con, rep.TRIP_DISTANCE_COUNTS_SQL, result.columns, digits=6)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("dir_fixture", ["small_dir", "odd_dir"])
def test_enriched_trips_match_duckdb_except_ids(spark, request, dir_fixture):
    from tripflow.plans.sql_views import ENRICHED_SQL

    folder = request.getfixturevalue(dir_fixture)
    result = ing.ingest_enriched_trips(spark, folder).drop("trip_id")
    con = duckdb_connection(folder)
    got = rows_of(result)
    want = duckdb_rows(con, "WITH " + ENRICHED_SQL + " SELECT * FROM enriched", result.columns)
    assert got == want, diff(got, want)

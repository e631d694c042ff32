"""Physical plans of the trip jobs: no Python rows, no cartesian products, one trip scan."""

from __future__ import annotations

import pytest

from tripflow.plans import evaluation_jobs, report_jobs
from tripflow.plans.context import TripData

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_scans_trips_once_and_stays_in_the_jvm(spark, small_dir):
    trips = TripData(spark, small_dir).enriched.table()
    plan = executed_plan(trips)
    assert not any(node in plan for node in FORBIDDEN)
    text = trips._jdf.queryExecution().executedPlan().toString()
    assert text.count("trip_records.parquet") <= 1 or "Reused" in text


@pytest.mark.parametrize("job", [
    report_jobs.top_routes_per_season,
    report_jobs.hourly_departures_by_station,
    report_jobs.member_share_by_weekday_hour,
    evaluation_jobs.destination_density,
])
def test_report_plans(spark, small_dir, job):
    df = job(spark, small_dir)
    plan = executed_plan(df)
    assert not any(node in plan for node in FORBIDDEN)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = report_jobs.member_share_by_weekday_hour(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(n_fields), EqualTo(n_fields,6)" in plan
    scan = [line for line in plan.splitlines() if "trip_records.parquet" in line][0]
    assert "end_station_code" not in scan and "duration_sec" not in scan

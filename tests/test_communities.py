"""Stations grouped by travel: planted groups, and a local maximum on real tables."""

from __future__ import annotations

import numpy as np
import pytest

from tripflow.operators.communities import modular_groups, station_links, travel_communities
from tripflow.plans import station_jobs
from tripflow.plans.context import TripData
from tripflow.operators.quality import dedupe_trip_records
from tripflow.testing import diff, duckdb_connection, duckdb_rows, rows_of


def _modularity(weights, group):
    same = group[:, None] == group[None, :]
    own = weights.sum(axis=1) / weights.sum()
    return (weights * same).sum() / weights.sum() - (np.outer(own, own) * same).sum()


def test_planted_groups(spark):
    rng = np.random.default_rng(1)
    names = [f"s{k:02d}" for k in range(30)]
    rows = [(names[i], names[j], int(rng.integers(20, 40) if i % 3 == j % 3 else rng.integers(1, 5))) for i in range(30) for j in range(i + 1, 30)]
    links = spark.createDataFrame(rows, "a string, b string, trips long")
    found = {r.station: r for r in travel_communities(links).collect()}
    assert {n: found[n].community for n in names} == {n: k % 3 for k, n in enumerate(names)}
    assert all(0.5 < r.share_inside < 1 for r in found.values())
    assert rows_of(travel_communities(links.repartition(7))) == rows_of(travel_communities(links))
    assert travel_communities(links.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_no_single_move_helps(spark, folder, request):
    folder = request.getfixturevalue(folder)
    result = station_jobs.travel_communities(spark, folder)
    got = rows_of(result.select("station", "trips"))
    want = duckdb_rows(duckdb_connection(folder), station_jobs.LINKED_STATIONS_SQL, ["station", "trips"])
    assert got == want, diff(got, want)
    table = {r.station: r.community for r in result.collect()}
    firsts = {}
    for name in sorted(table):
        firsts.setdefault(table[name], name)
    assert list(firsts) == list(range(len(firsts)))
    data = TripData(spark, folder)
    links = station_links(dedupe_trip_records(data.scanned), data.stations).collect()
    number = {n: k for k, n in enumerate(sorted(table))}
    weights = np.zeros((len(table), len(table)))
    for a, b, trips in links:
        weights[number[a], number[b]] = weights[number[b], number[a]] = trips
    group = np.array([table[n] for n in sorted(table)])
    now = _modularity(weights, group)
    assert now > 0.35
    for station in range(0, len(group), 7):
        for target in range(len(firsts) + 1):
            moved = group.copy()
            moved[station] = target
            assert _modularity(weights, moved) <= now + 1e-6


def test_small_matrices():
    pair = np.array([[0.0, 3.0], [3.0, 0.0]])
    assert len(set(modular_groups(pair))) == 1
    two_pairs = np.kron(np.eye(2), pair)
    assert modular_groups(two_pairs).tolist() in ([0, 0, 2, 2], [1, 1, 3, 3], [0, 0, 3, 3], [1, 1, 2, 2])

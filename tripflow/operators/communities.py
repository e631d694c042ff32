"""Stations grouped by the trips between them.

Spark reduces the trips to one number for each pair of stations.  That table
depends on the station list alone, so the search for groups takes it as a matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import name_key
from tripflow.session import bounded_broadcast, stored

#: More stations than any city has; their matrix of trips takes 200 MB.
MOST_STATIONS = 5_000
#: A station stays where it is unless a move raises modularity by more.
LEAST_GAIN = 1e-9


def station_links(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips between each two different stations, either way: a, b (a < b), trips.

    Names with the same key are one station.  A trip counts for every pair of
    stations that its season lists under its two codes.
    """
    listed = stations.where("code is not null and name is not null").select("season", "code", name_key(F.col("name")).alias("station")).distinct()
    listed = bounded_broadcast(listed)
    routes = trips.groupBy("season", "start_station_code", "end_station_code").agg(F.count("*").alias("trips"))
    for end in ("start", "end"):
        named = listed.select("season", F.col("code").alias(f"{end}_station_code"), F.col("station").alias(end))
        routes = routes.join(named, ["season", f"{end}_station_code"])
    pair = [F.least("start", "end").alias("a"), F.greatest("start", "end").alias("b")]
    return routes.where(F.col("start") != F.col("end")).groupBy(*pair).agg(F.sum("trips").alias("trips"))


def modular_groups(weights: np.ndarray) -> np.ndarray:
    """Group of each row of a symmetric matrix, at a local maximum of modularity.

    Groups merge two at a time while that helps, then single members move to
    the group that gains most, or to one of their own, and so on until neither helps.
    """
    size, total = len(weights), weights.sum()
    own = weights.sum(axis=1) / total
    group = np.arange(size)
    while True:
        merged = False
        links = np.zeros((size, size))
        np.add.at(links, (group[:, None], group[None, :]), weights / total)
        shares = np.bincount(group, weights=own, minlength=size)
        gain = links - np.outer(shares, shares)
        np.fill_diagonal(gain, -1)
        gain[shares == 0] = gain[:, shares == 0] = -1
        while gain.max() > LEAST_GAIN:
            a, b = divmod(int(gain.argmax()), size)
            links[a] += links[b]
            links[:, a] += links[:, b]
            shares[a] += shares[b]
            shares[b] = 0
            group[group == b] = a
            gain[a] = gain[:, a] = np.where(shares > 0, links[a] - shares[a] * shares, -1)
            gain[b] = gain[:, b] = gain[a, a] = -1
            merged = True
        moved = False
        toward = np.zeros((size, size))
        np.add.at(toward.T, group, weights / total)
        while True:
            # What a member gives its group, and what it would give each other one.
            here = toward[np.arange(size), group] - own * (shares[group] - own)
            gain = 2 * (toward - np.outer(own, shares) - here[:, None])
            gain[np.arange(size), group] = -1
            member, target = divmod(int(gain.argmax()), size)
            if gain[member, target] <= LEAST_GAIN:
                break
            source = group[member]
            for place, sign in ((source, -1), (target, 1)):
                toward[:, place] += sign * weights[:, member] / total
                shares[place] += sign * own[member]
            shares[source] = 0.0 if np.count_nonzero(group == source) == 1 else shares[source]
            group[member] = target
            moved = True
        if not (merged and moved):
            return group


def travel_communities(links: DataFrame) -> DataFrame:
    """station, community, trips and share_inside of every linked station.

    Communities are numbered by their first station in the order of names, and
    come out the same however the links are stored.
    """
    spark, schema = links.sparkSession, "station string, community int, trips long, share_inside double"
    links = stored(links, "station_links")
    ends = links.select(F.explode(F.array("a", "b")).alias("station")).distinct()
    count = ends.count()
    if count > MOST_STATIONS:
        raise ValueError(f"{count} stations are too many to group; the limit is {MOST_STATIONS}")
    if not count:
        return spark.createDataFrame([], schema)
    pairs = links.toArrow()
    a, b = (np.array(pairs[c].to_pylist(), dtype=object) for c in ("a", "b"))
    names = sorted(set(a) | set(b))
    number = {name: k for k, name in enumerate(names)}
    weights = np.zeros((count, count))
    rows, columns = ([number[n] for n in side] for side in (a, b))
    weights[rows, columns] = weights[columns, rows] = pairs["trips"].to_numpy()
    group = modular_groups(weights)
    _, first, community = np.unique(group, return_index=True, return_inverse=True)
    community = np.argsort(np.argsort(first))[community]
    trips = weights.sum(axis=1)
    inside = (weights * (group[:, None] == group[None, :])).sum(axis=1)
    table = [(n, int(c), int(t), float(i / t)) for n, c, t, i in zip(names, community, trips, inside)]
    return spark.createDataFrame(table, schema)

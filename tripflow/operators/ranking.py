"""Ranking of likely end stations from what is known when a trip starts.

Trips are counted in contexts from common to rare, such as the start station,
then its hour of the day.  A rare context has seen few trips, so its shares lean
on those of the next more common one.  All work after the counting is on
contexts and stations, never on trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, stored

#: Columns of each context; every one refines the one before it.
CONTEXTS = (("anywhere",), ("anywhere", "start_name"), ("anywhere", "start_name", "part_of_day", "weekend"))
#: How much each context leans on the one before it, per different station reached from it.
LEANING = (0, 1, 60)
PLACES = 10


def _context_values() -> dict[str, Column]:
    """Context columns from a trip's start, never null."""
    return {
        "anywhere": F.lit(0),
        "start_name": F.col("start_name"),
        "part_of_day": F.coalesce(F.floor(F.col("hour") / 6), F.lit(-1)).cast("int"),
        "weekend": F.coalesce(F.col("day_of_week").isin(1, 7), F.lit(False)),
    }


def _best(scores: DataFrame, context: list[str], places: int) -> DataFrame:
    order = Window.partitionBy(*context).orderBy(F.col("score").desc(), "end_name")
    return scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)


def fit_destination_ranking(trips: DataFrame, places: int = PLACES) -> list[DataFrame]:
    """The likeliest end stations of every context, one table for each of ``CONTEXTS``.

    Each table has the context's columns and ``stations``, best first, ties by
    name.  The share of a station is its trips plus the share in the next
    common context, weighted by how many different stations trips from here
    have reached: the more varied a context, the less its own counts say.
    """
    values = _context_values()
    finest = trips.groupBy(*[v.alias(c) for c, v in values.items()], "end_name").agg(F.count("*").alias("n"))
    finest = stored(finest, "context_counts")
    tables, scores, top = [], None, None
    for k, context in enumerate(map(list, CONTEXTS)):
        counts = finest.groupBy(*context, "end_name").agg(F.sum("n").alias("n"))
        totals = counts.groupBy(*context).agg(F.sum("n").alias("trips"), F.count("*").alias("variety"))
        if scores is None:
            scores = counts.join(bounded_broadcast(totals), context).select(*context, "end_name", (F.col("n") / F.col("trips")).alias("score"))
        else:
            common = list(CONTEXTS[k - 1])
            # Stations that a context hasn't seen keep their order, so only the best of them can be in its top.
            seen = counts.join(scores, [*common, "end_name"])
            unseen = totals.select(*context).join(bounded_broadcast(top), common).join(counts, [*context, "end_name"], "left_anti")
            both = seen.select(*context, "end_name", "n", "score").unionByName(unseen.select(*context, "end_name", F.lit(0).alias("n"), "score"))
            weight = LEANING[k] * F.col("variety")
            share = (F.col("n") + weight * F.col("score")) / (F.col("trips") + weight)
            scores = both.join(totals, context).select(*context, "end_name", share.alias("score"))
        scores = stored(scores, "context_scores")
        top = _best(scores, context, places)
        in_order = F.array_sort(F.collect_list(F.struct("place", "end_name")))
        tables.append(stored(top.groupBy(*context).agg(in_order["end_name"].alias("stations")), "destination_ranking"))
        top = top.drop("place")
    return tables


def rank_destinations(trips: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Add ``stations``, the ranking of the rarest context that the model knows for each trip."""
    values = _context_values()
    ranked = trips.select("*", *[v.alias(f"_{c}") for c, v in values.items()])
    for k, table in enumerate(tables):
        renamed = table.select(*[F.col(c).alias(f"_{c}") for c in CONTEXTS[k]], F.col("stations").alias(f"_stations_{k}"))
        ranked = ranked.join(bounded_broadcast(renamed), [f"_{c}" for c in CONTEXTS[k]], "left")
    rarest_first = [f"_stations_{k}" for k in reversed(range(len(tables)))]
    return ranked.select(*[F.col(c) for c in trips.columns], F.coalesce(*rarest_first, F.array().cast("array<string>")).alias("stations"))


def hit_rates(ranked: DataFrame, popular: list[str], cuts: tuple[int, ...] = (1, 3, 10)) -> DataFrame:
    """Share of trips whose end is among the first k ranked, and among the k most popular, for each k."""
    position = F.array_position("stations", F.col("end_name"))
    common = F.array_position(F.lit(popular).cast("array<string>"), F.col("end_name"))
    counts = [F.count_if(p.between(1, k)).alias(f"{name}_{k}") for k in cuts for name, p in (("hits", position), ("popular", common))]
    totals = ranked.agg(F.count("*").alias("trips"), *counts)
    row = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"hits_{k}").alias("hits"), F.col(f"popular_{k}").alias("popular")) for k in cuts]))
    rate = lambda c: F.when(F.col("trips") > 0, F.col(c) / F.col("trips")).otherwise(0.0)
    return totals.select("trips", row.alias("r")).select("trips", "r.*").select(
        "k", F.col("trips").alias("test_trips"), rate("hits").alias("hit_rate"), rate("popular").alias("popular_hit_rate"))

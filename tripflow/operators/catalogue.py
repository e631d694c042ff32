"""The station catalogue and facts about stations across seasons.

Station lists are small (one row per station and season), so these
operators may shuffle freely; none of them touches trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_m
from tripflow.functions.text import name_key
from tripflow.session import bounded_broadcast


def station_catalogue(stations: DataFrame) -> DataFrame:
    """Distinct (name, latitude, longitude) over the typed station rows of all seasons.

    Coordinates compare as numbers (cast before deduplication), nulls equal
    nulls, and names compare exactly.
    """
    return stations.select("name", "latitude", "longitude").distinct()


def count_station_names(catalogue: DataFrame) -> DataFrame:
    """Number of distinct names in the catalogue; a null name counts as one value."""
    return catalogue.select("name").distinct().agg(F.count(F.lit(1)).alias("n_names"))


def station_moves_between_seasons(stations: DataFrame) -> DataFrame:
    """Names listed at two or more distinct positions, with their largest separation.

    Per name: number of distinct positions, the largest haversine distance
    between two of them and the first and last season listing the name with
    coordinates.  The pairwise distances are taken within one name's few
    positions, after reducing each name to its distinct positions.
    """
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    seasons = located.groupBy("name").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )
    positions = located.select("name", "latitude", "longitude").distinct()
    per_name = positions.groupBy("name").agg(
        F.collect_list(F.struct("latitude", "longitude")).alias("pos")
    ).where(F.size("pos") >= 2)
    # Largest distance over all pairs of one name's positions, as an array fold.
    pairs = F.flatten(
        F.transform(
            "pos",
            lambda a: F.transform(
                "pos", lambda b: haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
            ),
        )
    )
    return per_name.select(
        "name",
        F.size("pos").cast("int").alias("n_positions"),
        F.array_max(pairs).alias("max_distance_m"),
    ).join(seasons, "name")


def station_code_reassignments(stations: DataFrame) -> DataFrame:
    """Codes listed under two or more distinct name keys across seasons.

    The name key is the NFC form, trimmed, with white space collapsed, in
    lower case, so spelling variants of one station do not count as a
    reassignment.
    """
    keyed = stations.where(F.col("code").isNotNull() & F.col("name").isNotNull()).select(
        "code", "season", name_key(F.col("name")).alias("key")
    )
    return (
        keyed.groupBy("code")
        .agg(
            F.array_sort(F.collect_set("season")).alias("seasons"),
            F.array_sort(F.collect_set("key")).alias("names"),
        )
        .where(F.size("names") >= 2)
        .select("code", F.size("names").cast("int").alias("n_names"), "seasons", "names")
    )



def station_registry(stations: DataFrame, scanned: DataFrame) -> DataFrame:
    """One record per physical station over all seasons, with its spellings, codes and trips.

    Rows whose names have the same key are one station; null names are left
    out.  The position is that of the latest season that gives one.  Trips are
    counted per season and code before they meet the stations.
    """
    keyed = stations.where(F.col("name").isNotNull()).withColumn("station", name_key(F.col("name")))
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    records = keyed.groupBy("station").agg(
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.array_sort(F.collect_set("season")).alias("seasons"),
        F.min(F.when(known, F.struct((-F.col("season")).alias("age"), "latitude", "longitude"))).alias("position"),
    )
    ends = F.array(
        F.struct(F.col("start_station_code").alias("code"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("end_station_code").alias("code"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals")),
    )
    per_code = scanned.select("season", F.explode(ends).alias("e")).groupBy("season", "e.code").agg(
        F.sum("e.departures").alias("departures"), F.sum("e.arrivals").alias("arrivals")
    )
    trips = keyed.select("station", "season", "code").distinct().join(per_code, ["season", "code"]).groupBy("station").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return records.join(trips, "station", "left").select(
        "station", "spellings", "codes", "seasons", "position.latitude", "position.longitude",
        F.coalesce("departures", F.lit(0)).alias("departures"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    )


def station_network_changes(stations: DataFrame, located: DataFrame) -> DataFrame:
    """Per season: stations listed, added and removed since the previous season.

    A station is a name with a non-null code in the season's list (names
    compare exactly).  ``added``/``removed`` compare with the season before it
    that has a list, and are null for the first one.  ``departures_from_added`` counts the
    season's located trips that start at an added station.  All steps run on
    distinct (season, name) pairs except one aggregation of the trips.
    """
    listed = stations.where(F.col("code").isNotNull() & F.col("name").isNotNull()).select(
        "season", "name"
    ).distinct()
    # One row per season.
    seasons = listed.select("season").distinct().withColumn("place", F.row_number().over(Window.orderBy("season")))
    listed = listed.join(F.broadcast(seasons), "season")
    nxt = listed.select((F.col("place") + 1).alias("place"), "name", F.lit(True).alias("before"))
    prev = listed.select((F.col("place") - 1).alias("place"), "name", F.lit(True).alias("after"))
    marked = listed.join(nxt, ["place", "name"], "left")
    new = marked.where(F.col("before").isNull()).select("season", "name")
    per_season = marked.groupBy("season", "place").agg(
        F.count("*").alias("stations_listed"),
        F.count_if(F.col("before").isNull()).alias("added"),
    )
    gone = (
        listed.join(prev, ["place", "name"], "left")
        .where(F.col("after").isNull())
        .select((F.col("place") + 1).alias("place"))
        .groupBy("place").agg(F.count("*").alias("removed"))
    )
    departures = (
        located.select("season", F.col("start_name").alias("name"))
        .join(bounded_broadcast(new), ["season", "name"])
        .groupBy("season").agg(F.count("*").alias("departures_from_added"))
    )
    is_first = F.col("place") == 1
    return (
        per_season.join(gone, "place", "left")
        .join(departures, "season", "left")
        .select(
            "season",
            "stations_listed",
            F.when(~is_first, F.col("added")).alias("added"),
            F.when(~is_first, F.coalesce("removed", F.lit(0))).cast("bigint").alias("removed"),
            F.when(~is_first, F.coalesce("departures_from_added", F.lit(0))).cast("bigint").alias("departures_from_added"),
        )
    )

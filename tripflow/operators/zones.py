"""Geographic station zones by k-means on latitude and longitude.

The catalogue is bounded by the number of stations, so the fit is cheap.  Two
things make the result reproducible:

* the points are hash-partitioned on their own values and sorted within each
  partition before fitting, so k-means|| initialisation sees the same
  partitions whatever the input's partitioning;
* zones are renumbered by their smallest member in (name, latitude,
  longitude) order, so labels do not depend on the solver's internal order.

MLlib's k-means runs with ``tol=0`` (until no centre moves); a few Lloyd
steps on the final assignment then guarantee that every point is assigned to
the nearest mean of its zone.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import cut_lineage

#: Default number of zones.
DEFAULT_ZONES = 10
DEFAULT_SEED = 1
_FIT_PARTITIONS = 4
_POINT_COLS = ["name", "latitude", "longitude"]


def zone_points(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with both coordinates, in a partitioning fixed by their values."""
    points = catalogue.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        points.select(*_POINT_COLS)
        .repartition(_FIT_PARTITIONS, *_POINT_COLS)
        .sortWithinPartitions(*_POINT_COLS)
    )


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (first on ties), as a column expression."""
    lat, lon = F.col("latitude"), F.col("longitude")
    dists = [F.pow(lat - F.lit(a), 2) + F.pow(lon - F.lit(b), 2) for a, b in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _means(assigned: DataFrame) -> list[tuple[float, float]]:
    rows = (
        assigned.groupBy("cluster")
        .agg(F.avg("latitude").alias("a"), F.avg("longitude").alias("b"))
        .orderBy("cluster")
        .collect()
    )
    return [(r.a, r.b) for r in rows]


def _with_all_zones(centres: list[tuple[float, float]], points: DataFrame, k: int) -> list[tuple[float, float]]:
    """Add the point farthest from all centres until there are k, or no other position is left."""
    lat, lon = F.col("latitude"), F.col("longitude")
    while len(centres) < k:
        away = F.least(*[F.pow(lat - a, 2) + F.pow(lon - b, 2) for a, b in centres], F.lit(float("inf")))
        far = points.select(away.alias("away"), "latitude", "longitude").orderBy(F.desc("away"), "latitude", "longitude").first()
        if far is None or far.away == 0:
            break
        centres = [*centres, (far.latitude, far.longitude)]
    return centres


def lloyd_polish(assigned: DataFrame, k: int) -> DataFrame:
    """Reassign points to the nearest zone mean until no point moves and no zone is empty.

    Every step lowers the spread, so the steps come to an end.  Only the k zone
    means travel to the driver; each step is one pass over the catalogue.
    """
    current = assigned
    while True:
        centres = _with_all_zones(_means(current), current, k)
        moved = current.withColumn("cluster_new", _nearest(centres))
        changed = moved.where(F.col("cluster_new") != F.col("cluster")).limit(1).count()
        if changed == 0:
            return current
        current = cut_lineage(
            moved.drop("cluster").withColumnRenamed("cluster_new", "cluster")
        )


def fit_zones(points: DataFrame, k: int, seed: int, max_iter: int = 300) -> DataFrame:
    """Fit k-means and return the points with a raw ``cluster`` label."""
    assembler = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
    data = assembler.transform(points)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="cluster"
    ).fit(data)
    # The transform is deterministic and cheap to recompute; polishing only
    # materialises the assignment when a point actually moves.
    assigned = model.transform(data).select(*_POINT_COLS, F.col("cluster").cast("int"))
    return lloyd_polish(assigned, k)


def renumber_zones(assigned: DataFrame) -> DataFrame:
    """Number zones 0.. in ascending order of their smallest (name, latitude, longitude)."""
    firsts = (
        assigned.groupBy("cluster")
        .agg(F.min(F.struct(*_POINT_COLS)).alias("first"))
        .orderBy("first")
        .collect()
    )
    pairs = [F.lit(v) for i, r in enumerate(firsts) for v in (r.cluster, i)]
    zone = F.create_map(*pairs)[F.col("cluster")] if pairs else F.lit(None)
    return assigned.select(*_POINT_COLS, zone.cast("int").alias("zone"))


def build_station_zones(
    catalogue: DataFrame, k: int = DEFAULT_ZONES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Zone of every catalogue position with known coordinates.

    Returns ``name, latitude, longitude, zone`` with zones 0..k-1.
    """
    return renumber_zones(fit_zones(zone_points(catalogue), k, seed))


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Size and centre (plain mean of positions, in degrees) of each zone."""
    return zones.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
    )


def partition_cost(assigned: DataFrame, label: str = "cluster") -> float:
    """Sum of squared distances of points to the mean of their zone."""
    means = assigned.groupBy(label).agg(
        F.avg("latitude").alias("_ma"), F.avg("longitude").alias("_mb")
    )
    sq = F.pow(F.col("latitude") - F.col("_ma"), 2) + F.pow(F.col("longitude") - F.col("_mb"), 2)
    return assigned.join(F.broadcast(means), label).agg(F.sum(sq)).first()[0] or 0.0


def choose_zone_count(
    catalogue: DataFrame, k_values=range(2, 21), seed: int = DEFAULT_SEED, parallel_fits: int = 4
) -> DataFrame:
    """Within-zone spread (k-means cost) of a converged partition for each k.

    The fits are independent, so up to ``parallel_fits`` of them are
    submitted concurrently; each is a series of small Spark jobs over the
    catalogue, and concurrent submission keeps the executors busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    points = cut_lineage(zone_points(catalogue))

    def cost(k: int) -> tuple[int, float]:
        return int(k), float(partition_cost(fit_zones(points, int(k), seed)))

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        rows = list(pool.map(cost, k_values))
    spark = catalogue.sparkSession
    return spark.createDataFrame(rows, "k int, cost double")

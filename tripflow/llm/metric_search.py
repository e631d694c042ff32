"""Exact search for the highest inner products with a forest of M-trees.

A node keeps a routing vector, a covering radius and its distance to the parent's
routing vector.  For a query q and a vector x within distance r of c,
``q·x <= q·c + |q| r``, so a node's best possible score follows from its routing
vector.  The parent distance gives a looser bound before q·c is computed at all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import read_table, stored

#: Vectors in a tree, in a page (a leaf), and children of an inner node.
TREE_VECTORS, PAGE_VECTORS, FANOUT = 4096, 64, 16
#: Vectors that are sampled to tell which others belong in one tree.
PIVOTS = 64
#: Queries that are broadcast at a time; more take more passes over the trees.
QUERIES_PER_PASS = 20_000
#: No squared length may exceed this, so that all components fit 32 bits and all scores 64.
_LARGEST_SQUARE = float(1 << 62)
_TREE_SCHEMA = "dims int, ids binary, vectors binary, to_routing binary, nodes binary"


def scaled(vectors: DataFrame) -> DataFrame:
    """vec_id and the components as floor(1024 * x), of rows whose components are all finite numbers.

    Vectors so long that a score might not fit 64 bits are an error.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double") * 1024) + 1, F.lit(2)))
    too_long = F.raise_error(F.concat(F.lit("the components of a vector are too large to score: vec_id "), F.col("vec_id").cast("string")))
    vector = F.when(square < _LARGEST_SQUARE, F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("int"))).otherwise(too_long.cast("array<int>"))
    found = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    return found.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Rows of a list column as a matrix; missing components are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), dtype=np.int64)
    out[np.arange(dims)[None, :] < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre).astype(np.float64) ** 2).sum(axis=-1))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors, their distance to their page's routing vector, and the nodes.

    A node is (routing vector, radius, distance to the parent, first and end
    vector, first and end child); children stand together after their parent.
    """
    order, to_routing = np.arange(len(vectors)), np.zeros(len(vectors))
    nodes = [[0, 0.0, 0.0, 0, len(vectors), 0, 0]]
    at = 0
    while at < len(nodes):
        node = nodes[at]
        low, high = node[3], node[4]
        own = order[low:high]
        away = _distances(vectors[own], vectors[node[0]])
        node[1] = away.max(initial=0.0)
        to_routing[low:high] = away
        if high - low > PAGE_VECTORS:
            routing = own[np.linspace(0, len(own) - 1, FANOUT).astype(int)]
            nearest = np.argmin([_distances(vectors[own], vectors[r]) for r in routing], axis=0)
            if np.bincount(nearest).max() == len(own):  # equal vectors
                nearest = np.arange(len(own)) * FANOUT // len(own)
            sort = np.argsort(nearest, kind="stable")
            order[low:high] = own[sort]
            node[5] = len(nodes)
            ends = np.cumsum(np.bincount(nearest, minlength=FANOUT))
            for r, start, end in zip(routing, [0, *ends], ends):
                if start < end:
                    nodes.append([r, 0.0, float(_distances(vectors[r], vectors[node[0]])), low + start, low + end, 0, 0])
            node[6] = len(nodes)
        at += 1
    nodes = np.array(nodes, dtype=np.float64)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    nodes[:, 0] = place[nodes[:, 0].astype(np.int64)]
    return order, to_routing, nodes


class TopScores:
    """The k best (score, vec_id) of one query so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


def search_tree(tree: tuple, query_id: int, query: np.ndarray, top: TopScores) -> None:
    """Visit nodes by their best possible score until none can beat the k-th found."""
    ids, vectors, to_routing, nodes = tree
    norm = float(np.sqrt((query.astype(np.float64) ** 2).sum())) * (1 + 1e-9)
    root = vectors[int(nodes[0, 0])]
    own = float(root @ query)
    # Scores are whole numbers; bounds are rounded, the more so the longer the vectors.
    slack = 0.5 + 1e-12 * norm * (float(np.sqrt((root.astype(np.float64) ** 2).sum())) + nodes[0, 1])
    waiting = [(-(own + norm * nodes[0, 1]), 0, own)]
    while waiting and -waiting[0][0] >= top.least - slack:
        _, at, own = heapq.heappop(waiting)
        low, high, child, last = nodes[at, 3:].astype(np.int64).tolist()
        if child == last:
            near = low + np.flatnonzero(own + norm * to_routing[low:high] >= top.least - slack)
            near = near[ids[near] != query_id]
            top.add(vectors[near] @ query, ids[near])
            continue
        children = nodes[child:last]
        open_ = np.flatnonzero(own + norm * (children[:, 2] + children[:, 1]) >= top.least - slack)
        products = (vectors[children[open_, 0].astype(np.int64)] @ query).astype(np.float64)
        for k, product in zip(open_.tolist(), products.tolist()):
            heapq.heappush(waiting, (-(product + norm * children[k, 1]), child + k, product))


def build_forest(vectors: DataFrame, dims: int) -> DataFrame:
    """M-trees over all vectors (vec_id, vector), one row each.

    Vectors near the same pivot share trees.  A pivot with many vectors gets
    several trees, so no group grows with the data.
    """
    pivots = _matrix(pa.array([r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], pa.list_(pa.int32())), dims)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"], dims)
            nearest = np.argmin([_distances(points, p) for p in pivots], axis=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(nearest)], names=["vec_id", "vector", "pivot"])

    def build(group: pa.Table) -> pa.Table:
        points, ids = _matrix(group["vector"], dims), group["vec_id"].to_numpy()
        order, to_routing, nodes = build_tree(points)
        parts = [x.tobytes() for x in (ids[order], points[order].astype(np.int32), to_routing, nodes)]
        return pa.table([pa.array([dims], pa.int32()), *[pa.array([p], pa.binary()) for p in parts]], names=["dims", "ids", "vectors", "to_routing", "nodes"])

    near = stored(vectors.mapInArrow(assign, "vec_id long, vector array<int>, pivot long"), "vectors-by-pivot")
    trees = near.groupBy("pivot").agg(F.ceil(F.count("*") / TREE_VECTORS).alias("trees"))
    spread = near.join(F.broadcast(trees), "pivot").withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.col("trees")))
    return stored(spread.groupBy("pivot", "tree").applyInArrow(build, _TREE_SCHEMA), "trees")


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row, its own excepted.

    ``vectors`` has vec_id and embedding.  Components count as floor(1024 * x).
    Rows that are null, or hold a null or non-finite component, take no part; a
    shorter vector ends in zeros.  Rows that share a vec_id are vectors of their own,
    none of which is found for a query of that id.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id.
    """
    points = stored(scaled(vectors), "scaled-vectors")
    dims = points.agg(F.max(F.size("vector"))).first()[0] or 1
    forest = build_forest(points, dims)
    queries = stored(points.where(is_query), "queries")
    passes = -(-queries.count() // QUERIES_PER_PASS) or 1
    found = None
    for part in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).collect()
        asked = _matrix(pa.array([r.vector for r in rows], pa.list_(pa.int32())), dims)
        shared = vectors.sparkSession.sparkContext.broadcast(([r.vec_id for r in rows], asked))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            tops = [TopScores(k) for _ in query_ids]
            for batch in batches:
                for row in batch.to_pylist():
                    points = np.frombuffer(row["vectors"], np.int32).reshape(-1, row["dims"]).astype(np.int64)
                    tree = (np.frombuffer(row["ids"], np.int64), points, np.frombuffer(row["to_routing"]), np.frombuffer(row["nodes"]).reshape(-1, 7))
                    for query_id, query, top in zip(query_ids, asked, tops):
                        search_tree(tree, query_id, query, top)
            columns = [np.repeat(np.array(query_ids, np.int64), [len(t.ids) for t in tops])]
            columns += [np.concatenate([np.zeros(0, np.int64), *x]) for x in ([t.ids for t in tops], [t.scores for t in tops])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

        hits = forest.mapInArrow(search, "query_id long, vec_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

"""How document filters interact: what each of them removes, in every order of applying them.

The ids that fail a filter form a relation of their own.  What a filter still
removes after some others is its relation without their ids, by left-anti joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm.storage import join_side, read_table, stored

#: A row is known by its id and a digest of its text, so rows that share an id stay apart.
ROW = ["id", "digest"]
COPIES = "E"


def text_failures() -> dict[str, Column]:
    """Conditions on ``text`` under which a document fails filters A to D."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failing_ids(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows (id, digest, part) and the relation (filter, id, digest, part) of those that fail a filter.

    Filter E fails rows whose text stands under a smaller doc_id too.  A null
    text is empty, a null source is the part '', and a row without an id comes
    after all others.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in text_failures().items()]))
    rows = stored(texts.select("id", F.unhex(F.md5("text")).alias("digest"), "part", failed.alias("failed")), "filtered-documents")
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"))
    copies = rows.join(firsts, ROW, "left_anti").select(F.lit(COPIES).alias("filter"), *ROW, "part")
    failing = rows.select(F.explode("failed").alias("filter"), *ROW, "part").unionByName(copies)
    return rows.select(*ROW, "part"), stored(failing, "failing-ids")


def removals(failing: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """Rows that each filter removes after each set of others, per part: removed, good and toxic.

    ``before`` is the set of filters applied earlier, one bit for each.
    """
    marks = [F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(mark) for c, mark in (("quality", "good"), ("toxic", "toxic"))]
    labels = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy(F.col("doc_id").cast("long").alias("id")).agg(*marks)
    rows = failing.join(join_side(stored(labels, "document-labels")), "id", "left").fillna(0, ["good", "toxic"])
    rows = rows.withColumn("before", F.lit(0))
    for k, name in enumerate(filters):
        # Every row goes on without the filter, and once more with it unless the filter has its id.
        choices = F.when(F.col("filter") == name, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1 << k)))
        rows = rows.select(*[c for c in rows.columns if c != "applied"], F.explode(choices).alias("applied"))
        gone = failing.where(F.col("filter") == name).select(*[F.col(c).alias(f"gone_{c}") for c in ROW]).distinct()
        same = [F.col(c) == F.col(f"gone_{c}") for c in ROW]
        rows = rows.join(gone, [*same, F.col("applied") > 0], "left_anti").withColumn("before", F.col("before") + F.col("applied"))
    return rows.groupBy("part", "filter", "before").agg(F.count("*").alias("removed"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit_orders(rows: DataFrame, failing: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, also where nothing is removed.

    ``filters`` has one letter for each filter.  Counts are rows of the part:
    kept after the step; removed in it; redundant (fail the filter, removed
    earlier); unique_fails (fail this filter only); good_lost and toxic_lost
    (removed here with that label); shapley (removed by the filter, summed over
    all orders).  Only parts with rows appear, so an empty table has none.
    """
    steps = [
        ("".join(order), k + 1, name, sum(1 << filters.index(f) for f in order[:k]))
        for order in permutations(filters)
        for k, name in enumerate(order)
    ]
    plan = rows.sparkSession.createDataFrame([(n, *s) for n, s in enumerate(steps)], "number int, filter_order string, step int, filter string, before int")
    parts = rows.groupBy("part").agg(F.count("*").alias("rows"))
    cells = parts.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(plan), "number")
    found = stored(removals(failing, labels, filters), "filter-removals")
    cells = cells.join(found, ["part", "filter", "before"], "left").fillna(0, ["removed", "good", "toxic"])
    of_filter = Window.partitionBy("part", "filter")
    others = (1 << len(filters)) - 1 - F.element_at(F.create_map(*[F.lit(v) for k, f in enumerate(filters) for v in (f, 1 << k)]), F.col("filter"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(
        "part",
        "filter_order",
        "step",
        (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.max(F.when(F.col("before") == 0, F.col("removed"))).over(of_filter) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("before") == others, F.col("removed"))).over(of_filter).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("removed").over(of_filter).alias("shapley"),
    )


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of filters A to E over all documents, per source."""
    rows, failing = failing_ids(read_table(spark, data_dir, "documents"))
    return audit_orders(rows, failing, read_table(spark, data_dir, "labels"), "".join(text_failures()) + COPIES)

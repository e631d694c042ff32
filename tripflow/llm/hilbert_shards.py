"""Equal shards cut from documents in Hilbert-curve order of their metadata.

Neighbours on the curve are alike in every dimension, so each shard spans a
small range of all of them and readers can skip most shards by any one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import read_table, stored

SHARDS = 40
#: Each dimension is quantised to 2 ** BITS ranges of about equal row counts.
BITS = 4
_ROWS_PER_PARTITION = 33  # bits that monotonically_increasing_id keeps for a row


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of points with coordinates of ``bits`` bits.

    From the top bit down, the point's corner of the current cube is turned into
    the curve's frame, gives one digit of the index, and updates the frame.
    """
    n = len(coordinates)
    corners = range(1 << n)

    def gray(i: int) -> int:
        return i ^ i >> 1

    def low_ones(i: int) -> int:
        return (~i & i + 1).bit_length() - 1

    def turned(x: int, by: int) -> int:
        return (x << by % n | x >> (n - by % n)) & (1 << n) - 1

    digit = {gray(i): i for i in corners}
    entry = [gray(2 * ((i - 1) // 2)) if i else 0 for i in corners]
    axis = [low_ones(i - 1 + i % 2) % n if i else 0 for i in corners]

    def look_up(rows: list[list[int]], row: Column, column: Column) -> Column:
        flat = F.array(*[F.lit(v) for r in rows for v in r])
        return F.element_at(flat, (row * n + column + 1).cast("int"))

    corner_digit = [[digit[turned(x, n - (d + 1) % n)] for d in range(n)] for x in corners]
    next_entry = [[turned(entry[w], d + 1) for d in range(n)] for w in corners]
    next_axis = [[(d + axis[w] + 1) % n for d in range(n)] for w in corners]

    levels = F.array(*[
        sum((F.shiftright(c.cast("int"), b).bitwiseAND(F.lit(1)) * (1 << k) for k, c in enumerate(coordinates)), F.lit(0))
        for b in reversed(range(bits))
    ])

    def step(state: Column, corner: Column) -> Column:
        w = look_up(corner_digit, corner.bitwiseXOR(state["entry"]), state["axis"])
        return F.struct(
            (state["index"] * (1 << n) + w).alias("index"),
            state["entry"].bitwiseXOR(look_up(next_entry, w, state["axis"])).alias("entry"),
            look_up(next_axis, w, state["axis"]).alias("axis"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(levels, start, step, lambda state: state["index"])


def _text_cuts(rows: DataFrame, name: str, ranges: int) -> list[str | None]:
    """The values that cut a text column into ranges of about equal row counts; null comes first.

    Whole values are compared.  They are counted first, so a common one is one row.
    """
    values = rows.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("rows"))
    placed = values.repartitionByRange("value").sortWithinPartitions("value").withColumn("place in order", F.monotonically_increasing_id())
    placed = stored(placed, "ordered-values").withColumn("part of order", F.shiftright("place in order", _ROWS_PER_PARTITION))
    in_part = Window.partitionBy("part of order").orderBy("place in order")
    running = placed.withColumn("up to", F.sum("rows").over(in_part))
    parts = placed.groupBy("part of order").agg(F.sum("rows").alias("rows of part"))
    earlier = Window.orderBy("part of order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(parts.withColumn("before", F.coalesce(F.sum("rows of part").over(earlier), F.lit(0))), "value-offsets")
    total = offsets.agg(F.sum("rows of part")).first()[0] or 0
    end = (F.col("up to") + F.col("before")) * ranges
    crossing = running.join(F.broadcast(offsets), "part of order").where(
        F.floor(end / F.lit(max(1, total))) > F.floor((end - F.col("rows") * ranges) / F.lit(max(1, total))))
    return [r.value for r in crossing.orderBy("place in order").select("value").collect()][: ranges - 1]


def _quantised(rows: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Each dimension as the number of its range, of 2 ** bits with about equal row counts; null is in the first."""
    texts = [name for name, kind in rows.dtypes if name in dimensions and kind == "string"]
    parts = [k / (1 << bits) for k in range(1, 1 << bits)]
    code = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(-1.0))
    numbers = [name for name in dimensions if name not in texts]
    cuts = rows.agg(F.count("*"), *[F.percentile_approx(code(name), parts, 10_000).alias(f"c{k}") for k, name in enumerate(numbers)]).first()[1:]
    above = {name: [code(name) > F.lit(cut) for cut in sorted(set(limits or []))] for name, limits in zip(numbers, cuts)}
    for name in texts:
        value = F.col(name)
        above[name] = [value.isNotNull() if cut is None else F.coalesce(value > F.lit(cut), F.lit(False)) for cut in _text_cuts(rows, name, 1 << bits)]
    return [sum((higher.cast("int") for higher in above[name]), F.lit(0)) for name in dimensions]


def shard_rows(rows: DataFrame, dimensions: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Rows are ordered by the Hilbert index of the quantised ``dimensions``, ties
    by a hash of the whole row, and cut into runs whose counts differ by one at
    most.  An input column named shard or slot is replaced.  An empty input
    gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    keys = ["curve index", "row hash"]
    index = hilbert_index(_quantised(rows, dimensions, bits), bits)
    placed = rows.withColumns(dict(zip(keys, (index, F.xxhash64(*rows.columns)))))
    placed = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    placed = stored(placed.withColumn("place in order", F.monotonically_increasing_id()), "curve-order")

    part = F.shiftright("place in order", _ROWS_PER_PARTITION)
    # One count for each partition of the sort: a few thousand rows at most.
    counts = placed.groupBy(part.alias("part of order")).agg(F.count("*").alias("rows of part"))
    earlier = Window.orderBy("part of order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("rows before", F.coalesce(F.sum("rows of part").over(earlier), F.lit(0))).drop("rows of part")
    total = placed.count()
    if not total:
        return placed.select(*rows.columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    placed = placed.withColumn("part of order", part).join(F.broadcast(offsets), "part of order")
    rank = F.col("rows before") + F.col("place in order").bitwiseAND(F.lit((1 << _ROWS_PER_PARTITION) - 1))
    ranked = placed.withColumn("place in order", rank)
    shard = F.expr(f"(`place in order` * {shards}L) div {total}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    ranked = ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place in order") - first)
    return ranked.select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, ordered by source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = shard_rows(rows, ["source", "lang", "size"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang"
    )

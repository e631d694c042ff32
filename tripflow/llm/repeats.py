"""Steps that both kinds of repeated-text removal share.

Texts are cut into runs of windows (see ``textscan.anchored_runs``).  Only runs
whose anchor stands elsewhere too can hold repeated windows, so everything
after the first pass works on that small part of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import join_side, stored
from tripflow.llm.textscan import Runs, TextSlice, text_slices

#: Bits of the anchor filter for each repeated anchor, and at most in all.
BITS_PER_ANCHOR = 16
MAX_ANCHOR_BITS = 1 << 30
_BLOCK_BITS = 1 << 15  # what one value of bitmap_construct_agg holds
#: Identifies a text.  Documents without an id count as the last ones; the
#: version tells apart texts that share an id.
KEY = ["id", "version"]
RUN_SCHEMA = "id long, version long, start int, count int, anchor long, digest long"


def keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def scan_runs(texts: DataFrame, runs_of: Callable[[TextSlice], tuple[Runs, dict[str, pa.Array]]], more: tuple[str, ...] = ()) -> DataFrame:
    """The runs of every text, one row each, with ``more`` columns of longs that ``runs_of`` adds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("count", pa.int32()), ("anchor", pa.int64()), ("digest", pa.int64()), *[(name, pa.int64()) for name in more]])
        for batch in batches:
            ids, versions = (batch[c].to_numpy(zero_copy_only=False) for c in KEY)
            for part in text_slices(batch["text"]):
                runs, added = runs_of(part)
                row = runs.row + part.first_row
                columns = [ids[row], versions[row], runs.start.astype(np.int32), runs.count.astype(np.int32), runs.anchor, runs.digest]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *[added[name] for name in more]], schema=schema)

    return texts.select(*KEY, "text").mapInArrow(scan, ", ".join([RUN_SCHEMA, *[f"{name} long" for name in more]]))


def with_repeated_anchor(runs: DataFrame) -> DataFrame:
    """Runs whose anchor also starts another run."""
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1").select("anchor")
    return stored(runs.join(join_side(stored(anchors, "repeated-anchors")), "anchor"), "repeated-runs")


def with_likely_repeated_anchor(runs: DataFrame) -> DataFrame:
    """Runs whose anchor also starts another run, and a few others.

    Tasks look anchors up in a broadcast bitmap, so the runs are not shuffled.
    Its size is limited; with more anchors, more of the other runs pass too.
    """
    anchors = stored(runs.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1").select("anchor"), "repeated-anchors")
    wanted = max(_BLOCK_BITS, anchors.count() * BITS_PER_ANCHOR)
    size = min(MAX_ANCHOR_BITS, 1 << (wanted - 1).bit_length())
    slot = F.col("anchor").bitwiseAND(F.lit(size - 1))
    slots = anchors.select(F.shiftright(slot, 15).alias("block"), slot.bitwiseAND(F.lit(_BLOCK_BITS - 1)).alias("bit"))
    blocks = slots.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((size // _BLOCK_BITS, _BLOCK_BITS // 8), dtype=np.uint8)
    for block, values in blocks.toLocalIterator():
        bits[block] = np.frombuffer(values, dtype=np.uint8)
    shared = runs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["anchor"].to_numpy() & (size - 1)
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return stored(runs.mapInArrow(look_up, RUN_SCHEMA), "repeated-runs")


def merged(spans: DataFrame) -> DataFrame:
    """Join overlapping and touching spans (start, length) of each text."""
    end = F.col("start") + F.col("length")
    in_text = Window.partitionBy(*KEY).orderBy("start", "length")
    earlier = F.max(end).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = (earlier.isNull() | (F.col("start") > earlier)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("part", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*KEY, "part").agg(F.min("start").alias("start"), F.max(end).alias("end"))
    return joined.select(*KEY, "start", (F.col("end") - F.col("start")).alias("length"))


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts beside an array of their spans; a text has at most as many as positions.

    The texts stay where they are if the spans are few.
    """
    fields = F.struct(*[c for c in spans.columns if c not in KEY])
    gathered = stored(spans.groupBy(*KEY).agg(F.collect_list(fields).alias("spans")), "spans")
    return texts.join(join_side(gathered, F.size("spans")), KEY, how)


def span_arrays(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row number of every span in a gathered column, and the spans' fields."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    fields = [flat.field(k).to_numpy(zero_copy_only=False) for k in range(flat.type.num_fields)]
    return np.repeat(np.arange(len(column)), lengths), fields


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0

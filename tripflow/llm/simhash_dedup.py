"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Each table compares fingerprints under a bit mask.  The masks are built so that
every pair within the radius agrees completely under at least one of them, so no
pair is missed.  Within a mask's buckets fingerprints meet at shared neighbours,
values that differ from each in one bit at most.  A neighbour has few
fingerprints around it, so large groups of near copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.storage import join_side, read_table, stored

BITS = 64
SHINGLE_WORDS = 3
#: Two fingerprints are linked if they differ in at most this many bits.
RADIUS = 2
_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, of the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: -shingle_words].tolist()]
    ends = (ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], _SEED) for s, e in zip(starts, ends.tolist())], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t or b"", shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            prints = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """2 ** (radius + 1) - 1 masks; any ``radius`` bits are all outside one of them.

    Every bit gets a non-zero vector of radius + 1 bits.  A mask holds the bits
    whose vector has an odd product with the mask's own one.  Some non-zero
    vector is orthogonal to any ``radius`` given ones.
    """
    vectors = (1 << (radius + 1)) - 1
    of_bit = [1 + (b * 5 + b // vectors) % vectors for b in range(BITS)]
    return [sum(1 << b for b in range(BITS) if (of_bit[b] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in ``radius`` bits at most.

    Not every such pair gets its own row, but any two are connected through rows
    whose ends are within the radius too.  The radius is 0, 1 or 2.
    """
    if radius not in (0, 1, 2):
        raise ValueError("the radius must be 0, 1 or 2")
    masks = covering_masks(radius)
    table = F.explode(F.array(*[
        F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket")) for k, m in enumerate(masks)
    ]))
    placed = prints.select("fingerprint", table.alias("t")).select("fingerprint", "t.*")
    shared = placed.groupBy("mask", "bucket").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    together = stored(placed.join(shared.select("mask", "bucket"), ["mask", "bucket"]), "shared-buckets")
    # Two values within the radius share a neighbour: half of the differing bits away from each.
    free = [[0, *(_signed(1 << b) for b in range(BITS) if not m >> b & 1)] for m in masks]
    flips = F.element_at(F.array(*[F.array(*map(F.lit, f)) for f in free]), F.col("mask") + 1)
    near = together.select("fingerprint", F.explode(flips).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")).distinct()
    groups = near.groupBy("near").agg(F.min("fingerprint").alias("b"), F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    links = groups.select(F.explode("all").alias("a"), "b").where("a != b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id reachable over links.  Letters A-Z count
    as lower case.  A null or empty text has fingerprint 0, like any other text
    of that fingerprint.  Only ``doc_id`` and ``text`` are read.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    members = stored(members, "fingerprint-components")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(members.join(names, "component").select("fingerprint", "component_id"), "named-components")
    return prints.join(join_side(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are one document, of which one row stays.  Rows
    without an id can't be told apart and all stay.  All columns are kept.
    """
    groups = stored(near_duplicate_groups(documents, shingle_words, radius), "near-duplicates")
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min(F.col("component_id") < F.col("doc_id")).alias("copy")
    )
    odd = stored(ids.where("copy or rows > 1"), "dropped-documents")
    once = documents.join(join_side(odd.select("doc_id")), "doc_id", "left_anti").select(documents.columns)
    repeated = documents.join(join_side(odd.where("not copy").select("doc_id")), "doc_id", "left_semi").select(documents.columns)
    return once.unionByName(repeated.dropDuplicates(["doc_id"]))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

"""Removal of long byte strings that occur more than once in the corpus.

Texts are cut into runs of windows that share an anchor.  Equal runs collapse
to one form, and the forms of an anchor go into one enhanced suffix array,
whose common-prefix intervals give the maximal repeats with all occurrences.
The forms of an anchor that has very many are split into smaller groups first,
by more of the bytes around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.repeats import KEY, covered, keyed_texts, merged, scan_runs, span_arrays, with_likely_repeated_anchor, with_spans
from tripflow.llm.storage import join_side, read_table, stored
from tripflow.llm.suffix_tree import maximal_repeats
from tripflow.llm.textscan import SpanHashes, TextSlice, anchored_runs

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
#: Most forms of one anchor that one suffix array takes, and forms per array.
FORMS_PER_ANCHOR = 2_000
FORMS_PER_ARRAY = 2_500
OCCURRENCE_SCHEMA = "id long, version long, start int, repeat long, length int"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _forms_with_bytes(texts: DataFrame, window: int) -> DataFrame:
    """Cut the listed runs out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, (start, count, anchor) = span_arrays(batch["spans"])
            texts = batch["text"].cast(pa.binary())
            pieces, at = [], -1
            for r, s, e in zip(row.tolist(), start.tolist(), (start + count + window - 1).tolist()):
                if r != at:
                    text, at = texts[r].as_py(), r
                pieces.append(text[s:e])
            ids, versions = (batch[c].to_numpy(zero_copy_only=False)[row] for c in KEY)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, versions, start, anchor)] + [pa.array(pieces, pa.binary())], names=[*KEY, "start", "anchor", "piece"])

    return texts.select(*KEY, "text", "spans").mapInArrow(cut, "id long, version long, start int, anchor long, piece binary")


def _repeats_by_suffix_array(forms: DataFrame, arrays: int, window: int) -> DataFrame:
    def search(group: pa.Table) -> pa.Table:
        found = maximal_repeats(group["piece"].to_pylist(), window)
        ids, versions, start = (group[c].to_numpy()[found.row] for c in (*KEY, "start"))
        columns = [ids, versions, (start + found.offset).astype(np.int32), found.group, found.length.astype(np.int32)]
        return pa.table([pa.array(c) for c in columns], names=[*KEY, "start", "repeat", "length"])

    spread = forms.withColumn("array", F.pmod("anchor", F.lit(arrays)))
    return spread.groupBy("array").applyInArrow(search, OCCURRENCE_SCHEMA)


def _narrowed(forms: DataFrame, window: int) -> DataFrame:
    """Split each group of forms in two by what else their windows have in common.

    All windows of a group hold its ``core``.  A longer one has at least half of
    the other bytes before the core or at least half after it, so two equal
    windows meet again under one of two longer cores.  A form keeps just the
    windows that hold the longer core, so each of its windows is in one group.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                begin, end, size = row["core_at"], row["core_at"] + len(row["core"]), len(row["piece"])
                half = (window - len(row["core"]) + 1) // 2
                for first, last in ((begin - half, end), (begin, end + window - len(row["core"]) - half + 1)):
                    if first >= 0 and last <= size:
                        cut = max(0, last - window)
                        piece = row["piece"][cut : first + window]
                        rows.append(row | {"start": row["start"] + cut, "piece": piece, "core_at": first - cut, "core": row["piece"][first:last]})
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return forms.mapInArrow(split, forms.schema)


def _with_core(forms: DataFrame, window: int) -> DataFrame:
    """Add the forms' anchor bytes and where they stand."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, cores = [], []
            for anchor, piece in zip(batch["anchor"].to_pylist(), batch["piece"].to_pylist()):
                data = np.frombuffer(piece, dtype=np.uint8)
                grams = SpanHashes(TextSlice(0, data, np.array([0, len(data)])).byte_values()).all_of(ANCHOR_BYTES)
                # The last one that the first window holds is the one that all windows share.
                places.append(int(np.flatnonzero(grams[: window - ANCHOR_BYTES + 1].view(np.int64) == anchor)[-1]))
                cores.append(piece[places[-1] : places[-1] + ANCHOR_BYTES])
            own = [batch[c] for c in (*KEY, "start", "piece")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(places, pa.int32()), pa.array(cores, pa.binary())], names=[*KEY, "start", "piece", "core_at", "core"])

    return forms.mapInArrow(find, "id long, version long, start int, piece binary, core_at int, core binary")


def _repeats_of_crowded(forms: DataFrame, window: int) -> DataFrame:
    """Repeats among forms whose anchor has too many of them for one suffix array.

    Their groups are split until they are small.  Forms get shorter on the way,
    and those that have become equal are repeats as they stand: one of them goes
    on for all.  So near copies of a text soon leave few forms, and at the latest
    one for each core when that is a whole window.
    """
    # Written first, as two Python steps in one task would need two workers for it.
    crowded, found = stored(_with_core(forms, window), "forms-with-core"), None
    form = ["core", "core_at", "piece"]
    while True:
        crowded = stored(_narrowed(crowded, window), "narrowed-forms")
        distinct = crowded.groupBy(*form).agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "start")).alias("first"))
        distinct = stored(distinct, "distinct-forms")
        copied = distinct.where("copies > 1").select(*form)
        repeats = crowded.join(copied, form, "left_semi").select(*KEY, "start", F.xxhash64("piece").alias("repeat"), F.length("piece").alias("length"))
        sizes = stored(distinct.groupBy("core").agg(F.count("*").alias("forms")).where("forms > 1"), "narrowed-groups")
        few, many = sizes.where(F.col("forms") <= FORMS_PER_ANCHOR).select("core"), sizes.where(F.col("forms") > FORMS_PER_ANCHOR).select("core")
        pieces = distinct.join(join_side(few, F.lit(8)), "core", "left_semi").select("first.*", F.xxhash64("core").alias("anchor"), "piece")
        pieces = stored(pieces, "narrowed-pieces")
        repeats = repeats.unionByName(_repeats_by_suffix_array(pieces, max(1, pieces.count() // FORMS_PER_ARRAY), window))
        found = repeats if found is None else found.unionByName(repeats)
        left = distinct.join(join_side(many, F.lit(8)), "core", "left_semi").select("first.*", "piece", "core_at", "core")
        crowded = stored(left, "crowded-forms")
        if crowded.isEmpty():
            return found


def repeat_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Occurrences (id, version, start, repeat, length) that cover all repeated windows.

    Rows with the same ``repeat`` hold the same bytes.  A repeat that spans
    several anchors appears as several overlapping ones.
    """
    runs = stored(scan_runs(texts, lambda part: (anchored_runs(part.byte_values(), part.bounds, window, ANCHOR_BYTES), {})), "byte-runs")
    runs = with_likely_repeated_anchor(runs)
    forms = runs.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "start", "count")).alias("first"))
    forms = stored(forms, "byte-run-forms")
    copied = forms.where("copies > 1").select("anchor", "digest")
    whole = runs.join(copied, ["anchor", "digest"]).select(*KEY, "start", F.col("digest").alias("repeat"), (F.col("count") + window - 1).alias("length"))

    anchors = stored(forms.groupBy("anchor").agg(F.count("*").alias("forms")).where("forms > 1"), "differing-anchors")
    differing = forms.join(join_side(anchors), "anchor").select("first.*", "anchor")
    crowded = anchors.where(F.col("forms") > FORMS_PER_ANCHOR).select("anchor")
    pieces = stored(_forms_with_bytes(with_spans(texts, differing, "inner"), window), "differing-runs")
    arrays = max(1, pieces.count() // FORMS_PER_ARRAY)
    few = _repeats_by_suffix_array(pieces.join(join_side(crowded), "anchor", "left_anti"), arrays, window)
    found = whole.unionByName(few)
    if crowded.isEmpty():
        return found
    return found.unionByName(_repeats_of_crowded(pieces.join(join_side(crowded), "anchor", "left_semi"), window))


def remove_repeats(documents: DataFrame, window: int = REPEAT_BYTES) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that starts anywhere else too.

    All occurrences go, the first one included.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept (the remaining bytes) and
    their SHA-256, one row per input row.  A null text is empty; strings never
    cross texts.  Only ``doc_id`` and ``text`` are read.
    """
    texts = keyed_texts(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, (start, length) = span_arrays(batch["spans"])
            first = np.searchsorted(row, np.arange(len(batch) + 1))
            sizes, removed, runs, digests, rest = [], [], [], [], []
            for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                kept, spans = text, 0
                if first[k] < first[k + 1]:
                    of = slice(first[k], first[k + 1])
                    gone = covered(len(text), start[of], start[of] + length[of])
                    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                for out, value in zip((sizes, removed, runs, digests, rest), (len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept)):
                    out.append(value)
            columns = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)] + [pa.array(digests, pa.string()), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = merged(repeat_occurrences(texts, window).select(*KEY, "start", "length"))
    return with_spans(texts, found, "left").select("doc_id", "text", "spans").mapInArrow(cut, RESULT_SCHEMA)


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte strings of 200 bytes or more that repeat, removed from every document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")

"""Removal of word passages that an earlier document already holds.

Passages are found by level-wise doubling: windows of a quarter of the length are
compared first, those that occur again are extended to over half of it, and what
still occurs again to the full length.  The shortest windows are compared at
anchors alone, places that the words around them choose, so equal passages are
always compared at equal places and the first level moves one row for every
twenty words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.repeats import KEY, covered, keyed_texts, merged, scan_runs, span_arrays, with_repeated_anchor, with_spans
from tripflow.llm.storage import join_side, read_table, stored
from tripflow.llm.textscan import Runs, SpanHashes, TextSlice, anchored_runs, mixed, text_slices, words_of

PASSAGE_WORDS = 50
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _word_runs(part: TextSlice, window: int) -> tuple[Runs, dict[str, pa.Array]]:
    """Runs around anchors of a quarter of the window, and hashes of the anchors with the words next to them.

    A window has at least half of its other words before the anchor or at least
    half after it, so equal windows agree in one of the two longer spans.
    """
    words = words_of(part)
    hashes, gram = words.hashes(part), max(1, window // 4)
    runs = anchored_runs(hashes, words.bounds, window, gram)
    half, spans = (window - gram + 1) // 2, SpanHashes(hashes)

    def around(before: int, after: int) -> pa.Array:
        start, end = runs.place - before, runs.place + gram + after
        outside = (start < words.bounds[runs.row]) | (end > words.bounds[runs.row + 1])
        values = spans.of(np.where(outside, 0, start), np.where(outside, 0, end)).view(np.int64)
        return pa.array(values, mask=outside)

    return runs, {"before": around(half, 0), "after": around(0, half)}


def _full_windows(texts: DataFrame, window: int) -> DataFrame:
    """Two hashes, 128 bits in all, of every full-length window of the runs that ``texts`` carries."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch[c].to_numpy(zero_copy_only=False) for c in KEY)
            for part in text_slices(batch["text"]):
                words = words_of(part)
                rows = len(part.bounds) - 1
                row, (start, count) = span_arrays(batch["spans"].slice(part.first_row, rows))
                hashes = words.hashes(part)
                spans, others = SpanHashes(hashes), SpanHashes(mixed(~hashes))
                at = np.repeat(words.bounds[row] + start - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                row = np.repeat(row, count)
                columns = [ids[row + part.first_row], versions[row + part.first_row], (at - words.bounds[row]).astype(np.int32), *(s.of(at, at + window).view(np.int64) for s in (spans, others))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*KEY, "start", "window", "check"])

    return texts.select(*KEY, "text", "spans").mapInArrow(extend, "id long, version long, start int, window long, check long")


def repeated_passages(texts: DataFrame, window: int) -> DataFrame:
    """Spans (id, version, start, length) that an earlier document holds as well."""
    runs = stored(scan_runs(texts, lambda part: _word_runs(part, window), ("before", "after")), "word-runs")
    runs = with_repeated_anchor(runs)
    # Equal runs collapse to one form; every later document loses the whole run.
    forms = stored(runs.groupBy("anchor", "digest").agg(F.min("id").alias("first_id")), "word-run-forms")
    anchors = stored(forms.groupBy("anchor").agg(F.count("*").alias("forms")), "word-anchors")
    placed = stored(runs.join(forms, ["anchor", "digest"]).join(join_side(anchors), "anchor").drop("digest"), "placed-word-runs")
    copies = placed.where("id > first_id").select(*KEY, "start", (F.col("count") + window - 1).alias("length"))
    # Runs that agree in their anchor alone are extended: first to over half a window, then window by window.
    partly = placed.where("id = first_id and forms > 1").select(*KEY, "start", F.col("count").alias("length"), F.explode(F.array("before", "after")).alias("longer"))
    partly = stored(partly.where("longer is not null"), "longer-spans")
    again = stored(partly.groupBy("longer").agg(F.count("*").alias("seen")).where("seen > 1").select("longer"), "repeated-spans")
    partly = partly.join(join_side(again), "longer", "left_semi").drop("longer").distinct()
    windows = stored(_full_windows(with_spans(texts, merged(partly), "inner"), window), "passage-windows")
    earliest = windows.groupBy("window", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    later = windows.join(earliest, ["window", "check"]).where("id > first_id").select(*KEY, "start", F.lit(window).alias("length"))
    return merged(copies.unionByName(later))


def remove_repeated_passages(documents: DataFrame, window: int = PASSAGE_WORDS) -> DataFrame:
    """Remove each word of a ``window``-word passage that starts in a document with a smaller id.

    Returns doc_id, n_words, n_removed, kept_text (the other words, joined by
    one space) and its SHA-256, one row per input row.  A null text is empty.
    Rows without an id count as later than all others.  Rows that share an id
    never remove each other's words.  Only ``doc_id`` and ``text`` are read.
    """
    texts = keyed_texts(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, (start, count) = span_arrays(batch["spans"])
            first = np.searchsorted(row, np.arange(len(batch) + 1))
            out = []
            for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                words = kept = text.split()
                if first[k] < first[k + 1]:
                    of = slice(first[k], first[k + 1])
                    gone = covered(len(words), start[of], start[of] + count[of])
                    kept = [w for w, g in zip(words, gone.tolist()) if not g]
                joined = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    marked = with_spans(texts, repeated_passages(texts, window), "left")
    return marked.select("doc_id", "text", "spans").mapInArrow(cut, RESULT_SCHEMA)


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of repeated 50-word passages removed from every document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")

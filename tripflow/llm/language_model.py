"""Log probability of texts under a bigram model held in a Bloom filter.

The filter stores each n-gram's count as a level of a fixed scale: an n-gram of
level q is entered q times, once for each level up to it, so its count is read
by probing one level after another.  Workers get the filter as a broadcast,
whose size has a limit: a larger filter goes out in several parts, one pass over
the texts for each.  Beside the model's score stands an exact unigram one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import read_table, stored
from tripflow.llm.textscan import mixed, text_slices, words_of

#: Filter bits that one pass over the texts broadcasts; more take more passes.
MAX_FILTER_BITS = 1 << 31
BITS_PER_ENTRY = 10
PROBES = 4
#: Weight of the bigram estimate against the unigram one.
BIGRAM_WEIGHT = 0.1
#: Words whose exact counts one pass over the texts broadcasts; more take more passes.
WORDS_PER_PASS = 10_000_000
#: Text from which one task merges n-gram counts.
BYTES_PER_BUCKET = 16 << 20
#: Ranges that such a merged one is cut into: rows of many megabytes would bloat the executors' heaps.
PIECES = 16
#: Tokens that a task counts at once before it passes their sums on.
TOKENS_PER_COUNT = 1_000_000
#: Text whose tokens are looked up at once: common ones are looked up once in it.
_SCORING_BYTES = 1 << 20
#: Text that is hashed at once; the arrays for it take some fifty times as much.
_HASHED_BYTES = 1 << 18
_END = np.uint64(0x9D39247E33776D41)  # the hash that stands for the end of a text
#: Counts that levels stand for: exact up to 5, then in steps of a quarter.
LEVELS = np.array([1, 2, 3, 4, 5, *np.unique(np.round(5 * 1.25 ** np.arange(1, 130)))])
#: What a level is read as: the middle, by ratio, of the counts that it stands for.
_MIDDLES = np.where(LEVELS < 5, LEVELS, np.sqrt(LEVELS * np.append(LEVELS[1:] - 1, LEVELS[-1])))
#: The counts by how many levels were found, from none on.
_READ_AS = np.concatenate(([0.0], _MIDDLES))


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token hashes and token bounds of several slices at a time; every text ends with an end token."""
    row, size, tokens, bounds = 0, 0, [], [0]
    for part in text_slices(batch["text"], lower=True, most=_HASHED_BYTES):
        if size and size + len(part.data) > _SCORING_BYTES:
            yield row, np.concatenate(tokens), np.array(bounds)
            row, size, tokens, bounds = part.first_row, 0, [], [0]
        words = words_of(part)
        tokens.append(np.insert(words.hashes(part), words.bounds[1:], _END))
        bounds += (words.bounds[1:] + np.arange(1, len(words.bounds)) + bounds[-1]).tolist()
        size += len(part.data)
    if tokens:
        yield row, np.concatenate(tokens), np.array(bounds)


def _token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of whole texts, about as many at a time as one count takes."""
    group, size = [], 0
    for batch in batches:
        for _, tokens, _ in _tokens(batch):
            group.append(tokens)
            size += len(tokens)
            if size >= TOKENS_PER_COUNT:
                yield np.concatenate(group)
                group, size = [], 0
    if group:
        yield np.concatenate(group)


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; those after an end token join two texts."""
    return mixed(tokens[:-1] * np.uint64(0xA24BAED4963EE407) + tokens[1:])


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of consecutive ranges of an array, without a copy of them."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _binary(values: np.ndarray) -> pa.Array:
    return _binaries(values, np.array([0, len(values)]))


def count_grams(texts: DataFrame, buckets: int) -> DataFrame:
    """Counts of all words (n = 1) and bigrams (n = 2), in ``buckets`` ranges of their hashes, a power of two from 2 * PIECES on.

    A row packs a range: ``grams`` holds sorted 64-bit hashes, ``counts`` their
    counts, ``bits`` the range's segment of the filter.  Tasks add up their own counts first, so common n-grams cost little.
    """
    merged = buckets // PIECES
    shift, fine_shift = (np.uint64(65 - count.bit_length()) for count in (merged, buckets))

    def packed(n: int, grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
        at = np.searchsorted(grams >> shift, np.arange(merged + 1))
        for b in range(merged):
            if at[b] < at[b + 1]:
                yield n, b, grams[at[b] : at[b + 1]].tobytes(), counts[at[b] : at[b + 1]].astype(np.uint32).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _token_groups(batches):
            for n, grams in ((1, tokens), (2, _bigrams(tokens)[tokens[:-1] != _END])):
                for row in packed(n, *np.unique(grams, return_counts=True)):
                    yield pa.RecordBatch.from_pylist([dict(zip(("n", "bucket", "grams", "counts"), row))], schema=schema)

    def merge(group: pa.Table) -> pa.Table:
        grams = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in group["grams"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group["counts"]])
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        counts = np.add.reduceat(counts, first, dtype=np.int64)
        entries = np.searchsorted(LEVELS, counts, side="right")
        grams = grams[first]
        bucket, start = np.unique(grams >> fine_shift, return_index=True)
        bounds = np.append(start, len(grams))
        sums = [np.diff(bounds), np.add.reduceat(counts, start), np.add.reduceat(entries, start)]
        bits = [_segment(grams[a:b], entries[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        columns = [np.full(len(bucket), group["n"][0].as_py()), bucket.astype(np.int64), _binaries(grams, bounds), _binaries(counts, bounds), *sums, bits]
        return pa.table([pa.array(c) for c in columns], names=["n", "bucket", "grams", "counts", "distinct", "total", "entries", "bits"])

    schema = pa.schema([("n", pa.int64()), ("bucket", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
    partial = texts.select("text").mapInArrow(count, "n long, bucket long, grams binary, counts binary")
    return partial.groupBy("n", "bucket").applyInArrow(merge, "n long, bucket long, grams binary, counts binary, distinct long, total long, entries long, bits binary")


def _place(grams: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """The bit of a segment that one probe reads for n-grams at a level."""
    salt = np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return ((mixed(grams + salt) >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)).astype(np.int64)


def _segment_bits(entries: int) -> int:
    return max(64, entries * BITS_PER_ENTRY // 8 * 8)


def _segment(grams: np.ndarray, top: np.ndarray) -> bytes:
    """The filter bits of a range of n-grams, each entered at the levels below its ``top``."""
    size = _segment_bits(int(top.sum()))
    marked = np.zeros(size, dtype=bool)
    for level in range(int(top.max(initial=0))):
        grams, top = grams[top > level], top[top > level]
        for probe in range(PROBES):
            marked[_place(grams, level, probe, size)] = True
    return np.packbits(marked, bitorder="little").tobytes()


def _segments(n: int, grams: np.ndarray, buckets: int) -> np.ndarray:
    """The filter segment of each n-gram: first those of all words, then those of all bigrams."""
    return (grams >> np.uint64(65 - buckets.bit_length())).astype(np.int64) + (n - 1) * buckets


@dataclass
class CountFilter:
    """A Bloom filter of n-gram levels, or a part of it, in one segment of bits for each range of hashes."""

    buckets: int
    first: int  # segment that the part starts with
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    def levels(self, n: int, grams: np.ndarray) -> np.ndarray:
        """How many levels are found of n-grams in this part, 0 for most that were never entered."""
        out, left = np.zeros(len(grams), np.uint8), np.arange(len(grams))
        segment = _segments(n, grams, self.buckets) - self.first
        for level in range(len(LEVELS)):
            for probe in range(PROBES):
                own = segment[left]
                at = self.starts[own] + _place(grams[left], level, probe, self.sizes[own])
                left = left[(self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)]
            if not len(left):
                break
            out[left] = level + 1
        return out

    def counts(self, n: int, grams: np.ndarray) -> np.ndarray:
        """Estimated counts, 0 for most n-grams that were never entered."""
        return _READ_AS[self.levels(n, grams)]


def filter_parts(counts: DataFrame, buckets: int) -> list[int]:
    """First segment of each part of the filter, none of which exceeds MAX_FILTER_BITS, and the end of the last."""
    entries = {(r.n - 1) * buckets + r.bucket: r.entries for r in counts.select("n", "bucket", "entries").collect()}
    parts, size = [0], 0
    for segment in range(2 * buckets):
        own = _segment_bits(entries.get(segment, 0))
        if size and size + own > MAX_FILTER_BITS:
            parts.append(segment)
            size = 0
        size += own
    return [*parts, 2 * buckets]


def build_filter(counts: DataFrame, buckets: int, first: int, end: int) -> CountFilter:
    """Join segments ``first`` to ``end`` - 1 of the filter, one for each range of hashes."""
    own = counts.where(((F.col("n") - 1) * buckets + F.col("bucket")).between(first, end - 1))
    entries = {(r.n - 1) * buckets + r.bucket: r.entries for r in own.select("n", "bucket", "entries").collect()}
    sizes = np.array([_segment_bits(entries.get(segment, 0)) for segment in range(first, end)])
    starts = np.cumsum(sizes) - sizes
    # About MAX_FILTER_BITS bits at most, whatever the corpus; they arrive a few segments at a time.
    bits = np.zeros(int(sizes.sum()) // 8, np.uint8)
    for row in own.select("n", "bucket", "bits").toLocalIterator():
        at = starts[(row.n - 1) * buckets + row.bucket - first] // 8
        bits[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return CountFilter(buckets, first, starts, sizes, bits)


def _exact_sums(tokens: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10(count + 1) of each token and whether it is among the words."""
    if not len(words):
        return np.zeros(len(tokens)), np.zeros(len(tokens))
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    known = words[at] == tokens
    return np.log10(np.where(known, counts[at], 0) + 1.0), known.astype(np.float64)


def _log_probabilities(count: np.ndarray, pairs: np.ndarray, has_context: np.ndarray, spread: float) -> np.ndarray:
    """log10 of each token's interpolated probability, from its count and that of the bigram it ends."""
    out = (count + 1) / spread
    before = count[:-1]
    # A bigram can't be more frequent than its words, which also catches most false hits.
    pairs = np.minimum(pairs, np.minimum(before, count[1:]))
    mixed_in = BIGRAM_WEIGHT * pairs / np.maximum(before, 1) + (1 - BIGRAM_WEIGHT) * out[1:]
    out[1:] = np.where(has_context & (before > 0), mixed_in, out[1:])
    return np.log10(out)


def _model_scores(tokens: np.ndarray, distinct: np.ndarray, where: np.ndarray, model: CountFilter, spread: float) -> np.ndarray:
    """log10 of each token's interpolated probability, all counts read from the whole filter."""
    count = model.counts(1, distinct)[where]
    has_context = tokens[:-1] != _END
    pairs = np.zeros(len(tokens) - 1)
    asked = np.flatnonzero(has_context & (count[:-1] > 0) & (count[1:] > 0))
    pairs[asked] = model.counts(2, _bigrams(tokens)[asked])
    return _log_probabilities(count, pairs, has_context, spread)


def _found_levels(texts: DataFrame, model: CountFilter, parts: list[int], k: int) -> DataFrame:
    """Levels of each text's n-grams that part ``k`` of the filter holds, and with part 0 the part of every n-gram.

    The n-grams of a text are each token and the bigram that it ends, in turn;
    the first token counts as one after an end.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        model = shared.value
        for batch in batches:
            for row, tokens, bounds in _tokens(batch):
                grams = np.stack((tokens, _bigrams(np.insert(tokens, 0, _END))), axis=1)
                segments = np.stack([_segments(n, grams[:, n - 1], model.buckets) for n in (1, 2)], axis=1)
                part = (np.searchsorted(parts, segments, side="right") - 1).astype(np.min_scalar_type(len(parts)))
                levels = np.zeros(grams.shape, np.uint8)
                for n in (1, 2):
                    own = part[:, n - 1] == k
                    distinct, where = np.unique(grams[own, n - 1], return_inverse=True)
                    levels[own, n - 1] = model.levels(n, distinct)[where]
                own = (part == k).ravel()
                count = len(bounds) - 1
                owners = pa.nulls(count, pa.binary()) if k else _binaries(part.ravel(), 2 * bounds)
                found = _binaries(levels.ravel()[own], np.concatenate(([0], np.cumsum(own)))[2 * bounds])
                ids = [batch[c].slice(row, count) for c in ("doc_id", "version")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(np.full(count, k)), found, owners], names=["doc_id", "version", "part", "levels", "owners"])

    found = stored(texts.mapInArrow(find, "doc_id long, version long, part long, levels binary, owners binary"), "found-levels")
    shared.destroy()
    return found


def _scores_by_parts(texts: DataFrame, counts: DataFrame, buckets: int, parts: list[int], spread: float) -> DataFrame:
    """The model's score of each distinct (doc_id, version), with one pass over the texts for each part of the filter."""
    found = None
    for k, (first, end) in enumerate(zip(parts, parts[1:])):
        levels = _found_levels(texts, build_filter(counts, buckets, first, end), parts, k)
        found = levels if found is None else found.unionByName(levels)
    # Copies of a text have the same levels, so the set holds one entry for each part.
    by_part = F.array_sort(F.collect_set(F.struct("part", "levels")))
    found = found.groupBy("doc_id", "version").agg(by_part["levels"].alias("levels"), F.first("owners", ignorenulls=True).alias("owners"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch["owners"].to_pylist()
            part = np.frombuffer(b"".join(owners), np.min_scalar_type(len(parts)))
            sizes = np.array([len(o) // part.itemsize for o in owners], np.int64)
            levels = np.zeros(len(part), np.uint8)
            in_parts = np.lexsort((part, np.repeat(np.arange(len(sizes)), sizes)))
            levels[in_parts] = np.frombuffer(b"".join(batch["levels"].flatten().to_pylist()), np.uint8)
            count, pairs = _READ_AS[levels.reshape(-1, 2)].T
            starts = (np.cumsum(sizes) - sizes) // 2
            has_context = np.ones(len(count), bool)
            has_context[starts] = False
            scores = np.add.reduceat(_log_probabilities(count, pairs[1:], has_context[1:], spread), starts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(scores)], names=["doc_id", "version", "score"])

    return found.mapInArrow(score, "doc_id long, version long, score double")


def _score_pass(texts: DataFrame, words: DataFrame, model: CountFilter | None, spread: float) -> DataFrame:
    """Sums over each text's tokens: exact ones for the given words, and the model's score if there is one."""
    rows = sorted(words.select("bucket", "grams", "counts").collect())
    hashes = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(r.grams, np.uint64) for r in rows]])
    counts = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(r.counts, np.int64) for r in rows]])
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    del rows
    shared = texts.sparkSession.sparkContext.broadcast((hashes, counts, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are used again: what counting has left would come on top of the filter.
        pa.default_memory_pool().release_unused()
        hashes, counts, model = shared.value
        names = ["doc_id", "version", "held_out", "n_tokens", "n_known", "logs", "score"]
        for batch in batches:
            for row, tokens, bounds in _tokens(batch):
                distinct, where = np.unique(tokens, return_inverse=True)
                logs, known = (x[where] for x in _exact_sums(distinct, hashes, counts))
                scores = np.zeros(len(tokens)) if model is None else _model_scores(tokens, distinct, where, model, spread)
                logs, known, scores = (np.add.reduceat(x, bounds[:-1]) for x in (logs, known, scores))
                own = [batch[c].slice(row, len(bounds) - 1) for c in names[:3]]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (np.diff(bounds), known.astype(np.int64), logs, scores))], names=names)

    schema = "doc_id long, version long, held_out boolean, n_tokens long, n_known long, logs double, score double"
    sums = stored(texts.mapInArrow(score, schema), "score-sums")
    shared.destroy()
    return sums


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with counts from the texts where ``held_out`` isn't true.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (exact unigram probability with one
    added to each count) and score (the bigram model's), both as log10, one row
    per input row.  A-Z count as lower case; a null text is empty.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = PIECES << max(1, (size // BYTES_PER_BUCKET).bit_length())
    counts = stored(count_grams(texts.where("not held_out"), buckets), "gram-counts")
    words = counts.where("n = 1")
    total, distinct = words.agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = total or 0, distinct or 0
    passes = -(-distinct // WORDS_PER_PASS) or 1
    spread = float(total + distinct + 1)
    parts = filter_parts(counts, buckets)
    whole = len(parts) == 2
    scores = None
    for k in range(passes):
        part = words.where(F.pmod("bucket", F.lit(passes)) == k)
        found = _score_pass(texts, part, build_filter(counts, buckets, *parts) if whole and not k else None, spread)
        if scores is None:
            scores = found
        else:  # The same text gets the same sums, wherever it stands.
            more = found.select("doc_id", "version", F.col("n_known").alias("more"), F.col("logs").alias("more_logs")).distinct()
            both = scores["doc_id"].eqNullSafe(more["doc_id"]) & (scores["version"] == more["version"])
            scores = scores.join(more, both).select(
                scores["doc_id"], scores["version"], "held_out", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"),
                (F.col("logs") + F.col("more_logs")).alias("logs"), "score",
            )
    if not whole:
        model = _scores_by_parts(texts, counts, buckets, parts, spread)
        both = scores["doc_id"].eqNullSafe(model["doc_id"]) & (scores["version"] == model["version"])
        scores = scores.join(model, both).select(scores["doc_id"], "held_out", "n_tokens", "n_known", "logs", model["score"])
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(spread))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by a hash of the id, is held out of the counts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)

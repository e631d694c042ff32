"""Documents that hold benchmark items, word for word or nearly.

Every window of a document that is as long as an item gets a SimHash
fingerprint.  Fingerprints are cut into blocks, and tables of the items' blocks
give all items within the bit distance.  The similarity of the word shingles
then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import join_side, read_table, stored
from tripflow.llm.textscan import LOOSE, SpanHashes, text_slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of texts as similar as that differ in 10 of 64 bits on average, hardly ever in 20.
RADIUS = 23
_BLOCKS = 8
#: Items compared in one pass over the documents; each pass broadcasts so many.
ITEMS_PER_PASS = 20_000
LEAK_SCHEMA = "doc_id long, version long, item_id long, start int, words int, similarity double"


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all shingles; a shorter text is one shingle."""
    return SpanHashes(words).all_of(min(SHINGLE_WORDS, max(1, len(words))))


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8")[:, 0]


def _votes(shingles: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return 2 * bits.astype(np.int32) - 1


class ItemIndex:
    """Items by length, with their fingerprints in multi-index block tables."""

    def __init__(self, items: list[tuple[int, str]]):
        near = np.array([[(a ^ b).bit_count() for b in range(256)] for a in range(256)]) <= RADIUS // _BLOCKS
        by_length = defaultdict(list)
        for item_id, text in items:
            for part in text_slices(pa.array([text], pa.string()), lower=True):
                if len(hashes := words_of(part, LOOSE).hashes(part)):
                    by_length[len(hashes)].append((item_id, _shingles(hashes)))
        self.by_length = {}
        for length, found in by_length.items():
            prints = np.array([_fingerprints(_votes(s).sum(axis=0, keepdims=True))[0] for _, s in found], dtype="<u8")
            blocks = prints.view(np.uint8).reshape(-1, _BLOCKS)
            # For each block and value, the items whose block is near to it.
            tables = [near[blocks[:, b]].T for b in range(_BLOCKS)]
            self.by_length[length] = ([i for i, _ in found], [Counter(s.tolist()) for _, s in found], prints, tables)
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *[s for found in by_length.values() for _, s in found]]))
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.shingles >> np.uint64(44)] = True

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        out = self.seen[shingles >> np.uint64(44)]
        maybe = shingles[out]
        out[out] = self.shingles[np.minimum(np.searchsorted(self.shingles, maybe), len(self.shingles) - 1)] == maybe
        return out

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Best window (item, start, words, similarity) for every item that a text holds."""
        best: dict[int, tuple[int, int, float]] = {}
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, (ids, counts, prints, tables) in self.by_length.items():
            window = min(length, len(words))
            size = min(SHINGLE_WORDS, window)
            if size not in known:
                shingles = SpanHashes(words).all_of(size)
                known[size] = shingles, np.concatenate(([0], np.cumsum(self.holds(shingles))))
            shingles, shared = known[size]
            width = window - size + 1
            # Similar texts share most shingles, so windows with fewer known ones can't match.
            start = np.flatnonzero(shared[width:] - shared[:-width] >= SIMILARITY * (length - min(SHINGLE_WORDS, length) + 1) - 1e-9)
            if not len(start):
                continue
            low, high = start[0], start[-1] + width
            votes = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_votes(shingles[low:high]), axis=0, dtype=np.int32)))
            own = _fingerprints(votes[start + width - low] - votes[start - low])
            blocks = own.view(np.uint8).reshape(-1, _BLOCKS)
            near = np.logical_or.reduce([tables[b][blocks[:, b]] for b in range(_BLOCKS)])
            for w, item in np.argwhere(near & (np.bitwise_count(own[:, None] ^ prints[None, :]) <= RADIUS)).tolist():
                mine = Counter(shingles[start[w] : start[w] + width].tolist())
                both = (mine & counts[item]).total()
                similarity = both / (mine.total() + counts[item].total() - both)
                if similarity >= SIMILARITY and similarity > best.get(ids[item], (0, 0, 0.0))[2]:
                    best[ids[item]] = (int(start[w]), window, similarity)
        for item_id, match in best.items():
            yield item_id, *match


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that one of its windows nearly equals.

    Returns doc_id, version (a hash of the text), item_id, start and words (of
    the best window) and similarity, the weighted Jaccard similarity of five-word
    shingles, 0.8 or more.  Case and punctuation don't count.  Null and empty
    texts match nothing.  Items of fewer than five words are one shingle.
    """
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct(), "items")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for block in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == block).collect()
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items = index.value
            for batch in batches:
                ids, versions, out = batch["doc_id"], batch["version"], []
                for part in text_slices(batch["text"], lower=True):
                    words = words_of(part, LOOSE)
                    hashes = words.hashes(part)
                    hits = np.zeros(len(hashes) + 1, dtype=bool)
                    for length in {min(SHINGLE_WORDS, n) for n in items.by_length}:
                        grams = SpanHashes(hashes).all_of(length)
                        hits[: len(grams)] |= items.holds(grams)
                    rows = np.unique(np.searchsorted(words.bounds, np.flatnonzero(hits), side="right") - 1)
                    for row in rows[rows < len(part.bounds) - 1].tolist():
                        at = part.first_row + row
                        for match in items.matches(hashes[words.bounds[row] : words.bounds[row + 1]]):
                            out.append((ids[at].as_py(), versions[at].as_py(), *match))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                columns = list(zip(*out)) or [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "version", "item_id", "start", "words", "similarity"])

        texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
        part = texts.mapInArrow(scan, LEAK_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every document that holds a benchmark item; all columns are kept."""
    leaks = stored(benchmark_leaks(documents, benchmark).select("version").distinct(), "leaking-texts")
    version = F.xxhash64(documents["text"]) == leaks["version"]
    return documents.join(join_side(leaks), version, "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    leaks = benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("version")

"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts with the bytes that followed them.
The longest context that a language knows predicts the next byte; if it never
saw that byte, it pays an escape and a shorter context predicts, without the
bytes already ruled out.  The language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import join_side, read_table, stored
from tripflow.llm.textscan import text_slices

#: Bytes that a context may have.
ORDER = 4
#: Characters of all training texts together, shared evenly by the languages.
TRAINING_CHARS = 4_000_000
_PIECE_CHARS = 1_000
UNDETERMINED = "und"
_BLOCK_BYTES = 1 << 17
_SLOTS = 22  # bits of the table of known grams
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def training_pieces(documents: DataFrame, chars: int = TRAINING_CHARS) -> DataFrame:
    """lang and text of a sample of pieces from all over the texts, about equally much per language.

    Documents without a language are left out.  Every language has its own
    share of the bound, so a rare one isn't crowded out by a common one.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = stored(known.groupBy("lang").agg(F.sum(F.length("text").cast("long")).alias("chars")), "language-sizes")
    share = chars / max(1, sizes.count())
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(_PIECE_CHARS))
    drawn = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 30)) < F.lit(share * (1 << 30)) / F.col("chars")
    placed = known.join(join_side(sizes), "lang").select("doc_id", "lang", "chars", "text", F.explode(starts).alias("start"))
    return placed.where(drawn).select("lang", F.substring("text", F.col("start"), F.lit(_PIECE_CHARS)).alias("text"))


def grams_of(part_bytes: np.ndarray, bounds: np.ndarray, order: int = ORDER) -> np.ndarray:
    """For each byte, the number made of the ``order`` bytes before it and itself; texts start after spaces."""
    n = len(part_bytes)
    first = np.repeat(bounds[:-1], np.diff(bounds))
    at = np.arange(n)
    grams = part_bytes.astype(np.uint64)
    for back in range(1, order + 1):
        before = np.full(n, 0x20, dtype=np.uint8)
        inside = at[back:] - back >= first[back:]
        before[back:][inside] = part_bytes[: n - back][inside] if back < n else before[back:][inside]
        grams |= before.astype(np.uint64) << np.uint64(8 * back)
    return grams


def gram_counts(pieces: DataFrame) -> DataFrame:
    """How often each language has each gram (lang, gram, count)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].cast(pa.string()).dictionary_encode()
            codes = langs.indices.to_numpy()
            for part in text_slices(batch["text"], lower=True):
                own = codes[part.first_row : part.first_row + len(part.bounds) - 1]
                keys = np.repeat(own.astype(np.uint64), np.diff(part.bounds)) << np.uint64(40) | grams_of(part.data, part.bounds)
                keys, counts = np.unique(keys, return_counts=True)
                names = langs.dictionary.take(pa.array((keys >> np.uint64(40)).astype(np.int64)))
                grams = pa.array((keys & np.uint64((1 << 40) - 1)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([names, grams, pa.array(counts.astype(np.int64))], names=["lang", "gram", "count"])

    counted = pieces.mapInArrow(scan, "lang string, gram long, count long")
    return counted.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _rows(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted key in sorted ``keys``; the row after the last one if absent."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, len(keys))


@dataclass
class _Level:
    """Contexts of one length and the grams that continue them, for all languages side by side.

    ``total`` and ``kinds`` count the bytes after a context and how many differ.
    ``rest`` and ``rest_kinds`` count those after the next shorter context
    without the bytes that follow this one.  The last row stands for unknown keys.
    """

    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    rest: np.ndarray
    rest_kinds: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTrees:
    """Code lengths of bytes under each language's frozen counts."""

    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        """``langs`` are the names, ``grams`` and ``counts`` the full grams per language (columns)."""
        self.langs = langs
        self.levels: list[_Level] = []
        size = len(langs)
        known = [(grams, counts)]
        for order in range(ORDER - 1, -1, -1):
            keys, row = np.unique(known[-1][0] & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            summed = np.zeros((len(keys), size), dtype=np.int64)
            np.add.at(summed, row, known[-1][1])
            known.append((keys, summed))
        shorter = None
        for keys, found in reversed(known):
            contexts, row = np.unique(keys >> np.uint64(8), return_inverse=True)
            order = len(self.levels)
            total, kinds, rest, rest_kinds = (np.zeros((len(contexts) + 1, size)) for _ in range(4))
            np.add.at(total, row, found)
            np.add.at(kinds, row, found > 0)
            if shorter is None:
                rest_kinds[:-1] = 256 - kinds[:-1]
            else:
                above = _rows(shorter.contexts, contexts & np.uint64((1 << 8 * (order - 1)) - 1))
                gram = _rows(shorter.grams, keys & np.uint64((1 << 8 * order) - 1))
                ruled_out = np.zeros_like(total)
                np.add.at(ruled_out, row, np.where(found > 0, shorter.counts[gram], 0))
                rest[:-1] = shorter.total[above] - ruled_out[:-1]
                rest_kinds[:-1] = shorter.kinds[above] - kinds[:-1]
            shorter = _Level(contexts, total, kinds, rest, rest_kinds, keys, np.vstack((found, np.zeros((1, size), dtype=np.int64))))
            self.levels.append(shorter)
        self._grams = grams
        self._bits = np.vstack((self.code_lengths(grams), np.zeros((1, size)))).astype(np.float32)
        # Grams that share a slot with another one are looked up the long way.
        self._slots = np.full(1 << _SLOTS, len(grams), dtype=np.int32)
        self._slots[self._slot(grams)] = np.arange(len(grams))
        self._keys = np.append(grams, np.uint64(1 << 63))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - _SLOTS)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each gram, after the others."""
        shape = (len(grams), len(self.langs))
        bits, done, entered = np.zeros(shape), np.zeros(shape, dtype=bool), np.zeros(shape, dtype=bool)
        total, kinds = np.zeros(shape), np.zeros(shape)
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            tail = grams & np.uint64((1 << 8 * (order + 1)) - 1)
            context = _rows(level.contexts, tail >> np.uint64(8))
            count = level.counts[_rows(level.grams, tail)]
            # After an escape only the bytes that the longer context didn't have are possible.
            total = np.where(entered, total, level.total[context])
            kinds = np.where(entered, kinds, level.kinds[context])
            all_cases = total + kinds
            hit = ~done & (count > 0)
            escape = ~done & (count == 0) & (kinds > 0)
            bits[hit] += np.log2(all_cases[hit] / count[hit])
            bits[escape] += np.log2(all_cases[escape] / kinds[escape])
            done |= hit
            seen = level.total[context] > 0
            entered |= seen
            total = np.where(seen, level.rest[context], total)
            kinds = np.where(seen, level.rest_kinds[context], kinds)
        # Bytes that a language never saw are equally likely.
        left = np.where(self.levels[0].total[0] > 0, self.levels[0].rest_kinds[0], 256)
        return bits + np.where(done, 0, np.log2(np.maximum(left, 1)))

    def bits_of(self, part_bytes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each language (columns) needs for each text (rows), a block of bytes at a time."""
        needed = np.zeros((len(bounds) - 1, len(self.langs)))
        for begin in range(0, len(part_bytes), _BLOCK_BYTES):
            end, ahead = min(len(part_bytes), begin + _BLOCK_BYTES), min(begin, ORDER)
            own = np.clip(bounds - begin + ahead, 0, end - begin + ahead)
            grams = grams_of(part_bytes[begin - ahead : end], own)[ahead:]
            own = np.maximum(own - ahead, 0)
            row = self._slots[self._slot(grams)]
            known = self._keys[row] == grams
            bits = self._bits[np.where(known, row, len(self._grams))]
            if not known.all():
                missing, at = np.unique(grams[~known], return_inverse=True)
                bits[~known] = self.code_lengths(missing)[at]
            sums = np.zeros((len(grams) + 1, len(self.langs)))
            np.cumsum(bits, axis=0, out=sums[1:], dtype=np.float64)
            needed += sums[own[1:]] - sums[own[:-1]]
        return needed


def train_language_model(documents: DataFrame, chars: int = TRAINING_CHARS) -> ContextTrees | None:
    """Context trees of every language in ``lang``, or None if no text has one.

    The trees come from at most about ``chars`` characters, so their size is
    bounded however many documents there are.
    """
    found = gram_counts(training_pieces(documents, chars)).toArrow()
    if not len(found):
        return None
    names = found["lang"].to_numpy().astype(str)
    langs, column = np.unique(names, return_inverse=True)
    grams, row = np.unique(found["gram"].to_numpy().astype(np.uint64), return_inverse=True)
    counts = np.zeros((len(grams), len(langs)), dtype=np.int64)
    counts[row, column] = found["count"].to_numpy()
    return ContextTrees(langs, grams, counts)


def predict_language(documents: DataFrame, model: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score of every row, from its whole text alone.

    The score is the language's probability if all were equally likely before.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model.  Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for part in text_slices(batch["text"], lower=True) if trees else ():
                bits = trees.bits_of(part.data, part.bounds)
                own = slice(part.first_row, part.first_row + len(bits))
                best[own] = bits.argmin(axis=1)
                score[own] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            absent = ~batch["letters"].to_numpy(zero_copy_only=False) | (best < 0)
            names = [UNDETERMINED if gone else str(trees.langs[k]) for k, gone in zip(best.tolist(), absent.tolist())]
            columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(absent, 0.0, score))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    return predict_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

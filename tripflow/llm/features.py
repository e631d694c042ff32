"""Binary features of documents for the classifiers: from the text, and from the metadata."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from tripflow.llm.textscan import LOOSE, TextSlice, words_of

WORD_BUCKETS = 1 << 17
_SHAPES, _BINS = 4, 16
TEXT_FEATURES = WORD_BUCKETS + _SHAPES * _BINS
METADATA = ("source", "lang")
_VALUE_BUCKETS = 1 << 10
METADATA_FEATURES = len(METADATA) * _VALUE_BUCKETS + _BINS


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Ratios in steps that are fine near 0."""
    return np.minimum(_BINS - 1, np.sqrt(part / np.maximum(whole, 1)) * _BINS).astype(np.int64)


def text_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and number of each feature of a slice's texts, sorted, and the texts' word counts.

    Features are the distinct words, by hash, and the text's shape: shares of
    symbols, of distinct words and of long words, and the length in words.
    """
    words = words_of(part)
    n = len(part.bounds) - 1
    counts = np.diff(words.bounds)
    row = np.repeat(np.arange(n), counts)
    loose = words_of(part, LOOSE)
    names = np.repeat(np.arange(n), np.diff(loose.bounds)) * WORD_BUCKETS + (loose.hashes(part) >> np.uint64(64 - 17)).astype(np.int64)
    names = np.unique(names)
    symbols = np.concatenate(([0], np.cumsum(LOOSE[part.data])))[part.bounds]
    distinct = np.bincount(names // WORD_BUCKETS, minlength=n)
    long = np.bincount(row, weights=words.end - words.start > 20, minlength=n)
    spaces = np.maximum(counts - 1, 0)
    shapes = [
        _shares(np.maximum(np.diff(symbols) - spaces, 0), np.diff(part.bounds)),
        _shares(distinct, np.diff(loose.bounds)),
        _shares(long, counts),
        np.minimum(_BINS - 1, np.log2(counts + 1)).astype(np.int64),
    ]
    shape = np.stack([WORD_BUCKETS + k * _BINS + s for k, s in enumerate(shapes)], axis=1).ravel()
    rows = np.concatenate((names // WORD_BUCKETS, np.repeat(np.arange(n), _SHAPES)))
    features = np.concatenate((names % WORD_BUCKETS, shape))
    order = np.lexsort((features, rows))
    return rows[order], features[order], counts


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Feature numbers of each row: source, language and length in characters."""
    columns = []
    for k, name in enumerate(METADATA):
        values = batch[name].cast(pa.string()).fill_null("").dictionary_encode()
        codes = [k * _VALUE_BUCKETS + zlib.crc32(v.encode()) % _VALUE_BUCKETS for v in values.dictionary.to_pylist()]
        columns.append(np.array(codes, dtype=np.int64)[values.indices.to_numpy()])
    length = np.maximum(batch["n_chars"].cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0)
    columns.append(len(METADATA) * _VALUE_BUCKETS + np.minimum(_BINS - 1, np.log2(length + 1) / 1.5).astype(np.int64))
    return np.stack(columns, axis=1)


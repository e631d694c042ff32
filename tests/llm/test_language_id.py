"""Language identification: exact code lengths on small trees, accuracy on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripflow.llm.language_id import ORDER, document_languages, predict_language, train_language_model
from tripflow.llm.storage import read_table


def plain_bits(training, text):
    """Code length of a text after counting the contexts of the training texts, byte by byte."""
    after = defaultdict(Counter)
    for piece in training:
        data = b" " * ORDER + piece.encode()
        for at in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                after[data[at - order : at]][data[at]] += 1
    data, bits = b" " * ORDER + text.encode(), 0.0
    for at in range(ORDER, len(data)):
        ruled_out = set()
        for order in range(ORDER, -1, -1):
            seen = after.get(data[at - order : at])
            if seen is None:
                continue
            left = {k: n for k, n in seen.items() if k not in ruled_out}
            cases = sum(left.values()) + len(left)
            if data[at] in left:
                bits += math.log2(cases / left[data[at]])
                break
            if left:
                bits += math.log2(cases / len(left))
            ruled_out |= set(seen)
        else:
            bits += math.log2(256 - len(ruled_out))
    return bits


def test_code_lengths(spark, monkeypatch):
    training = {"en": ["the cat sat on the mat", "then she ran"], "fr": ["le chat est là", "elle a été là"]}
    rows = [(n, text, lang) for n, (lang, text) in enumerate((lang, t) for lang, texts in training.items() for t in texts)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the chat", "", "là là", "zzz\x00", "a"]
    data = [t.encode() for t in texts]
    bits = model.bits_of(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
    expected = [[plain_bits(training[lang], t) for lang in model.langs] for t in texts]
    assert np.allclose(bits, expected, atol=1e-3)
    monkeypatch.setattr("tripflow.llm.language_id._BLOCK_BYTES", 3)
    in_blocks = model.bits_of(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
    assert np.allclose(in_blocks, bits)


def test_odd_rows(spark):
    rows = [
        (1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (2, "le chat et le chien", "fr"), (3, None, "en"),
        (4, "", "fr"), (5, "123 !?", "en"), (None, "the dog", None), (6, "the cat and " * 300_000, None), (7, "é", "fr"),
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, letters int")
    found = [tuple(r) for r in predict_language(table, train_language_model(table)).collect()]
    names = Counter((doc_id, lang) for doc_id, lang, _ in found)
    assert names == Counter({(1, "en"): 1, (2, "fr"): 2, (3, "und"): 1, (4, "und"): 1, (5, "und"): 1, (None, "en"): 1, (6, "en"): 1, (7, "fr"): 1})
    assert all(0 <= score <= 1 for *_, score in found)
    unlabelled = table.where("lang is null")
    assert train_language_model(unlabelled) is None
    assert {r.lang_pred for r in predict_language(unlabelled, None).collect()} == {"und"}
    assert predict_language(table.limit(0), None).count() == 0


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_held_out_accuracy(spark, folder, request):
    folder = request.getfixturevalue(folder)
    truth = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).where("held_out and lang_pred != 'und'").join(truth, "doc_id").where("lang is not null").collect()
    wrong = [(r.doc_id, r.lang, r.lang_pred, r.text[:60]) for r in rows if r.lang != r.lang_pred]
    assert len(rows) > 100
    assert len(wrong) <= 0.02 * len(rows), wrong

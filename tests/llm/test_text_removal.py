"""Repeated passages and byte strings against brute force, on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from tripflow.llm import repeat_removal
from tripflow.llm.passage_dedup import remove_repeated_passages
from tripflow.llm.repeat_removal import remove_repeats
from tripflow.llm.suffix_tree import maximal_repeats


def made_up_rows() -> list[tuple]:
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(pick.choices(words, k=60))
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 200))) for _ in range(30)]
    texts += [f"{t} {passage}\n{t[:80]}" for t in texts[:12]] + [texts[2], texts[2], "ab" * 300, "é" * 150, "", None]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], None), (5, texts[6], None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), "doc_id long, text string, start string").repartition(3)


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_passages_of_earlier_documents_go(documents):
    window, rows = 10, [(i, (t or "").encode().split()) for i, t, _ in made_up_rows()]
    last = 1 << 63
    first: dict[tuple, int] = {}
    for i, words in rows:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = []
    for i, words in rows:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (last if i is None else i):
                gone.update(range(k, k + window))
        expected.append((i, len(words), len(gone), _digest(b" ".join(w for k, w in enumerate(words) if k not in gone))))
    found = remove_repeated_passages(documents, window).drop("kept_text").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


@pytest.mark.parametrize("forms_per_anchor", [2_000, 1])
def test_all_repeated_bytes_go(documents, monkeypatch, forms_per_anchor):
    monkeypatch.setattr(repeat_removal, "FORMS_PER_ANCHOR", forms_per_anchor)
    window, rows = 50, [(i, (t or "").encode()) for i, t, _ in made_up_rows()]
    seen = Counter(t[k : k + window] for _, t in rows for k in range(len(t) - window + 1))
    expected = []
    for i, text in rows:
        gone = bytearray(b"0" * len(text))
        for k in range(len(text) - window + 1):
            if seen[text[k : k + window]] > 1:
                gone[k : k + window] = b"1" * window
        kept = bytes(b for b, g in zip(text, gone) if g == 48)
        expected.append((i, len(text), gone.count(b"1"), len(gone.replace(b"0", b" ").split()), _digest(kept)))
    found = remove_repeats(documents, window).drop("kept").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_texts_that_share_less_than_a_window_stay_whole(spark, monkeypatch):
    """The first of each three made-up texts shares one end of a string with the second, the other with the third."""
    monkeypatch.setattr(repeat_removal, "FORMS_PER_ANCHOR", 2)
    pick = random.Random(5)
    letters = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts = []
    for _ in range(60):
        left, core, right = letters(12), letters(34), letters(12)
        for before, after in ((left, right), (left, letters(12)), (letters(12), right)):
            texts.append(letters(60) + before + core + after + letters(60))
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50)
    assert found.where("n_removed > 0").count() == 0


def test_repeats_list_all_occurrences():
    found = maximal_repeats([b"xxabcdefgh--", b"yyabcdefgh", b"zabcdefghi", b"other text"], 5)
    occurrences = {(r, o, n) for r, o, n in zip(found.row.tolist(), found.offset.tolist(), found.length.tolist())}
    assert {(0, 2, 8), (1, 2, 8), (2, 1, 8)} <= occurrences
    assert len(set(found.group[found.length == 8].tolist())) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeats(empty).count() == 0

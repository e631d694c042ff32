"""Near duplicates, benchmark items, quality, scores, mixing and shards on small made-up documents."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripflow.llm import language_model, quality_cotraining
from tripflow.llm.decontamination import benchmark_leaks, drop_contaminated
from tripflow.llm.hilbert_shards import hilbert_index, shard_rows
from tripflow.llm.language_model import score_documents
from tripflow.llm.quality_cotraining import keep_good, score_quality
from tripflow.llm.simhash_dedup import covering_masks, drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash
from tripflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def made_up_rows(count: int = 120) -> list[tuple]:
    pick = random.Random(5)
    words = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(count):
        text = " ".join(pick.choices(words, k=pick.randint(5, 60)))
        rows.append((k, text + " rude" * (k % 4 == 0), "en", "big" if k % 3 else "small", len(text), "clash"))
    odd = [(count, None, None, None, None, None), (count + 1, "", "en", "big", 0, None), (None, "no id", None, "big", 5, None)]
    return rows + odd + [rows[1], rows[2], (count + 2, rows[1][1].upper(), "en", "big", 9, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_close_pair_agrees_under_a_mask():
    masks = covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_links_connect_exactly_the_close_fingerprints(spark):
    pick = random.Random(1)
    values = {pick.getrandbits(63) for _ in range(5)}
    for v in list(values):
        for _ in range(30):
            v ^= 1 << pick.randrange(63) | 1 << pick.randrange(63)
            values.add(v)
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert all(found.get(v, v) == find(v) for v in values)


def test_near_duplicates_keep_one_document(documents, empty):
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(documents).collect()}
    assert groups[122] == 1 and groups[121] == 120
    assert simhash(b"") == 0
    kept = [r.doc_id for r in drop_near_duplicates(documents).collect()]
    assert kept.count(1) == 1 and 122 not in kept and None in kept
    assert drop_near_duplicates(empty).count() == 0


def test_benchmark_items_are_found_despite_case_and_punctuation(spark, documents, empty):
    item = " ".join(f"item{k}" for k in range(30))
    rows = [(1000, f"before it {item.upper().replace(' ', ', ')}; after", None, None, None, None), (1001, item[: len(item) // 2], None, None, None, None)]
    texts = documents.unionByName(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.start) for r in benchmark_leaks(texts, benchmark).collect()] == [(1000, 7, 2)]
    assert drop_contaminated(texts, benchmark).count() == texts.count() - 1
    assert benchmark_leaks(texts, benchmark.limit(0)).count() == 0
    assert drop_contaminated(empty, benchmark).count() == 0


def test_rude_documents_are_rejected(spark, empty):
    rows = [r for r in made_up_rows(1200) if r[0] is not None]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(0, 1200) if k % 5] + [(3, None, None)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.accepted for r in score_quality(documents, labels).collect()}
    held = [k for k in range(0, 1200, 5)]
    assert sum(scores[k] == bool(k % 4) for k in held) > 0.95 * len(held)
    assert keep_good(documents, labels).columns == documents.columns
    assert keep_good(documents, labels.limit(0)).count() == len(rows)
    assert keep_good(empty, labels).count() == 0


def test_few_labels_among_many_documents_still_teach(spark, monkeypatch):
    monkeypatch.setattr(quality_cotraining, "LABELLED_DOCUMENTS", 100)
    monkeypatch.setattr(quality_cotraining, "UNLABELLED_DOCUMENTS", 100)
    rows = [(k, f"a calm text {k}" if k % 2 else f"you rude fool {k}", "en", "web", 15, None) for k in range(20_000)]
    labels = [(k * 500 + k % 2, k % 2, 0) for k in range(40)]  # made up for the test
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = keep_good(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {r.calm for r in kept.select((F.col("doc_id") % 2).alias("calm")).distinct().collect()} == {1}


def test_base_score_is_exact(documents, empty):
    rows = made_up_rows()
    held_out = F.col("doc_id") % 7 == 2
    tokens = lambda text: (text or "").lower().split() + [None]
    trained = Counter(t for r in rows if r[0] is None or r[0] % 7 != 2 for t in tokens(r[1]))
    spread = trained.total() + len(trained) + 1
    for row in score_documents(documents, held_out).collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id)
        expected = sum(math.log10((trained[t] + 1) / spread) for t in tokens(text))
        assert row.base_score == pytest.approx(expected) and row.train_tokens == trained.total()
        assert row.n_known == sum(trained[t] > 0 for t in tokens(text)) and row.score < 0
    assert score_documents(empty, held_out).count() == 0


def test_a_filter_in_parts_scores_like_a_whole_one(documents, monkeypatch):
    score = lambda: sorted(((r.doc_id or -1, r.n_tokens, r.score) for r in score_documents(documents, F.col("doc_id") % 7 == 2).collect()))
    whole = score()
    monkeypatch.setattr(language_model, "MAX_FILTER_BITS", 20_000)
    parts = score()
    assert [r[:2] for r in parts] == [r[:2] for r in whole]
    assert [r[2] for r in parts] == pytest.approx([r[2] for r in whole])


def test_hilbert_neighbours_are_adjacent(spark):
    points = spark.range(512).select(*[F.shiftright("id", 3 * k).bitwiseAND(F.lit(7)).alias(f"x{k}") for k in range(3)])
    rows = sorted(tuple(r) for r in points.select(hilbert_index([F.col(f"x{k}") for k in range(3)], 3), "*").collect())
    assert [r[0] for r in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(rows, rows[1:]))


def test_shards_are_equal_and_gapless(documents, empty):
    sharded = shard_rows(documents.withColumn("shard", F.lit("old")), ["source", "n_chars"], shards=7).collect()
    sizes = Counter(r.shard for r in sharded)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in sharded if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert shard_rows(empty, ["source"]).count() == 0


def test_a_rare_kind_of_document_is_still_rejected(spark, monkeypatch):
    monkeypatch.setattr(quality_cotraining, "LABELLED_DOCUMENTS", 200)
    monkeypatch.setattr(quality_cotraining, "UNLABELLED_DOCUMENTS", 200)
    monkeypatch.setattr(quality_cotraining, "LEAST_OF_KIND", 50)
    pick = random.Random(8)
    good, bad = [f"word{k}" for k in range(200)], [f"junk{k}" for k in range(20)]
    rows = [(k, " ".join(pick.choices(bad if k % 2000 == 7 else good, k=60)), "web", "en", 400) for k in range(40_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(k, int(k % 2000 != 7), 0) for k in range(40_000)], "doc_id long, quality int, toxic int")
    rejected = {r.doc_id for r in score_quality(documents, labels).where("not accepted").collect()}
    assert rejected == set(range(7, 40_000, 2000))
    with pytest.raises(ValueError, match="two good and two bad"):
        score_quality(documents, labels.where("quality = 1"))


def test_shards_order_text_by_whole_values(spark):
    names = [f"https://example.org/{k}" for k in range(4)]
    rows = spark.createDataFrame([(k, names[k % 4]) for k in range(400)], "doc_id long, source string")
    shards = {}
    for r in shard_rows(rows, ["source"], shards=4).collect():
        shards.setdefault(r.shard, set()).add(r.source)
    assert sorted(map(sorted, shards.values())) == [[n] for n in names]
    uneven = [None] * 50 + ["a"] * 200 + ["b" * 70_000] + ["b" * 70_000 + "c"] * 49
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(uneven)], "doc_id long, source string")
    ends = [[r.source or "" for r in shard_rows(rows, ["source"], shards=6).where(F.col("shard") == k).collect()] for k in range(6)]
    assert [len(e) for e in ends] == [50] * 6
    assert set(ends[0]) == {""} and all(set(e) == {"a"} for e in ends[1:5]) and "a" not in ends[5]


def test_tokens_are_the_same_however_texts_are_sliced(monkeypatch):
    """Made-up texts, hashed a few bytes at a time and gathered into larger groups."""
    texts = ["a b a", "", None, "one Two three", "b", " ", "x" * 50, "two one"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    [(_, whole, bounds)] = language_model._tokens(batch)
    monkeypatch.setattr(language_model, "_HASHED_BYTES", 8)
    monkeypatch.setattr(language_model, "_SCORING_BYTES", 24)
    groups = list(language_model._tokens(batch))
    assert 1 < len(groups) < len(texts)
    assert [t for _, tokens, _ in groups for t in tokens.tolist()] == whole.tolist()
    assert [n for *_, own in groups for n in (own[1:] - own[:-1]).tolist()] == (bounds[1:] - bounds[:-1]).tolist()
    rows = [row for row, *_ in groups]
    assert rows == [sum(len(own) - 1 for *_, own in groups[:k]) for k in range(len(groups))]

"""Chat formatting and metric search on small made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tripflow.llm import metric_search
from tripflow.llm.chat_trees import best_paths, format_threads, read_chats
from tripflow.llm.metric_search import top_products


def test_chats_read_back_exactly(spark):
    # Invented turns, some with the template's own control strings.
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|", "plain\ntext", "", None, "<\\\\|im_end|>", "ü 🙂"]
    rows = [(k % 2, k, role, text, "clash") for k, (role, text) in enumerate((r, t) for t in texts for r in ("user", "assistant", None, "odd\n%0A<role"))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parent string")
    read = {r.conv_id: r for r in read_chats(format_threads(frame)).collect()}
    for chat in (0, 1):
        own = [r for r in rows if r[0] == chat]
        assert [tuple(t) for t in read[chat].turns] == [(r[2] or "", r[3] or "") for r in own]
        assert read[chat].learned == [r[3] or "" for r in own if r[2] == "assistant"]
    assert format_threads(frame.limit(0)).count() == 0


def test_best_branch_of_each_tree(spark):
    rows = [(1, 1, None, 1.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, None), (1, 5, 3, 9.0), (2, 6, None, None), (3, 7, 99, 1.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, score double")
    paths = {}
    for r in sorted(best_paths(messages).collect(), key=lambda r: -r.height):
        paths.setdefault(r.leaf, []).append(r.message)
    assert paths == {5: [1, 3, 5], 6: [6], 7: [7]}
    assert {r.leaf for r in best_paths(messages, branches=2).collect()} == {5, 2, 6, 7}


def test_messages_that_reply_to_each_other_are_an_error(spark):
    loop = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0)], "tree long, message long, parent long, score double")
    with pytest.raises(ValueError):
        best_paths(loop)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_VECTORS", 100)
    pick = random.Random(2)
    vectors = [[float(pick.randint(-3, 3)) / 8 for _ in range(6)] for _ in range(400)]
    vectors[10:150] = [vectors[10]] * 140
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] + [0.0] * 5), (1004, []), (None, vectors[0])]
    rows = [*enumerate(vectors), *odd]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    whole = {k: [math_floor(x) for x in v] for k, v in enumerate(vectors)} | {1004: [0] * 6}
    expected = []
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
            expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:10])]
    found = top_products(frame, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_products(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def math_floor(x: float) -> int:
    return int(x * 1024 // 1)


def test_large_components_keep_their_order(spark):
    rows = [(0, [1.0, 0.5]), (1, [200_000.0, 0.0]), (2, [300_000.0, 0.0]), (3, [1e6, -1.5e6]), (4, [300_000.0, 0.001])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    score = lambda v: sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(rows[0][1], v))
    assert [(r.vec_id, r.score) for r in found] == sorted(((k, score(v)) for k, v in rows[1:]), key=lambda x: (-x[1], x[0]))
    with pytest.raises(Exception, match="too large to score"):
        top_products(spark.createDataFrame([(7, [1e9])], "vec_id long, embedding array<double>"), F.lit(True)).collect()

"""The filter audit against a plain count over small rows, odd ones included."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from tripflow.llm.filter_audit import audit_orders, audited_documents, failing_ids
from tripflow.llm.storage import read_table

NAMES = "ABCDE"


def plain_audit(docs, labels):
    """docs: (doc_id, text, source); labels: doc_id -> (quality, toxic)."""
    first = {}
    for doc_id, text, _ in docs:
        key = float("inf") if doc_id is None else doc_id
        first[text or ""] = min(first.get(text or "", key), key)
    fails = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < (float("inf") if doc_id is None else doc_id),
        }
        fails.append((source or "", {f for f in NAMES if own[f]}, *(v == 1 for v in labels.get(doc_id, (None, None)))))
    out = {}
    for part in {source or "" for _, _, source in docs}:
        rows = [r[1:] for r in fails if r[0] == part]
        shapley = dict.fromkeys(NAMES, 0)
        for order in permutations(NAMES):
            left = rows
            for k, f in enumerate(order):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                failing = [r for r in rows if f in r[0]]
                unique = sum(r[0] == {f} for r in rows)
                out[part, "".join(order), k + 1] = [len(left), len(gone), len(failing) - len(gone), unique, sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def as_dict(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: list(r[3:]) for r in rows}


def test_small_rows(spark):
    varied = " ".join(f"w{i}" for i in range(60))
    docs = [
        (1, varied, "a"), (2, varied, "a"), (3, varied + " #", "b"), (4, "word " * 100, "a"),
        (5, None, None), (6, "", "a"), (7, "\t \n", "b"), (8, varied.upper(), "a"),
        (8, varied, "b"), (9, "é$ " * 20_000, "a"), (9, "é$ " * 20_000, "a"), (None, varied, "a"), (None, "alone", "b"),
        (10, varied + "\x0b" + varied, "a"), (11, "ÀÉ x" * 30, "b"),
    ]
    labels = {1: (1, 0), 2: (1, 1), 4: (0, 1), 6: (1, None), 99: (1, 1)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, filter string")
    label_table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    assert as_dict(audit_orders(*failing_ids(table), label_table, NAMES)) == plain_audit(docs, labels)
    assert audit_orders(*failing_ids(table.limit(0)), label_table, NAMES).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, folder, "labels").collect()}
    assert as_dict(audited_documents(spark, folder)) == plain_audit(docs, labels)

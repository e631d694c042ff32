"""Conversation repair against a search through all edits.  The conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tripflow.llm.chat_repair import repair_conversations, repair_reports, repair_turns

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost, letters and repaired turns, trying every edit that isn't dearer than deleting all."""
    best = [(2 * len(rows), "D" * len(rows), [])]

    def go(k, cost, letters, kept, inserted):
        if cost > best[0][0]:
            return
        if k == len(rows) and LEGAL.fullmatch("".join(role[0] for role, _ in kept)):
            best[0] = min(best[0], (cost, letters, kept))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(k, cost + 5, letters + "I", [*kept, (role, "")], inserted + 1)
        if k < len(rows):
            _, role, text, fault = rows[k]
            go(k + 1, cost + 2, letters + "D", kept, 0)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                go(k + 1, cost + extra, letters + "K", [*kept, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(k + 1, cost + extra + 1, letters + "R", [*kept, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best[0]


def test_random_conversations():
    rng = random.Random(5)
    for _ in range(400):
        faults = (None, None, None, "truncated", "blank", "duplicate")
        rows = [(k, rng.choice(["system", "user", "assistant", "tool"]), f"t{k}", rng.choice(faults)) for k in range(rng.randrange(7))]
        edits = list(repair_turns(rows))
        cost, letters, kept = cheapest(rows)
        assert "".join(e[0] for e in edits) == letters
        assert [(e[3], e[4]) for e in edits if e[0] != "D"] == kept
        assert [e[1] for e in edits if e[0] != "I"] == [r[0] for r in rows]


def test_long_conversation_is_decided_as_it_goes():
    seen = 0

    def rows():
        nonlocal seen
        for k in range(200_000):
            seen = k
            yield k, ("user", "assistant")[k % 2] if k % 97 else "tool", "x.", None

    lags = [seen - turn for edit, turn, *_ in repair_turns(rows()) if edit != "I"]
    assert len(lags) == 200_000 and max(lags) < 1_000


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "Hi."),
        (1, 5, "user", "cut"), (1, None, "system", "Be kind. \x0b\n"), (2, 3, None, None), (2, 3, "user", " \t"),
        (3, 0, "assistant", "Only one."), (4, 0, "user", "Why? "), (4, 2, "assistant", "Ça suffit… " * 50_000 + "."),
        (None, 7, "user", "Lost."), (None, 8, "assistant", "Found."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, message string")
    found = {r.conv_id: r for r in repair_reports(repair_conversations(table)).collect()}
    assert len(found) == 5

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(found[1])[1:] == (2, 0, 2, 1, 2, 6, "KKKDDD", sha("system:Be kind. \x0b\n", "user:Hi.", "assistant:Yes!"))
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", sha())
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 2, "D", sha())
    assert found[4].gaps == 1 and found[4].audit == "KK"
    assert found[None].audit == "KK"
    assert repair_reports(repair_conversations(table.limit(0))).count() == 0

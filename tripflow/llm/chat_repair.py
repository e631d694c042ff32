"""Cheapest repair of conversations whose turns are missing, doubled, blank, cut off or misattributed.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn, or nothing at all.  A Viterbi search over these places finds
the cheapest edits in one pass over a conversation's sorted turns.  The best
ways to reach each place share a tree of decisions; as soon as only one
decision for the oldest turn is left, it is final and leaves memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import join_side, stored

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a cut-off turn costs that stays.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDIT_SCHEMA = "conv_id long, edit string, turn long, old_role string, role string, text string, fault string"
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_SPACE = " \t\n\x0b\x0c\r"
_OUTPUT_ROWS, _OUTPUT_CHARS = 10_000, 1 << 22
#: Places in a conversation: before all turns, after the system's, a user's or an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT_ROLE = {_START: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_AFTER = {"user": _USER, "assistant": _ASSISTANT}
_TO_END = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
#: What it costs at most to go on from the first place as one could from the second.
_DETOUR = {
    (_START, _SYSTEM): 0, (_START, _USER): 5, (_START, _ASSISTANT): 0,
    (_SYSTEM, _START): 10, (_SYSTEM, _USER): 5, (_SYSTEM, _ASSISTANT): 10,
    (_USER, _START): 7, (_USER, _SYSTEM): 5, (_USER, _ASSISTANT): 5,
    (_ASSISTANT, _START): 2, (_ASSISTANT, _SYSTEM): 0, (_ASSISTANT, _USER): 5,
}


class _Decision:
    """What happens to one turn on the way to a place; ``refs`` counts the ways that build on it."""

    __slots__ = ("before", "level", "steps", "refs")

    def __init__(self, before: _Decision | None, level: _Level | None, steps: tuple):
        self.before, self.level, self.steps, self.refs = before, level, steps, 0


class _Level:
    """One turn and the decisions about it that are still open."""

    __slots__ = ("row", "open")

    def __init__(self, row: tuple):
        self.row, self.open = row, []


def _choices(place: int, initial: str, fault: str | None) -> Iterator[tuple[int, int, tuple]]:
    """Cost, next place and edits (letter, new role) for a turn; None leaves the role as it is.

    A missing turn is inserted right before one that stays: before a deleted
    one it would cost the same and come later in the order of letters.
    """
    yield COSTS[DELETE], place, ((DELETE, None),)
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    inserted = _NEXT_ROLE[place]
    for cost, at, steps in ((extra, place, ()), (extra + COSTS[INSERT], _AFTER[inserted], ((INSERT, inserted),))):
        wanted = _NEXT_ROLE[at]
        if initial == "s" and at == _START:
            yield cost, _SYSTEM, ((KEEP, None),)
        if initial == wanted[0]:
            yield cost, _AFTER[wanted], (*steps, (KEEP, None))
        else:
            yield cost + COSTS[REROLE], _AFTER[wanted], (*steps, (REROLE, wanted))


_MOVES = {
    (initial, fault): [(place, *choice) for place in range(4) for choice in _choices(place, initial, fault)]
    for initial in ("s", "u", "a", "")
    for fault in (None, BLANK, DUPLICATE, TRUNCATED)
}


def repair_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of one conversation's turns (turn, role, text, fault), in order.

    Yields (edit, turn, old role, role, text, fault).  Among equally cheap
    repairs the one whose edit letters come first wins.  Two ways to the same
    turn never have letters of which one begins the other, so their order is
    known from the first difference on and a rank per place keeps it.
    """
    levels: deque[_Level] = deque()
    ways = {_START: (0, 0, _Decision(None, None, ()))}  # place: cost, rank among the ways, last decision

    def release(decision: _Decision) -> None:
        while decision.level is not None and decision.refs == 0:
            decision.level.open.remove(decision)
            decision = decision.before
            decision.refs -= 1

    def decided() -> Iterator[tuple]:
        while levels and len(levels[0].open) == 1:
            level = levels.popleft()
            last = level.open[0]
            last.before = None
            last.level = None
            turn, role, text, fault = level.row
            for edit, new_role in last.steps:
                if edit == INSERT:
                    yield INSERT, None, None, new_role, "", None
                elif edit == DELETE:
                    yield DELETE, turn, role, None, None, fault
                else:
                    yield edit, turn, role, new_role or role, text, fault

    for row in rows:
        initial = row[1][:1] if row[1][:1] in ("s", "u", "a") else ""
        best: dict[int, tuple] = {}
        for place, cost, reached, steps in _MOVES[initial, row[3]]:
            if place in ways:
                so_far, rank, _ = ways[place]
                way = (so_far + cost, rank, "".join(s[0] for s in steps), place, steps)
                if reached not in best or way[:3] < best[reached][:3]:
                    best[reached] = way
        # A way dearer than a detour from another one can't be part of the cheapest repair.
        costs = {place: way[0] for place, way in best.items()}
        for (place, other), detour in _DETOUR.items():
            if costs.get(other, 0) > costs.get(place, 1 << 62) + detour:
                best.pop(other, None)
        level = _Level(row)
        levels.append(level)
        before, ways = ways, {}
        for rank, (reached, (cost, _, _, place, steps)) in enumerate(sorted(best.items(), key=lambda item: item[1][1:3])):
            decision = _Decision(before[place][2], level, steps)
            decision.before.refs += 1
            level.open.append(decision)
            ways[reached] = (cost, rank, decision)
        for _, _, decision in before.values():
            release(decision)
        yield from decided()
    end = min(ways, key=lambda place: (ways[place][0] + COSTS[INSERT] * _TO_END[place], ways[place][1]))
    for place, (_, _, decision) in ways.items():
        if place != end:
            release(decision)
    yield from decided()
    for role in ("user", "assistant")[2 - _TO_END[end] :]:
        yield INSERT, None, None, role, "", None


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, with the repaired turns.

    Reads conv_id, turn, role and text.  Turns count in the order of ``turn``,
    nulls first, ties by role and text; a null role or text is one space.  A
    turn's fault is ``blank``, else ``duplicate`` (same role and text earlier),
    else ``truncated`` (doesn't end in . ! or ?), else null.  Returns, in order
    and side by side for each conversation: edit (K keep, R change the role, D
    delete, I insert an empty turn), turn and old_role as given, role and text
    after the repair (null for deleted turns), fault.

    A conversation is one task's work, turn by turn.  Turns wait in memory only
    while several decisions are open for them.
    """
    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    message = F.md5(F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), F.length("role"), "role", "text"))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    keyed = filled.withColumn("message", message)
    again = keyed.groupBy("message").agg(F.count("*").alias("seen"), F.min(place).alias("first_place")).where("seen > 1").drop("seen")
    body = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(body == "", F.lit(BLANK)).when(place > F.col("first_place"), F.lit(DUPLICATE))
    fault = fault.when(~F.right(body, F.lit(1)).isin(".", "!", "?"), F.lit(TRUNCATED))
    faulty = keyed.join(join_side(stored(again, "repeated-messages")), "message", "left").select(*filled.columns, fault.alias("fault"))
    ordered = faulty.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair_batches, EDIT_SCHEMA)


def _with_near_copies(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Mark copies of a message that share its turn; sorted turns hold them side by side."""
    last = None
    for turn, role, text, fault in rows:
        if (turn, role, text) == last and fault != BLANK:
            fault = DUPLICATE
        last = (turn, role, text)
        yield turn, role, text, fault


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's id and its rows without it, read as they are used up."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    row = next(rows, None)

    def of_one(conv_id: int | None) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == conv_id:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        yield row[0], of_one(row[0])


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in EDIT_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    out, chars = [], 0
    for conv_id, rows in _conversations(batches):
        for edit in repair_turns(_with_near_copies(rows)):
            out.append((conv_id, *edit))
            chars += len(edit[4] or "")
            if len(out) >= _OUTPUT_ROWS or chars >= _OUTPUT_CHARS:
                yield batch_of(out)
                out, chars = [], 0
    if out:
        yield batch_of(out)


def _report(edits: Iterator[tuple]) -> tuple:
    """Faults, costs and digest of one conversation's edits."""
    faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    illegal = cost = distinct = 0
    first = last = None
    initial, letters, digest, between = None, [], hashlib.sha256(), b""
    for edit, turn, old_role, role, text, fault in edits:
        letters.append(edit)
        cost += COSTS[edit]
        if edit != INSERT:
            illegal += initial is not None and initial + old_role[:1] not in ("su", "ua", "au")
            initial = old_role[:1]
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
        if fault:
            faults[fault] += 1
        if edit != DELETE:
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
    gaps = 0 if last is None else last - first + 1 - distinct
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation that has turns, from the edits of ``repair_conversations`` as they come.

    gaps counts the missing turn numbers, illegal the neighbours whose roles
    don't follow each other, audit holds the edit letters in order, and
    repaired_sha256 is the digest of the repaired ``role:text`` lines.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
        types = [*[pa.int64()] * 7, pa.string(), pa.string()]
        out = []
        for conv_id, rows in _conversations(batches):
            out.append((conv_id, *_report(rows)))
            if len(out) == _OUTPUT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return edits.mapInArrow(report, REPORT_SCHEMA)

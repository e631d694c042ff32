"""Conversations for training from trees of replies.

A tree branches where a message has several replies.  Each path from the root to
a leaf is a possible conversation; the best-scored ones are formatted with a chat
template, beside a mask of the text that a model should learn to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings: a backslash goes between ``<`` and ``|``, one more if some are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on the turn's first line, so line breaks in it are escaped too."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables k = 0, 1, ... of each message's ancestor 2 ** k steps up, and the score gained on the way.

    Each table is the last one joined with itself, so a few suffice for long threads.
    """
    step = messages.where("parent is not null").select("message", F.col("parent").alias("up"), "score")
    parents = messages.select(F.col("message").alias("up"))
    steps, limit = [stored(step.join(parents, "up", "left_semi"), "ancestors")], messages.count()
    while not steps[-1].isEmpty():
        if 1 << len(steps) > 2 * limit:
            raise ValueError("some messages reply to themselves, directly or through others")
        above = steps[-1].select(F.col("message").alias("up"), F.col("up").alias("next"), F.col("score").alias("gained"))
        steps.append(stored(steps[-1].join(above, "up").select("message", F.col("next").alias("up"), (F.col("score") + F.col("gained")).alias("score")), "ancestors"))
    return steps[:-1]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, one row per message on them.

    ``messages`` has message (unique), parent (null for a root), tree and score.
    A path's score is the sum over its messages, null counting as 0; ties go to
    the smaller leaf.  A message whose parent is missing is a root.  Returns
    leaf, height (steps above the leaf) and message.
    """
    messages = messages.select("tree", "message", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    steps = _ancestors(messages)
    replied = messages.select(F.col("parent").alias("message")).where("message is not null")
    leaves = messages.join(replied, "message", "left_anti").select(F.col("message").alias("leaf"), F.col("message").alias("at"), F.lit(0.0).alias("gained"), "tree")
    # Each number of steps is a sum of different powers of two, so going up by each
    # power once, from the highest, leads from a leaf to its root.
    tops = leaves
    for step in reversed(steps):
        tops = tops.join(step.withColumnRenamed("message", "at"), "at", "left").select(
            "leaf", F.coalesce("up", "at").alias("at"), (F.col("gained") + F.coalesce("score", F.lit(0.0))).alias("gained"), "tree"
        )
    total = F.col("gained") + F.col("score")
    ranked = tops.join(messages.select(F.col("message").alias("at"), "score"), "at").withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree", "at").orderBy(total.desc(), "leaf"))
    )
    paths = stored(ranked.where(F.col("rank") <= branches).select("leaf", F.lit(0).cast("long").alias("height"), F.col("leaf").alias("message")), "chosen-leaves")
    for power in reversed(range(len(steps))):
        higher = paths.join(steps[power].drop("score"), "message").select("leaf", (F.col("height") + (1 << power)).alias("height"), F.col("up").alias("message"))
        paths = paths.unionByName(higher)
        paths = stored(paths, "paths") if power % 3 == 0 else paths
    return paths


def format_chats(turns: DataFrame) -> DataFrame:
    """One row (chat, formatted, loss_spans) per chat from its turns (chat, position, role, text).

    A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with
    a line break.  loss_spans lists (turn, start, length): the characters of the
    turn's part of ``formatted`` that count for the loss, the assistant's texts.
    A null role or text is empty.
    """
    role, text = _escape_role(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    part = F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))
    span = F.struct((F.char_length(role) + len(TURN_START) + 1).alias("start"), F.char_length(text).alias("length"))
    learned = F.when(F.col("role") == LEARNED_ROLE, span)
    chats = turns.select("chat", F.struct("position", part.alias("part"), learned.alias("span")).alias("turn"))
    chats = chats.groupBy("chat").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.transform("turns", lambda turn, k: F.struct(k.alias("turn"), turn["span"]["start"].alias("start"), turn["span"]["length"].alias("length")))
    return chats.select("chat", F.array_join("turns.part", "").alias("formatted"), F.filter(spans, lambda s: s["start"].isNotNull()).alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Undo ``format_chats``: adds turns (role, text) and learned (the texts under the loss mask)."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape_role(F.substring(header, F.lit(len(TURN_START) + 1), F.char_length(header))).alias("role"),
            unescape(F.substring(part, F.char_length(header) + 2, F.char_length(part))).alias("text"),
        )

    chats = chats.withColumn("parts", parts)
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.element_at("parts", s["turn"] + 1), s["start"] + 1, s["length"])))
    return chats.withColumn("turns", F.transform("parts", turn)).withColumn("learned", learned).drop("parts")


def format_threads(rows: DataFrame) -> DataFrame:
    """Format every conversation whose rows (conv_id, turn, role, text) form one thread.

    Each row replies to the one before it, by turn; rows of the same turn follow
    each other by role and text, null first.  Rows with a null conv_id form one
    conversation.  Returns conv_id, formatted and loss_spans; other columns are
    ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select("conv_id", "turn", "role", "text").withColumn("position", F.row_number().over(order))
    key = F.struct("conv_id", "position")
    rows = stored(rows.withColumn("message", key), "messages")
    parent = F.when(F.col("position") > 1, F.struct("conv_id", (F.col("position") - 1).alias("position")))
    # One hash stands for each key, so that the joins below compare single numbers.
    links = rows.select("conv_id", F.xxhash64("message").alias("message"), F.xxhash64(parent).alias("parent"), "position")
    links = links.select("message", F.when(F.col("position") > 1, F.col("parent")).alias("parent"), F.xxhash64("conv_id").alias("tree"), F.lit(1.0).alias("score"))
    paths = best_paths(links)
    turns = rows.withColumn("message", F.xxhash64("message")).join(paths, "message")
    chats = format_chats(turns.select(F.struct("conv_id").alias("chat"), (-F.col("height")).alias("position"), "role", "text"))
    return chats.select("chat.conv_id", "formatted", "loss_spans")


def digest_chats(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, read back from the output."""
    read = read_chats(chats)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

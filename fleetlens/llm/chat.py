"""Conversations out of reply trees, in a chat template with a loss mask.

Every message names the message it answers. Self-joins follow these links with
doubled steps each time, so paths of any length take few joins. Branches, the
paths from a root to a leaf, are ranked by the sum of their messages' scores,
and each chosen branch becomes one formatted conversation.

A turn is written as `<|im_start|>role<|im_sep|>text<|im_end|>` and a line
break. Control strings of this and other common templates are escaped in roles
and texts: a backslash goes behind their first character, and one more where
there are backslashes already, so the original can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import session

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What follows the first character, < or [, of control strings: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_REST = r"(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, r"$1$2$3")


def _cut_circles(messages: DataFrame, stuck: DataFrame, rounds: int) -> DataFrame:
    """messages in which the smallest message of each circle answers none. stuck: the messages in circles or below them."""
    links = messages.join(stuck, "message_id").select("message_id", F.col("parent_id").alias("above"), F.col("parent_id").alias("least"))
    for _ in range(rounds):
        further = links.select(F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("least").alias("other"))
        links = session.cut_lineage(links.join(further, "above").select(
            "message_id", F.col("next").alias("above"), F.least("least", "other").alias("least")
        ))
    # Only a message in a circle comes upon itself.
    roots = links.where("least = message_id").select("message_id", F.lit(True).alias("is_root"))
    parent = F.when(F.col("is_root").isNull(), F.col("parent_id"))
    return session.cut_lineage(messages.join(roots, "message_id", "left").withColumn("parent_id", parent).drop("is_root"))


def _branches(messages: DataFrame, keep: int) -> DataFrame:
    """tree_id, leaf, node and distance (from the leaf) of every message on the `keep` best branches of each tree."""
    known = messages.select(F.col("message_id").alias("above"))
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    # A link to a message that isn't there makes a root.
    step = session.cut_lineage(
        nodes.join(known, F.col("parent_id") == F.col("above"), "left").select("tree_id", "message_id", "above", "score")
    )
    leaves = step.join(step.select(F.col("above").alias("message_id")).distinct(), "message_id", "left_anti")
    leaves = leaves.select("message_id")
    steps, most = [], step.count().bit_length() + 1
    while True:
        steps.append(step)
        below = step.where("above is not null")
        if below.isEmpty():
            break
        if len(steps) > most:  # steps are longer than any path by now: these messages answer each other in a circle
            return _branches(_cut_circles(messages, below.select("message_id"), most), keep)
        further = step.select(F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("score").alias("more"))
        moved = below.join(further, "above").select(
            "tree_id", "message_id", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score")
        )
        step = session.cut_lineage(step.where("above is null").unionByName(moved))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id"))
    chosen = steps[-1].join(leaves, "message_id").withColumn("rank", rank).where(F.col("rank") <= keep)
    path = chosen.select("tree_id", F.col("message_id").alias("leaf"), F.col("message_id").alias("node"), F.lit(0).alias("distance"))
    for i, step in enumerate(steps[:-1]):
        up = step.where("above is not null").select(F.col("message_id").alias("node"), "above")
        reached = path.join(up, "node").select("tree_id", "leaf", F.col("above").alias("node"), (F.col("distance") + 2**i).alias("distance"))
        path = session.cut_lineage(path.unionByName(reached))
    return path


def format_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """tree_id, leaf, formatted and loss_spans (start, length) of the `keep` best branches of each tree.

    messages: tree_id, message_id (unique, never null), parent_id (null for a
    root), role, text, score. Null roles and texts are empty, null scores 0. The
    loss spans cover the texts of assistant turns, in characters from 0. Of messages that
    answer each other in a circle, the smallest message_id counts as a root. Other
    columns are ignored; no messages give no rows.
    """
    said = messages.select(
        F.col("message_id").alias("node"), F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    turns = _branches(messages, keep).join(said, "node").select(
        "tree_id", "leaf", "distance", "role", F.concat(head, "text", F.lit(END)).alias("turn"),
        F.length(head).alias("head"), F.length("text").alias("said"),
    )
    end = F.sum(F.length("turn")).over(Window.partitionBy("tree_id", "leaf").orderBy(F.desc("distance")))
    turns = turns.withColumn("start", end - F.length("turn") + F.col("head"))
    listed = F.sort_array(F.collect_list(F.struct("start", "said", "role", "turn"))).alias("turns")
    return turns.groupBy("tree_id", "leaf").agg(listed).select(
        "tree_id", "leaf", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["role"] == "assistant"),
            lambda t: F.struct(t["start"].alias("start"), t["said"].alias("length")),
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, SEPARATOR, 1)
        text = F.substring(part, F.length(role) + len(SEPARATOR) + 1, F.length(part) - F.length(role) - len(SEPARATOR + END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, without anything in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of conversations (conv_id, turn, role, text), each a reply to the row before it.

    Rows with equal turns follow each other by role and text. Rows without a
    conv_id make one conversation. Each message scores 1, so longer branches rank first.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("at", order)
    before = F.when(F.col("at") > 1, F.struct(F.col("conv_id"), (F.col("at") - 1).alias("at")))
    return rows.select(
        F.col("conv_id").alias("tree_id"), F.struct("conv_id", "at").alias("message_id"), before.alias("parent_id"),
        "role", "text", F.lit(1.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, then describe what can be read back from the formatted text: one row for each."""
    formatted = session.cut_lineage(format_branches(linear_messages(conversations)))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

"""Chat transcripts for training, from trees of messages and their replies.

Each way from a tree's first message to one without replies is a conversation. Self-joins that
double their reach (parents, then grandparents, and so on) measure every way; the best ones of
each tree are listed with the same joins and written out by a template. Its control strings
can't occur in a transcript's texts, so a transcript can be taken apart again. Everything is
built from DataFrame operations and SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze


@dataclass(frozen=True)
class ChatTemplate:
    """``start`` role ``body`` text ``end`` for each turn.

    In roles and texts a backslash follows the first character of every control string, and
    backslashes are doubled. The first character must not occur again in any control string,
    so that they can't overlap.
    """

    start: str = "<|turn|>"
    body: str = "<|says|>"
    end: str = "<|done|>\n"

    def __post_init__(self):
        marks = (self.start, self.body, self.end)
        if any(len(m) < 2 or "\\" in m or other[0] in m[1:] for m in marks for other in marks):
            raise ValueError(f"control strings overlap or hold a backslash: {marks}")

    def escaped(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for mark in (self.start, self.body, self.end.rstrip()):
            text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
        return text

    def plain(self, escaped: Column) -> Column:
        return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column, trained: Column) -> Column:
        """A turn as (text, loss) segments; ``loss`` marks what a model learns to write."""

        def segment(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(self.start), self.escaped(role), F.lit(self.body))
        return F.array(segment(head, F.lit(False)), segment(self.escaped(text), trained), segment(F.lit(self.end), F.lit(False)))

    def turns(self, transcript: Column) -> Column:
        """(role, text) of every turn of a transcript."""
        written = F.filter(F.split(transcript, re.escape(self.end), -1), lambda t: t != "")

        def parted(turn: Column) -> Column:
            parts = F.split(F.substr(turn, F.lit(len(self.start) + 1)), re.escape(self.body), 2)
            return F.struct(self.plain(parts[0]).alias("role"), self.plain(parts[1]).alias("text"))

        return F.transform(written, parted)


def _reaches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's way up to its root, and tables of steps over 1, 2, 4, ... messages.

    Messages whose way has reached the root take no part in further joins.
    """
    start = messages.select("message_id", F.col("parent_id").alias("up"), F.col("message_id").alias("root"), F.lit(1).cast("long").alias("turns"), F.coalesce("score", F.lit(0.0)).alias("total"))
    reach, count = freeze(start), messages.count()
    done, steps = reach.where("up IS NULL"), []
    while not (under_way := reach.where("up IS NOT NULL")).isEmpty():
        if 1 << len(steps) > count:
            raise ValueError("some messages reply to each other in a circle")
        steps.append(under_way.select("message_id", "up"))
        above = done.union(under_way).toDF("up", *[f"{c}_above" for c in ("up", "root", "turns", "total")])
        further = under_way.join(above, "up").select(
            "message_id",
            F.col("up_above").alias("up"),
            F.col("root_above").alias("root"),
            (F.col("turns") + F.col("turns_above")).alias("turns"),
            (F.col("total") + F.col("total_above")).alias("total"),
        )
        reach = freeze(further)
        done = done.union(reach.where("up IS NULL"))
    return done, steps


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant", template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(root, leaf, branch, score, n_turns, segments) for the best ways through each tree.

    ``messages`` has (message_id, parent_id, role, text, score); ids are unique and may be of
    any type that can be ordered. A message without a parent, or whose parent is missing, opens
    a tree. Branches are numbered from 1 by their mean score, highest first, then by their leaf.
    ``segments`` are the parts of the transcript in order, as (text, loss); joined they are the
    transcript. Null roles and texts count as empty and null scores as 0. Other columns are
    ignored, an empty table gives no rows, and messages that reply in a circle are refused.
    A message with very many replies is a frequent join key, which adaptive execution splits.
    """
    known = messages.select(F.col("message_id").alias("parent_id")).withColumn("known", F.lit(True))
    linked = messages.join(known, "parent_id", "left").withColumn("parent_id", F.when(F.col("known"), F.col("parent_id")))
    reach, steps = _reaches(linked)
    answered = linked.select(F.col("parent_id").alias("message_id")).where("message_id IS NOT NULL")
    score = F.col("total") / F.col("turns")
    best = Window.partitionBy("root").orderBy(F.desc("score"), "message_id")
    leaves = reach.join(answered, "message_id", "left_anti").withColumn("score", score)
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    chosen = freeze(chosen.select("root", F.col("message_id").alias("leaf"), "branch", "score", "turns"))

    way = chosen.select("leaf", F.col("leaf").alias("message_id"), F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(steps))):
        here = F.struct("message_id", "back")
        above = F.struct(F.col("up").alias("message_id"), (F.col("back") + (1 << k)).alias("back"))
        both = F.when(F.isnull("up"), F.array(here)).otherwise(F.array(here, above))
        way = way.join(steps[k], "message_id", "left").select("leaf", F.explode(both).alias("at")).select("leaf", "at.*")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = messages.select("message_id", template.segments(role, text, role == trained_role).alias("segments"))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("place"), "segments")))
    whole = way.join(written, "message_id").groupBy("leaf").agg(F.flatten(F.transform(turns, lambda t: t["segments"])).alias("segments"))
    return chosen.join(whole, "leaf").select("root", "leaf", "branch", "score", F.col("turns").alias("n_turns"), "segments")


def transcript(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def replies(conversations: DataFrame) -> DataFrame:
    """Messages for :func:`format_branches` from rows (conv_id, turn, role, text).

    Each turn replies to the one before. Turns without a number come first, equal numbers are
    ordered by role and text, and repeated rows are turns of their own. Rows without a conv_id
    are one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    placed = conversations.select("conv_id", "role", "text", place.alias("place"))
    parent = F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place")))
    return placed.select(F.struct("conv_id", "place").alias("message_id"), parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def training_transcripts(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, text, segments) for every conversation of (conv_id, turn, role, text)."""
    made = format_branches(replies(conversations), template=template)
    return made.select(F.col("root.conv_id").alias("conv_id"), transcript(F.col("segments")).alias("text"), "segments")

"""Conversations from messages that quote each other.

A reply carries the text it answers as quoted lines, marked by ``>`` once for
each level. Quoted passages are hashed after normalising and joined to the
messages that wrote them, which tells what each message replies to. Where
several wrote the same, what they quote themselves tells them apart.
Following the replies upwards gives conversations; their texts come without
the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm.texts import id_bounds, keyed, map_batches, utf8

#: Messages in a range of ids; writers of a common passage are searched range by range.
PART_MESSAGES = 1 << 10

_MARKS = re.compile(rb"[ \t]*((?:>[ \t]?)+)")
#: A line that introduces a quote, such as "On Monday, A. wrote:".
_INTRODUCTION = re.compile(rb".*\b(wrote|writes|said)[ \t]*:[ \t\r]*", re.IGNORECASE)
_NORMAL = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def levels(text: bytes) -> list[tuple[int, bytes]]:
    """Each line's quote level (0: the message's own) and what follows the marks.

    A line that introduces a quote right below it has the level of that quote.
    """
    found = []
    for line in text.split(b"\n"):
        marks = _MARKS.match(line)
        found.append((marks[1].count(b">"), line[marks.end() :]) if marks else (0, line))
    for i in range(len(found) - 1):
        level, line = found[i]
        if found[i + 1][0] > level and _INTRODUCTION.fullmatch(line):
            found[i] = found[i + 1][0], b""
    return found


def own_text(text: bytes) -> bytes:
    """The text without quoted lines and without blank lines around it."""
    return b"\n".join(line for level, line in levels(text) if level == 0).strip(b"\r\n")


def passages(text: bytes) -> set[tuple[int, int, int, int, int]]:
    """Level, hash, number of words, rank and key of every paragraph and every line.

    Lines find passages that were quoted in part, paragraphs those whose lines
    were wrapped anew. Case, punctuation and spacing don't count. A passage
    has up to three keys to find it by, the surest first: with the nearest
    paragraph above it that it quotes, with the nearest one below, and alone.
    """
    found, held, at = [], [], 0
    for level, line in [*levels(text), (-1, b"")]:
        words = line.translate(_NORMAL).split()
        if held and (level != at or not words):
            found.append((at, _hash(held), len(held), True))
            held = []
        at = level
        if words:
            found.append((level, _hash(words), len(words), False))
            held += words
    keys = {(level, passage, words, 2, passage) for level, passage, words, _ in found}
    for rank, order in enumerate((found, reversed(found))):
        nearest: dict[int, int] = {}
        for level, passage, words, paragraph in order:
            if level + 1 in nearest:
                keys.add((level, passage, words, rank, _hash([b"%d %d %d" % (rank, passage, nearest[level + 1])])))
            if paragraph:
                nearest[level] = passage
    return keys


def _hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``doc_id, parent_id``: what each message replies to, for those whose quotes can be found.

    Ids must ascend in the order of writing. Each quoted passage has one
    original: the nearest earlier message that wrote it below or above the
    same quote, or else the nearest earlier one that wrote it at all. Of the
    messages quoted at the lowest level that links to any, the one with the
    most quoted words counts, the earliest if several have them.
    """
    messages = keyed(messages, id_col, text_col)
    bounds = id_bounds(messages, "doc_id", PART_MESSAGES)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            if doc is not None:
                part = int(np.searchsorted(bounds, doc))
                yield from ((doc, part, *passage) for passage in passages(text))

    schema = "doc_id long, part int, level int, passage long, words int, rank int, key long"
    found = _with_writers(session.scratch_table(map_batches(messages, rows, schema), "quotations"))
    original = F.min(F.struct("rank", (-F.col("writer")).alias("nearest"))).alias("original")
    votes = (
        found.groupBy("doc_id", "level", "passage").agg(F.first("words").alias("words"), original)
        .groupBy("doc_id", "level", (-F.col("original.nearest")).alias("parent_id")).agg(F.sum("words").alias("words"))
    )
    best = F.min(F.struct("level", -F.col("words"), "parent_id")).alias("best")
    return votes.groupBy("doc_id").agg(best).select("doc_id", "best.parent_id")


def _with_writers(found: DataFrame) -> DataFrame:
    """The quoted passages of ``found`` with ``writer``, the nearest earlier message that wrote their key; others are left out.

    It is looked for in the same range of ids first, then in the last range
    before that has one, so that no task gets all messages with a common passage.
    """
    wrote = F.when(F.col("level") == 0, F.col("doc_id"))
    # A message's quotes come before its own words, which they cannot stem from.
    inside = Window.partitionBy("key", "part").orderBy("doc_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = found.groupBy("key", "part").agg(F.max(wrote).alias("last")).select(
        "key", "part", F.last("last", ignorenulls=True).over(before).alias("earlier")
    )
    near = found.withColumn("near", F.last(wrote, ignorenulls=True).over(inside)).where("level > 0")
    return near.join(earlier, ["key", "part"]).withColumn("writer", F.coalesce("near", "earlier")).where("writer is not null")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Every message in its conversation, without quotes.

    Returns one row per row of ``messages``: ``message_id``,
    ``conversation_id`` (the first message's id), ``reply`` (how many replies
    lead from the first message to this one), ``parent_id`` and ``text``.
    Sorting by conversation, reply and id reads each conversation in order. A
    message without quotes, or with quotes that nobody wrote, starts a
    conversation; so does one without an id, whose conversation is null. A
    null text counts as empty.
    """
    parents = session.scratch_table(replies(messages, id_col, text_col), "quotations")
    above = _first_messages(parents)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield from zip(batch.column(0).to_pylist(), (own_text(t).decode() for t in utf8(batch.column(1))))

    own = map_batches(keyed(messages, id_col, text_col), rows, "doc_id long, text string")
    placed = own.join(parents.join(above, "doc_id"), "doc_id", "left")
    return placed.select(
        F.col("doc_id").alias("message_id"), F.coalesce("top", "doc_id").alias("conversation_id"),
        F.coalesce("steps", F.lit(0)).alias("reply"), "parent_id", "text",
    )


def _first_messages(parents: DataFrame) -> DataFrame:
    """``doc_id, top, steps``: the message that each reply leads back to, and over how many replies.

    Each round doubles the replies that are followed, for those messages only
    whose first one isn't reached yet.
    """
    higher = parents.select(F.col("doc_id").alias("top"), F.col("parent_id").alias("higher"))
    found = session.scratch_table(
        parents.withColumnRenamed("parent_id", "top").join(higher, "top", "left").select(
            "doc_id", "top", F.lit(1).cast("long").alias("steps"), F.col("higher").isNull().alias("done")
        ),
        "quotations",
    )
    while found.where("not done").limit(1).count():
        up = found.select(F.col("doc_id").alias("top"), F.col("top").alias("higher"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        moved = found.where("not done").join(up, "top").select(
            "doc_id", F.col("higher").alias("top"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done")
        )
        found = session.scratch_table(found.where("done").union(moved), "quotations")
    return found.drop("done")

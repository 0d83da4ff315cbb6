"""Rebuilding conversations from messages that quote one another, in built-in functions only.

Messages are rows of ``board``, ``posted``, ``role`` and ``text``: a mailing list or forum, anything that orders the
messages there, who wrote, and what. Lines that open with ``>`` are quoted, one level per mark. Each level is cut into
passages, which are normalised, hashed and joined to the unquoted passages of earlier messages on the same board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.frames import (
    as_nullable,
    settle,
    text_or_empty,
    optimized_write_settings,
)
from stowline.operators.graph import find_roots
from stowline.operators.ordering import OrderedGroups, highest_before, total

# A longer thread continues in further rows.
MESSAGES_PER_ROW = 64

_QUOTE_MARKS = r"^[ \t>]*"
_QUOTED_LINE = r"(?dm)^[ \t]*>.*\n?"
_ATTRIBUTION = r"(?dm)^.*\bwrote:[ \t]*\n(?=\s*>)"
_SENTENCE_BREAK = r"(?<=[.!?])\s|\n[ \t]*\n"


def strip_quoted_text() -> Column:
    """``text`` without its quoted lines, the "... wrote:" lines that introduce them, and outer blank lines."""
    return F.btrim(
        F.regexp_replace(_strip_attributions(), _QUOTED_LINE, ""), F.lit("\n")
    )


def extract_passages(messages: DataFrame) -> DataFrame:
    """Each ``message`` with its passages: their ``level`` of quotation, normalised ``length`` and ``passage`` hash.

    Sentences are passages, so a quote may be wrapped anew; lines are too, so it may stop short of a full stop.
    Normalising keeps only letters and digits, in lower case.
    """
    lines = F.transform(
        F.split(_strip_attributions(), "\n"),
        lambda line: F.struct(
            F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">")).alias(
                "level"
            ),
            F.regexp_replace(line, _QUOTE_MARKS, "").alias("words"),
        ),
    )
    parsed = messages.select(_message_key(), lines.alias("lines"))
    levels = parsed.withColumn(
        "level", F.explode_outer(F.array_distinct("lines.level"))
    )
    # The lines of other levels stay as blank ones, which end a sentence.
    at_level = F.transform(
        "lines",
        lambda line: F.when(line["level"] == F.col("level"), line["words"]).otherwise(
            ""
        ),
    )
    blocks = levels.select("message", "level", at_level.alias("lines"))
    pieces = F.array_union(
        "lines", F.split(F.array_join("lines", "\n"), _SENTENCE_BREAK)
    )
    normalised = F.regexp_replace(F.lower("piece"), r"[^\p{L}\p{N}]+", "")
    return (
        blocks.select("message", "level", F.explode_outer(pieces).alias("piece"))
        .where(F.col("piece").rlike(r"[\p{L}\p{N}]"))
        .select("message", "level", normalised.alias("piece"))
        .select(
            "message",
            "level",
            F.length("piece").alias("length"),
            F.xxhash64("piece").alias("passage"),
        )
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Each ``message`` that quotes an earlier one, with its ``parent``.

    A quoted passage comes from the latest earlier message that said it. The parent is the source of the most quoted
    text at the shallowest level that has any, so a reply to a lost message hangs from what that one had quoted.
    The join is a sweep over passages sorted into even slices, so a stock phrase costs no more than its rows.
    """
    with optimized_write_settings(messages.sparkSession):
        found = settle(extract_passages(messages)).withColumn(
            "board", F.col("message.board")
        )
        said = F.when(F.col("level") == 0, F.col("message"))
        swept = OrderedGroups.of(
            found, ["board", "passage"], ["message", F.desc("level")]
        )
        quotes = (
            swept.with_running(source=highest_before(said))
            .rows()
            .where("level > 0 AND source IS NOT NULL")
        )
    votes = quotes.groupBy("message", "level", "source").agg(
        F.sum("length").alias("quoted")
    )
    best = F.max(F.struct(-F.col("level"), "quoted", "source"))["source"]
    return settle(votes.groupBy("message").agg(best.alias("parent")))


def thread_messages(messages: DataFrame) -> DataFrame:
    """Each message with only its ``own_words`` as ``text``, and its place in a thread.

    Adds ``message_id``, which is unique on a board; ``reply_to`` and ``thread_id``, the ids of the parent and of the
    first message; ``depth``; and ``position`` from 0, by depth and then time, so a reply always follows its parent.
    A message that quotes nothing known begins a thread. Repeated rows are one message, a null text is empty, a null
    board is a board, and a null time is the earliest. Messages posted at the same time are ordered by their ids.
    """
    links = link_replies(messages)
    with optimized_write_settings(messages.sparkSession):
        roots = find_roots(links.toDF("node", "parent")).withColumnRenamed(
            "node", "message"
        )
        replies = links.join(roots, "message")
        placed = (
            messages.select(_message_key()).distinct().join(replies, "message", "left")
        )
        placed = placed.withColumns(
            {
                "root": F.coalesce("root", "message"),
                "steps": F.coalesce("steps", F.lit(0)),
            }
        )
        ordered = (
            OrderedGroups.of(placed, ["root"], ["steps", "message"])
            .with_running(place=total(F.lit(1)))
            .rows()
        )
    bodies = messages.select(
        _message_key(), "role", strip_quoted_text().alias("text")
    ).dropDuplicates(["message"])
    return bodies.join(ordered, "message").select(
        "message.board",
        "message.posted",
        "role",
        "text",
        F.col("message.id").alias("message_id"),
        F.col("parent.id").alias("reply_to"),
        F.col("root.id").alias("thread_id"),
        F.col("steps").alias("depth"),
        (F.col("place") - 1).alias("position"),
    )


def build_conversations(
    threaded: DataFrame, messages_per_row: int = MESSAGES_PER_ROW
) -> DataFrame:
    """Each thread as chat JSON: ``board``, ``thread_id``, ``part`` from 0, ``n_messages`` and ``messages``."""
    turn = F.struct(
        F.col("message_id").alias("id"),
        "reply_to",
        "role",
        F.col("text").alias("content"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("position", turn.alias("turn"))))[
        "turn"
    ]
    part = F.floor(F.col("position") / messages_per_row).alias("part")
    return threaded.groupBy("board", "thread_id", part).agg(
        F.count("*").alias("n_messages"),
        F.to_json(in_order, {"ignoreNullFields": "false"}).alias("messages"),
    )


def _message_key() -> Column:
    """A message's key, which sorts by board and then by time."""
    content = F.xxhash64(
        "posted", F.isnull("posted"), "role", F.isnull("role"), text_or_empty()
    )
    return F.struct("board", "posted", as_nullable(content).alias("id")).alias(
        "message"
    )


def _strip_attributions() -> Column:
    return F.regexp_replace(
        F.regexp_replace(text_or_empty(), r"\r\n?", "\n"), _ATTRIBUTION, ""
    )

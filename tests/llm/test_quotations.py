"""Test thread reconstruction from quoted text. All messages are synthetic."""

from __future__ import annotations

import json
import random

from stowline.llm.quotations import build_conversations, thread_messages
from tests.llm.support import frame, generate_text

MESSAGES_DDL = "board string, posted bigint, role string, text string"

THREADS = [
    (
        "a",
        1,
        "ann",
        "Does the gate close at nine? I have a van\nto unload on Friday.\n\nAlso: any trolleys?",
    ),
    (
        "a",
        2,
        "bob",
        "On Monday, ann wrote:\r\n> does the GATE close\r\n> at nine?\r\n\r\nAt ten in summer.",
    ),
    ("a", 3, "cy", "Two, by the lift.\n\n> Also: any trolleys?"),
    (
        "a",
        4,
        "ann",
        "bob wrote:\n> ann wrote:\n>> Does the gate close at nine?\n> At ten in summer.\nGood.",
    ),
    (
        "a",
        5,
        "di",
        "> > Two, by the lift.\n> A message that the archive lost.\nOnly one now.\n> more of it\nSorry.",
    ),
    ("a", 6, "ed", "> Said only later.\nA thread of its own."),
    ("a", 7, "flo", "Said only later."),
    ("b", 8, "gil", "> At ten in summer.\nAnother board."),
]


def test_links_replies_by_shallowest_matched_quote_and_strips_quotes(spark):
    threaded_df = thread_messages(frame(spark, THREADS, MESSAGES_DDL))
    rows = sorted(threaded_df.collect(), key=lambda row: row["posted"])
    posted_by_id = {row["message_id"]: row["posted"] for row in rows}
    assert [
        (
            posted_by_id.get(row["reply_to"]),
            posted_by_id[row["thread_id"]],
            row["position"],
        )
        for row in rows
    ] == [
        *[(None, 1, 0), (1, 1, 1), (1, 1, 2), (2, 1, 3), (3, 1, 4)],
        *[(None, 6, 0), (None, 7, 0), (None, 8, 0)],
    ]
    parts = [
        row
        for row in build_conversations(threaded_df, 3).orderBy("part").collect()
        if posted_by_id[row["thread_id"]] == 1
    ]
    assert [
        [turn["content"] for turn in json.loads(row["messages"])] for row in parts
    ] == [
        [THREADS[0][3], "At ten in summer.", "Two, by the lift."],
        ["Good.", "Only one now.\nSorry."],
    ]


def test_reconstructs_random_reply_tree_despite_boilerplate(spark, many_slices):
    rng = random.Random(3)
    parents = [None] + [
        rng.choice([0, index - 1, rng.randrange(index)]) for index in range(1, 150)
    ]
    bodies = [
        f"Hello all.\n{generate_text(index, 12)}." for index in range(len(parents))
    ]
    texts = []
    for parent, body in zip(parents, bodies):
        texts.append(
            body
            if parent is None
            else "> " + texts[parent].replace("\n", "\n> ") + "\n" + body
        )
    messages_df = frame(
        spark,
        [("a", index, "user", text) for index, text in enumerate(texts)],
        MESSAGES_DDL,
    )
    rows = sorted(thread_messages(messages_df).collect(), key=lambda row: row["posted"])
    posted_by_id = {row["message_id"]: row["posted"] for row in rows}
    assert [posted_by_id.get(row["reply_to"]) for row in rows] == parents
    assert [row["text"] for row in rows] == bodies
    assert sorted(row["position"] for row in rows) == list(range(len(rows)))
    assert all(
        rows[parent]["position"] < row["position"]
        for row, parent in zip(rows[1:], parents[1:])
    )


def test_edge_cases_produce_one_row_per_distinct_message(spark):
    long_text = "\n".join(generate_text(line, 8) for line in range(3000))
    rows = [
        (None, None, None, None),
        (None, 1, "a", ""),
        (None, None, "b", "First."),
        (None, 2, None, "> First.\nYes"),
    ]
    rows += [
        rows[-1],
        ("c", 1, "a", long_text),
        ("c", 1, "b", ">>>>"),
        ("c", 2, "b", "> " + generate_text(2999, 8)),
    ]
    threaded_rows = thread_messages(frame(spark, rows, MESSAGES_DDL)).collect()
    assert sorted((row["depth"], row["text"]) for row in threaded_rows) == sorted(
        [(0, ""), (0, ""), (0, "First."), (1, "Yes"), (0, long_text), (0, ""), (1, "")]
    )
    assert build_conversations(
        thread_messages(frame(spark, [], MESSAGES_DDL))
    ).isEmpty()

"""Tests for quote parsing and reply threading. All messages are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from spokeflow.llm.quote_parsing import split_quote_levels
from spokeflow.llm.quotes import format_conversations, link_replies, order_replies

QUESTION = "Where do I return a bike at night? The station by the river was full."
ANSWER = "Any station with a free dock will do."


def quote_text(text: str, level: int = 1) -> str:
    return "\n".join(">" * level + " " + line for line in text.split("\n"))


def make_emails(spark, rows: list[tuple]):
    """Build emails from (id, minutes, text) rows. The last two column names collide with the operator's own."""
    start = datetime(2024, 1, 1, tzinfo=UTC)
    email_rows = [
        (
            n,
            None if minutes is None else start + timedelta(minutes=minutes),
            None,
            text,
            7,
            7,
        )
        for n, minutes, text in rows
    ]
    schema = "message_id long, sent_ts timestamp, role string, text string, parent_id int, level int"
    return spark.createDataFrame(email_rows, schema)


def collect_parent_ids(spark, rows: list[tuple]) -> dict:
    return dict(
        link_replies(make_emails(spark, rows))
        .select("message_id", "parent_id")
        .collect()
    )


def test_levels_are_parsed_and_attributions_dropped():
    text = "Yes.\r\n\r\nOn Monday, Ann wrote:\r\n> Bo schrieb:\n> > deep\n>>er\n> mid\n\nHe wrote:\nthis stays, 1 > 0"
    assert split_quote_levels(text) == {
        0: ["Yes.", "He wrote:\nthis stays, 1 > 0"],
        1: ["mid"],
        2: ["deep\ner"],
    }


def test_replies_link_to_quoted_messages(spark):
    rows = [
        (1, 0, QUESTION),
        (
            2,
            5,
            f"{quote_text(QUESTION.upper().replace(' a ', chr(10) + 'a   '))}\n\n{ANSWER}",
        ),
        (
            3,
            500,
            f"It has room again.\n{quote_text('The station by the river was full.')}",
        ),
        (4, 600, f"Thanks!\n{quote_text(ANSWER)}\n{quote_text(QUESTION, 2)}"),
        (
            5,
            700,
            f"Agreed.\n{quote_text('A message that the archive has lost.')}\n{quote_text(ANSWER, 2)}",
        ),
        (
            6,
            800,
            f"Hm.\n{quote_text(ANSWER + ' But most of this quote was never written by anybody here at all.')}",
        ),
        (7, -5, f"Too early.\n{quote_text(QUESTION)}"),
        (8, 900, f"Talking to myself here.\n{quote_text('Talking to myself here.')}"),
    ]
    assert collect_parent_ids(spark, rows) == {
        1: None,
        2: 1,
        3: 1,
        4: 2,
        5: 2,
        6: None,
        7: None,
        8: None,
    }


def test_parent_ties_are_broken_by_context_then_timestamp(spark):
    rows = [(1, 0, "First topic."), (2, 1, "Second topic.")]
    rows += [
        (3, 2, f"I agree.\n{quote_text('First topic.')}"),
        (4, 3, f"I agree.\n{quote_text('Second topic.')}"),
    ]
    rows += [
        (5, 200, f"Why?\n{quote_text('I agree.')}\n{quote_text('First topic.', 2)}"),
        (6, 200, quote_text("I agree.")),
    ]
    assert collect_parent_ids(spark, rows) == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4}


def test_each_reply_links_to_latest_duplicate(spark):
    rows = [
        (n, n * 7, f"Reply {n}\n{quote_text(QUESTION)}" if n % 2 else QUESTION)
        for n in range(200)
    ]
    assert collect_parent_ids(spark, rows) == {
        n: n - 1 if n % 2 else None for n in range(200)
    }


def test_replies_link_to_unanswered_duplicates_in_fifo_order(spark):
    rng, rows, expected = random.Random(2), [], {}
    queues, latest_ids = defaultdict(list), {}
    for message_id in range(900):
        text = rng.choice([QUESTION, ANSWER])
        is_reply = rng.random() < (0.25, 0.8)[message_id // 150 % 2]
        minutes = message_id // 7 if message_id > 300 else None
        rows.append(
            (
                message_id,
                minutes,
                f"Reply {message_id}\n{quote_text(text)}" if is_reply else text,
            )
        )
        if is_reply:
            expected[message_id] = (
                queues[text].pop(0) if queues[text] else latest_ids.get(text)
            )
        else:
            expected[message_id], latest_ids[text] = None, message_id
            queues[text].append(message_id)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert collect_parent_ids(spark, rows) == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_unmatched_quote_lines_are_preserved_without_breaking_links(spark):
    body = "Try this:\n>>> print(1)\n1\n> Note that this remark is longer than all that the message really quotes.\nBye."
    reply = f"{body}\n\n{quote_text('How?')}"
    rows = [
        (1, 0, "How?"),
        (2, 1, reply),
        (3, 2, f"{quote_text(reply)}\nThanks."),
        (4, 3, f"Hm.\n{quote_text(body)}"),
    ]
    rows += [
        (5, 4, f"Gone.\nAnn wrote:\n{quote_text('A lost message.')}"),
        (6, -1, ""),
        (7, 5, ">>>> deep"),
    ]
    actual = {
        row.message_id: (row.parent_id, row.text)
        for row in link_replies(make_emails(spark, rows)).collect()
    }
    linked = {2: (1, body), 3: (2, "Thanks."), 4: (2, "Hm.")}
    assert actual == linked | {
        1: (None, "How?"),
        5: (None, "Gone."),
        6: (None, ""),
        7: (None, ">>>> deep"),
    }


def test_reply_to_empty_message_links_within_same_conversation(spark):
    rows = [
        (1, 0, QUESTION),
        (2, 1, ANSWER),
        (3, 2, quote_text(QUESTION)),
        (4, 3, quote_text(ANSWER)),
        (5, 4, None),
    ]
    rows += [
        (6, 5, f"Well?\n{quote_text(ANSWER, 2)}"),
        (7, 6, f"So?\n{quote_text(QUESTION, 2)}"),
        (8, 7, "Eh?\nBo wrote:\n>"),
    ]
    assert collect_parent_ids(spark, rows) == {
        1: None,
        2: None,
        3: 1,
        4: 2,
        5: None,
        6: 4,
        7: 3,
        8: 5,
    }


def test_handles_null_duplicate_empty_and_long_messages(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, QUESTION),
        (1, None, QUESTION),
        (2, None, quote_text(QUESTION)),
        (None, 0, ANSWER),
    ]
    rows += [
        (3, 1, None),
        (4, 1, ""),
        (5, 1, ">\n>"),
        (6, 2, long_text),
        (7, 2, "Ok.\n" + quote_text(long_text)),
    ]
    actual = {
        row.message_id: (row.parent_id, row.text)
        for row in link_replies(make_emails(spark, rows)).collect()
    }
    expected = {
        1: (None, QUESTION),
        2: (1, ""),
        6: (None, long_text.strip()),
        7: (6, "Ok."),
    }
    assert actual == expected | dict.fromkeys((3, 4, 5), (None, ""))


@pytest.mark.parametrize("length", [0, 11])
def test_conversations_contain_each_message_once_in_reply_order(spark, length):
    rows = [
        (100 - n, n, f"Turn {n}" + (f"\n{quote_text(f'Turn {n - 1}')}" if n else ""))
        for n in range(length)
    ]
    rows += [(200, 50, f"Aside\n{quote_text('Turn 1')}")] if length else []
    actual = sorted(
        format_conversations(
            order_replies(link_replies(make_emails(spark, rows))), turns_per_part=8
        ).collect()
    )
    expected = [
        (100, 0, None, list(range(100, 92, -1))),
        (100, 1, 93, [92, 91, 90]),
        (200, 0, 99, [200]),
    ]
    assert [row[:4] for row in actual] == expected[:length]
    assert not length or actual[1].chat == "".join(
        f"<|im_start|>unknown\nTurn {n}<|im_end|>\n" for n in (8, 9, 10)
    )

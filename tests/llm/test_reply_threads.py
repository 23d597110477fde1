"""Tests for reply thread reconstruction. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import physical_plan
from tests.llm.corpora import LARGE_SCALE_CONF, LONG_TEXT, with_conflicting_columns
from wardflow.llm.quotations import strip_quotes, extract_passages
from wardflow.llm.reply_threads import (
    MAX_COLLECTED_MESSAGES,
    apply_chat_template,
    build_reply_threads,
)
from wardflow.session import settings_applied


def messages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_strip_quotes_removes_quotes_and_attributions_but_preserves_code(spark):
    cases = {
        "Today Sam wrote:\r\n\r\n> Kim wrote:\r\n> > a\r\n> b\r\n\r\nmine\r\n\r\n> c\r\n\r\n  more": "mine\n\n  more",
        "As I wrote:\nx > y": "As I wrote:\nx > y",
        "```\n>>> 1 + 1\n```\n> gone": "```\n>>> 1 + 1\n```",
        "> all quoted": "",
    }
    assert list(
        spark.range(1).select(*(strip_quotes(F.lit(text)) for text in cases)).first()
    ) == list(cases.values())


def test_passage_hash_ignores_quote_level_and_line_wrapping(spark):
    passages = (
        spark.range(1)
        .select(
            F.inline(
                extract_passages(F.lit("One: two.  Next\n> > ONE:\n>>\ttwo.\n> next"))
            )
        )
        .collect()
    )
    assert [(row.level, row.chars) for row in passages] == [
        (0, 9),
        (0, 4),
        (2, 9),
        (1, 4),
    ]
    assert (
        passages[0].passage
        == passages[2].passage
        != passages[1].passage
        == passages[3].passage
    )


def test_groups_interleaved_replies_into_threads(spark):
    texts = [
        "Shall we meet? I could bring the maps.",
        "> I could bring\n> the maps.\nPlease do. Thanks.",
        "> shall we meet?\nNot this week.",
        "> > I could bring the maps.\n> Please do.\nI have packed them. Thanks.",
        "> > Shall we meet? I could bring the maps.\n> Not this week.\nThen next week.",
        "> Nobody said this.\nAgreed.",
    ]
    rows = [
        *((1, turn, "user", text) for turn, text in enumerate(texts)),
        (2, 9, "user", "> Shall we meet?\nWho?"),
    ]
    threads_df = build_reply_threads(messages(spark, rows))
    assert "Python" not in physical_plan(threads_df)
    assert sorted(
        [(m.turn, m.content, m.by_quote, m.context) for m in row.messages]
        for row in threads_df.collect()
    ) == [
        [
            (0, texts[0], False, False),
            (1, "Please do. Thanks.", True, False),
            (3, "I have packed them. Thanks.", True, False),
        ],
        [
            (0, texts[0], False, True),
            (2, "Not this week.", True, False),
            (4, "Then next week.", True, False),
            (5, "Agreed.", False, False),
        ],
        [(9, "Who?", False, False)],
    ]


@pytest.mark.parametrize(
    ("settings", "gathered"),
    [({}, MAX_COLLECTED_MESSAGES), (LARGE_SCALE_CONF, 10)],
    ids=["small", "huge"],
)
def test_splits_long_interleaved_threads_into_parts(spark, settings, gathered):
    rows = [(1, 0, "user", "Hello. Point -1. Point 0.")]
    rows += [
        (1, 10 * n, "user", f"> Point {n - 2}.\nHello. Point {n}.")
        for n in range(1, 61)
    ]
    with settings_applied(spark, settings):
        threads = build_reply_threads(
            messages(spark, rows), part_messages=20, gathered_messages=gathered
        ).collect()
    odd_turns = list(range(10, 610, 20))
    even_turns = list(range(20, 610, 20))
    expected = [
        (0, [0, *odd_turns[:19]]),
        (0, [0, *even_turns[:20]]),
        (1, odd_turns[19:]),
        (1, even_turns[20:]),
    ]
    assert (
        sorted(
            (row.part, [message.turn for message in row.messages]) for row in threads
        )
        == expected
    )


def test_collected_and_distributed_paths_produce_same_threads(spark):
    rng = random.Random(0)
    rows = []
    for _ in range(300):
        quote = rng.choice(
            [
                "",
                "",
                f"> Point {rng.randrange(12)}.\n",
                f"> > Point {rng.randrange(12)}.\n",
            ]
        )
        text = rng.choice([None, *(f"{quote}Point {point}." for point in range(12))])
        rows.append(
            (
                rng.choice([None, *range(11)]),
                rng.choice([None, *range(20)]),
                rng.choice([None, "a"]),
                text,
            )
        )
    messages_df = messages(spark, rows + rows[:30])
    collected, mixed = (
        sorted(map(repr, build_reply_threads(messages_df, 3, limit).collect()))
        for limit in (len(rows), 24)
    )
    assert collected == mixed
    assert all(
        feature in "".join(mixed)
        for feature in ("by_quote=True", "context=True", "part=1")
    )


def test_short_conversation_text_is_shuffled_once(spark):
    threads_df = build_reply_threads(
        messages(spark, [(1, 0, "user", "Ready?"), (1, 1, "user", "> Ready?\nYes.")])
    )
    assert set(
        re.findall(r"hashpartitioning\((.*?)#\d+L?, \d+\)", physical_plan(threads_df))
    ) == {"conversation"}


def test_very_long_messages_use_distributed_path_without_truncation(spark):
    threads_df = build_reply_threads(
        messages(spark, [(1, turn, "user", "word " * 300_000) for turn in range(3)]), 2
    )
    assert "Union" in physical_plan(threads_df)
    lengths_df = threads_df.select(
        "part", F.transform("messages.content", lambda content: F.length(content))
    )
    assert sorted(lengths_df.collect()) == [
        (0, [1_500_000, 1_500_000]),
        (1, [1_500_000]),
    ]


@pytest.mark.parametrize(
    "gathered", [MAX_COLLECTED_MESSAGES, 0], ids=["gathered", "spread"]
)
def test_handles_edge_case_rows(spark, gathered):
    rows = [
        (1, 0, None, None),
        (1, None, "user", "<|last"),
        (1, 1, "user", "twice"),
        (1, 1, "user", "twice"),
    ]
    rows += [
        (None, 0, "a", LONG_TEXT),
        (None, 1, "b", ""),
        (3, 0, "q", "?"),
        (3, 1, "a", "yes"),
        (3, 1, "a", "no"),
    ]
    threads_df = build_reply_threads(messages(spark, rows), gathered_messages=gathered)
    rendered_df = threads_df.select(apply_chat_template(F.col("messages"), "%s=%s;"))
    expected = [
        f"a={LONG_TEXT};b=;",
        "q=?;a=no;",
        "q=?;a=yes;",
        "unknown=;user=twice;user=< |last;",
    ]
    assert sorted(text for (text,) in rendered_df.collect()) == expected


def test_empty_input_produces_no_threads(spark):
    assert build_reply_threads(messages(spark, [])).count() == 0

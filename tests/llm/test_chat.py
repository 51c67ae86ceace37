"""Tests for prefix-target expansion of synthetic conversations."""

import random

import pytest
from pyspark.sql import functions as F

from effortmap.llm.chat import ChatTemplate, expand_conversations, extract_loss_text
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=(), escape="\\")


def parse_examples(examples, template=ChatTemplate()) -> list[tuple]:
    parsed_df = examples.orderBy("conv_id", "n_turns").select(
        "conv_id", template.turns_of(F.col("text")), extract_loss_text(template)
    )
    return [tuple(row) for row in parsed_df.collect()]


def test_creates_one_example_per_reply_with_preceding_turns(spark):
    turns = [
        ("system", "S"),
        ("user", "Q"),
        ("assistant", "A😀"),
        ("assistant", "B"),
        ("user", "R"),
    ]
    turns_df = make_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    first_text = "<|turn|>system<|text|>S</s><|turn|>user<|text|>Q</s><|turn|>assistant<|text|>A😀</s>"
    assert collect_sorted_rows(expand_conversations(turns_df)) == [
        (1, 3, first_text, 77, 79, False),
        (1, 4, f"{first_text}<|turn|>assistant<|text|>B</s>", 108, 109, False),
    ]
    examples = expand_conversations(turns_df, train_turn_end=True, keep_unanswered=True)
    expected = [(1, turns[:3], "A😀</s>"), (1, turns[:4], "B</s>"), (1, turns, "")]
    assert parse_examples(examples) == expected


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_control_strings_round_trip_without_injecting_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.escape,
        "<",
        "/s>",
        "[",
        "|",
        "$1",
        "\n",
        "\\",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    chats = [[(f"user{text}", text), ("assistant", text)] for text in texts]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    examples = expand_conversations(make_dataframe(spark, rows, TURNS_SCHEMA), template)
    assert parse_examples(examples, template) == list(
        zip(range(len(texts)), chats, texts)
    )
    for (text,) in examples.select("text").collect():
        assert sum(text.count(control) for control in template.controls) == 6


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (3, 0, "user", "no reply"),
    ]
    assert parse_examples(
        expand_conversations(make_dataframe(spark, rows, TURNS_SCHEMA))
    ) == [
        (None, [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")], "last"),
        (2, [("assistant", "twice")], "twice"),
        (2, [("assistant", "twice")] * 2, "twice"),
    ]


def test_long_conversations_and_texts_are_not_truncated(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(599)]
    turns.append(("assistant", "long " * 400_000))
    turns_df = make_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    examples = expand_conversations(turns_df)
    assert examples.count() == 300
    assert parse_examples(examples.filter("is_whole")) == [(1, turns, turns[-1][1])]


def test_handles_conflicting_column_names_and_empty_input(spark):
    turns_df = make_dataframe(spark, [(1, 0, "assistant", "yes")], TURNS_SCHEMA)
    conflicting_df = turns_df.withColumns(
        {name: F.lit(0) for name in ("stop", "body", "n_turns", "cuts")}
    )
    assert collect_sorted_rows(
        expand_conversations(conflicting_df)
    ) == collect_sorted_rows(expand_conversations(turns_df))
    assert expand_conversations(turns_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "change", [{"turn_end": "##"}, {"escape": "|"}, {"turn_end": "<s>"}]
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)

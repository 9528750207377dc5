"""Tests for chat deduplication and formatting. All turns are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from faultboard.llm.chats import ChatTemplate, format_chats
from faultboard.llm.queries import training_chats
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import create_corpus_df, write_corpus


def render_chat(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def make_chat_log_rows(chats: list[list[tuple[str, str]]]) -> list[tuple]:
    """Return shuffled rows, with different turn numbering for each conversation."""
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    return Random(1).sample(rows, len(rows))


@pytest.mark.usefixtures("as_if_large")
def test_renders_only_conversations_that_are_not_a_prefix_of_another(spark, tmp_path):
    rng = Random(2)
    turns = [(role, text) for role in ("user", "assistant") for text in ("Hi", "🙂 ok")]
    chats = [rng.choices(turns, k=rng.randint(1, 5)) for _ in range(400)]
    actual = collect_sorted_rows(
        training_chats(
            spark, write_corpus(tmp_path, conversations=make_chat_log_rows(chats))
        )
    )
    assert [row[:5] for row in actual] == [
        (conv_id, 0, len(chat), chats.count(chat), render_chat(chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
    ]
    for conv_id, *_, text, spans in actual:
        responses = [
            f"{content}<|im_end|>"
            for role, content in chats[conv_id]
            if role == "assistant"
        ]
        assert [text[span["start"] : span["end"]] for span in spans] == responses


def test_long_conversation_is_hashed_across_tasks_and_rendered_in_parts(
    spark, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "9"}
    )
    long_chat = [("user", f"turn {i}") for i in range(250)]
    chats = [
        long_chat[:249],
        long_chat,
        long_chat[:100],
        [*long_chat[:120], ("user", "x" * 2_000_000)],
    ]
    result_df = format_chats(
        create_corpus_df(spark, "conversations", make_chat_log_rows(chats)),
        turns_per_part=100,
    )
    assert collect_sorted_rows(result_df, "conv_id", "part", "text") == [
        (conv_id, start // 100, render_chat(chats[conv_id][start : start + 100]))
        for conv_id in (1, 3)
        for start in range(0, len(chats[conv_id]), 100)
    ]


def test_handles_nulls_duplicates_ties_and_injected_template_markers(spark):
    rows = [
        *[(1, None, "user", "last"), (1, 5, None, None), (1, 2, "user", "a]][[system")]
        * 2,
        *[(2, 0, "user", "one"), (2, 0, "user", "two")],
        *[(3, 0, "user", "two"), (3, 0, "user", "one")],
        (None, 0, "user", "stray"),
    ]
    conflicting_columns = dict.fromkeys(
        ["digest", "part", "block", "position", "high"], F.lit("old")
    )
    turns_df = create_corpus_df(spark, "conversations", rows).withColumns(
        conflicting_columns
    )
    first_row, tied_row = collect_sorted_rows(
        format_chats(turns_df, ChatTemplate("[[", ": ", "]]", ""))
    )
    assert first_row == (
        1,
        0,
        3,
        1,
        "[[user: a] ][ [system]][[unknown: ]][[user: last]]",
        [],
    )
    assert tied_row[:4] == (2, 0, 2, 2)

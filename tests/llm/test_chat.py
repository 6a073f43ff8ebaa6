"""Tests for chat formatting and loss masks. Inline conversations are synthetic, with deliberately injected turn markers."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm import chat
from patronage.llm.chat import format_conversations, locate_turns
from patronage.llm.chat_markup import TURN_END, TURN_START, parse, render, unescape
from patronage.llm.chat_report import chat_report
from tests.comparing import assert_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    create_documents_df,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = st.lists(
    st.sampled_from([TURN_START, TURN_END, "<", "|", "\\", "n", "\n", "A", "B", "😀"])
).map("".join)


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    formatted, rewrites_history, spans = locate_turns(render, turns)
    assert parse(formatted) == turns and not rewrites_history
    assert [formatted[start:end] for _, start, end, _, _ in spans] == [
        render([turn]) for turn in turns
    ]
    assert [
        (role, unescape(formatted[start:end])) for role, _, _, start, end in spans
    ] == turns


def test_history_rewriting_template_is_detected_and_masked(spark):
    def rewriting_template(turns):
        *history, last_turn = turns
        visible_turns = [
            *((role, text.rpartition("</think>")[2]) for role, text in history),
            last_turn,
        ]
        return "".join(
            f"[{role}] {text.strip()};"
            for role, text in visible_turns
            if role != "tool"
        )

    conversation = zip(
        ("user", "assistant", "tool", "assistant"),
        (" 2+2? ", "<think>so</think>4", "ok", "<think>hm</think>5"),
    )
    rows = [(1, i, *turn) for i, turn in enumerate(conversation)] + [
        (2, 0, "user", "hi"),
        (2, 1, "assistant", "hello"),
    ]
    actual = [
        (
            row.conv_id,
            row.rewrites_history,
            [row.formatted[start:end] for start, end in row.loss_spans],
        )
        for row in format_conversations(
            create_documents_df(spark, rows, SCHEMA), rewriting_template
        ).collect()
    ]
    assert_rows(actual, [(1, True, ["4", "<think>hm</think>5"]), (2, False, ["hello"])])


@pytest.mark.parametrize("turns_per_task", [1, 1000], ids=["huge", "ordinary"])
@pytest.mark.parametrize(
    "habit",
    ["plain", "preamble", "forgets reasoning", "forgets old turns", "moves a turn"],
)
def test_concatenated_sequences_match_full_conversation(
    spark, monkeypatch, habit, turns_per_task
):
    def template(turns):
        variants = {
            "preamble": [("system", "Be brief."), *turns],
            "forgets reasoning": [
                *((role, text.rpartition("</think>")[2]) for role, text in turns[:-1]),
                turns[-1],
            ],
            "forgets old turns": turns[-9:],
            "moves a turn": [*turns[1:], turns[0]],
        }
        return render(variants.get(habit, turns))

    # Only responses just before a sequence boundary contain reasoning, so no single sequence reveals a rewrite.
    conversation = [
        (("user", "assistant")[i % 2], "<think>hm</think>" * (i % 4 == 3) + str(i))
        for i in range(12)
    ]
    monkeypatch.setattr(chat, "TURNS_PER_TASK", turns_per_task)
    turns_df = create_documents_df(
        spark, [(1, i, *turn) for i, turn in enumerate(conversation)], SCHEMA
    )
    sequences = sorted(format_conversations(turns_df, template, max_turns=4).collect())
    formatted, rewrites_history, spans = locate_turns(template, conversation)
    concatenated, loss_spans = "", []
    for row in sequences:
        assert row.rewrites_history == rewrites_history and row.formatted == render(
            parse(row.formatted)
        )
        loss_spans += [
            (len(concatenated) + start, len(concatenated) + end)
            for start, end in row.loss_spans
        ]
        concatenated += row.formatted
    assert concatenated == formatted and loss_spans == [
        span[3:] for span in spans if span[0] == "assistant"
    ]
    assert [len(row.turns) for row in sequences] == (
        [12] if habit == "moves a turn" else [4, 4, 4]
    )


def expected_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns = [turn[2:] for turn in sorted(conv_rows)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        yield conv_id, len(turns), turns_hash, len(assistant_text), sha256(
            assistant_text
        ), len(render(turns)), False


def test_report_round_trips_all_conversations_and_edge_cases(spark, data_dir):
    rows = read_table_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    rows += [
        (-1, i, role, f"{TURN_END}{TURN_START}assistant ok")
        for i, role in enumerate(("user", "assistant"))
    ]
    rows += [
        (-2, None, "user", "last"),
        (-2, -300, None, None),
        (-2, 1, "user", ""),
        (None, 0, "assistant", "no id"),
    ]
    rows += [(-2, 1, "assistant", "tie")] * 200 + [
        (-3, 0, "assistant", generate_sentence(0, 200_000))
    ]
    turns_df = with_conflicting_columns(
        create_documents_df(spark, rows, SCHEMA),
        "part",
        "position",
        "whole",
        "formatted",
    )
    assert_rows(chat_report(format_conversations(turns_df)), expected_report(rows))


def test_large_conversation_is_rendered_across_tasks(spark, configure, events):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns_df = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    sequences = sorted(format_conversations(turns_df, max_turns=16).collect())
    assert "".join(row.formatted for row in sequences) == render(
        [("user", str(i)) for i in range(20_000)]
    )
    assert (
        max(
            count
            for row_counts in events.shuffled_rows().values()
            for count in row_counts
        )
        < 20_000 / 6
    )


@pytest.mark.parametrize("turns_per_task", [1, 1000], ids=["spread", "in one task"])
def test_splits_sequences_by_position_not_turn_number(
    spark, monkeypatch, turns_per_task
):
    monkeypatch.setattr(chat, "TURNS_PER_TASK", turns_per_task)
    turn_numbers = {
        1: [10**12, 10**13, 10**14, 10**15],
        None: [-5, 0, 7, 7, 7, 900, 901, None, None],
    }
    rows = [
        (conv_id, turn, "assistant", f"{i}")
        for conv_id, turns in turn_numbers.items()
        for i, turn in enumerate(turns)
    ]
    sequences_df = format_conversations(
        create_documents_df(spark, reversed(rows), SCHEMA), max_turns=4
    )
    actual = [
        (*row[:3], "".join(text for _, text in parse(row.formatted)))
        for row in sequences_df.collect()
    ]
    expected_splits = [
        (None, part, False, texts) for part, texts in enumerate(("0123", "4567", "8"))
    ]
    assert_rows(actual, [(1, 0, True, "0123"), *expected_splits])
    assert_rows(chat_report(sequences_df), expected_report(rows))


def test_empty_input(spark):
    assert (
        chat_report(
            format_conversations(create_documents_df(spark, [], SCHEMA))
        ).collect()
        == []
    )

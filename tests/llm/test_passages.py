"""Tests for shared passage detection against brute force. All texts are synthetic."""

import random

import pytest

from patronage.llm import queries
from patronage.llm.repeats import RepeatSettings, remove_repeated_substrings
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    generate_sentence,
    with_conflicting_columns,
)


def test_passage_below_min_bytes_is_reported_but_not_removed(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {short_passage} five",
        f"six {short_passage}",
        generate_sentence(1, 200),
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    passage_stats = [(1, len(passage))] * 2 + [(0, 0)] * 3
    expected = [
        (i, len(text), 0, 0, brute_force.sha256(text), *passage_stats[i])
        for i, text in enumerate(texts)
    ]
    assert_rows(queries.repeated_strings(spark, str(tmp_path)), expected)


def assert_matches_brute_force(spark, rows, settings):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "key", "data", "holder", "shared_passages"
    )
    actual = [
        (
            row.doc_id,
            row.text,
            row.key,
            [tuple(span) for span in row.shared_passages],
            bytes(row.kept_bytes),
        )
        for row in remove_repeated_substrings(docs_df, settings).collect()
    ]
    passages = brute_force.shared_passages(rows, settings.passage_words)
    deduplicated = brute_force.remove_repeated_spans(
        [text for _, text in rows], settings.min_bytes
    )
    assert_rows(
        actual,
        [
            (*row, "theirs", spans, kept_bytes)
            for row, spans, (_, kept_bytes) in zip(rows, passages, deduplicated)
        ],
    )


def test_edge_cases_and_word_count_boundary(spark):
    passage = generate_sentence(1, 51)
    intra_doc_passage = generate_sentence(2, 60)
    words = generate_sentence(3, 60).split()
    long_text = generate_sentence(4, 30_000)
    texts = [
        None,
        "",
        " " * 500,
        passage,
        "é\t" + passage.replace(" ", " \r\n"),
        passage.upper(),
        replace_words(passage, 50),
    ]
    texts += [
        f"{intra_doc_passage} {intra_doc_passage}",
        " ".join(words[:30]),
        " ".join(words[30:]),
        " ".join(words),
        "x " * 51,
        "x " * 900,
    ]
    texts += [
        "ü " * 50,
        "ü " * 70,
        long_text,
        replace_words(long_text[70_000:73_000], 100, 140, 300),
    ]
    rows = [
        *enumerate(texts),
        *[(20, generate_sentence(5, 90))] * 2,
        (20, passage),
        (None, passage),
        (None, generate_sentence(6, 90)),
    ]
    assert_matches_brute_force(spark, rows, RepeatSettings(passage_words=51))


@pytest.mark.parametrize("crowded_bytes", [300, 1 << 20])
def test_finds_all_passages_with_skewed_anchors(spark, monkeypatch, crowded_bytes):
    monkeypatch.setattr("patronage.llm.passages.HOT_WINDOW_ROWS", 5)
    rng = random.Random(0)
    fragments = [generate_sentence(seed, rng.randint(1, 12)) for seed in range(25)] + [
        "a b " * 10
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(150)]
    texts += [generate_sentence(30, 20)] * 40 + [f"{generate_sentence(31, 15)} " * 40]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts)],
        RepeatSettings(4000, 10_000, crowded_bytes, passage_words=9),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "few words"), (3, "few words")]])
def test_empty_input_or_short_documents(spark, rows):
    assert_matches_brute_force(spark, rows, RepeatSettings(passage_words=51))


def test_rejects_zero_passage_words():
    with pytest.raises(ValueError, match="passage_words"):
        RepeatSettings(passage_words=0)

"""Tests for line cleaning and document quality filtering. Inline texts are synthetic, some deliberately low quality."""

import random

import pytest

from patronage.llm import queries
from patronage.llm.quality import clean_lines
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_no_shuffle_or_python_udf,
    create_documents_df,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a a a a ",
        "😀",
        "<#>",
        "\n",
        "\n\n",
        "\r",
        "\x0b",
        "\u00a0",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "x " * 8,
        "x " * 9,
        generate_sentence(0, 100_000) + " tail " + generate_sentence(0, 50),
        "y\n" * 50_000,
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "kept",
        "N_WORDS",
        "fields",
    )
    result_df = clean_lines(docs_df).select("text", "fields", *COUNT_COLUMNS)
    assert_rows(
        result_df,
        [(text, "theirs", *brute_force.quality_counts(text)) for text in texts],
    )


@pytest.mark.parametrize(
    "line, fault",
    [
        ("Home | About us | Contact", "navigation"),
        ("Shop » Garden » Tools", "navigation"),
        ("© 2024 Example. All Rights Reserved.", "boilerplate"),
        ("Click here", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("win$$$ big### today***.", "punctuation"),
    ],
)
def test_removes_low_quality_lines_and_rejects_documents_with_too_many(
    spark, line, fault
):
    article = f'{generate_sentence(1, 30)}\n\nThey said: "Yes."\r\n{generate_sentence(2, 30)} See you at 9'
    low_quality_text = "\n".join(
        [generate_sentence(3, 25), *(f"{i} {line}" for i in range(20))]
    )
    accepted, rejected = (
        clean_lines(
            create_documents_df(
                spark, [(1, f"{line}\n{article}"), (2, low_quality_text)]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (accepted.clean_text, accepted[f"n_{fault}_lines"], accepted.kept) == (
        article,
        1,
        True,
    )
    assert (rejected.base_failed, rejected.kept) == (False, False)


def test_empty_input(spark):
    assert clean_lines(create_documents_df(spark, [])).collect() == []


def test_query_matches_quality_labels(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_no_shuffle_or_python_udf(result_df)
    predictions = {
        row.doc_id: row.kept for row in result_df.collect() if not row.base_failed
    }
    labels = [
        row
        for row in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    assert sum(
        predictions[doc_id] == bool(label) for doc_id, label in labels
    ) >= 0.99 * len(labels)

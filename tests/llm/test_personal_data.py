"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from patronage.llm import boosting
from patronage.llm.personal_data import STRICT_KINDS, find_personal_data, fit_span_model
from patronage.llm.spans import span_report
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_no_shuffle_or_python_udf,
    create_documents_df,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int>>"
NUMBER_TEMPLATES = (
    ("my card is", "{:016d}", 16, True),
    ("then", "{:016d}", 16, True),
    ("order", "{:016d}", 16, False),
    ("call", "(212) 555-{:04d}", 4, True),
    ("part", "212-555-{:04d}", 4, False),
    ("in", "{:04d}", 4, False),
)


def generate_labelled_rows(seed, num_rows):
    rng, rows = random.Random(seed), []
    for _ in range(num_rows):
        context, number_format, num_digits, is_pii = rng.choice(NUMBER_TEMPLATES)
        prefix = f"{generate_sentence(rng.random(), 4)} {context} "
        value = number_format.format(rng.randrange(10**num_digits))
        rows.append(
            (
                f"{prefix}{value} {generate_sentence(rng.random(), 3)}",
                [(len(prefix), len(prefix + value))] * is_pii,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        create_documents_df(
            spark,
            [*generate_labelled_rows(0, 600), (None, None), ("no 12", None)],
            LABELLED_SCHEMA,
        )
    )


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (2_000, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 1] > 2)
    trees = boosting.fit_trees(
        features[:1_500], labels[:1_500], count=10, depth=3, rate=0.5
    )
    margins = boosting.predict_margins(trees, features[1_500:])
    assert ((margins > 0) == labels[1_500:]).all()
    features_df = create_documents_df(
        spark, [(row,) for row in features[1_500:].tolist()], "features array<int>"
    )
    assert_rows(
        features_df.select(boosting.margin_column(trees, col("features"))),
        [(margin,) for margin in margins.tolist()],
    )


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    labels = rng.random(len(margins)) < boosting.sigmoid(0.5 * margins - 1)
    assert boosting.fit_calibration(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )


def test_accuracy_on_held_out_sentences(spark, model):
    rows = generate_labelled_rows(1, 300)
    actual = find_personal_data(
        create_documents_df(spark, [(i, text) for i, (text, _) in enumerate(rows)]),
        model,
    ).collect()
    # An order number that happens to pass the card checksum is reported regardless of the model's prediction.
    expected = [
        {*spans, *(span[1:] for span in brute_force.find_pii_spans(text))}
        for text, spans in rows
    ]
    assert sum(
        {span[1:] for span in row.spans} == expected[row.doc_id] for row in actual
    ) >= 0.98 * len(rows)


def test_strict_spans_match_brute_force(spark, model, data_dir):
    rng = random.Random(0)
    fragments = [
        "4111 1111 1111 1111",
        "+1",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "555 0100",
        "😀",
        "é",
        *"..-- @_(1\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_500)
    ]
    texts += [text for (text,) in read_table_rows(data_dir, "documents", "text")]
    report_df = span_report(
        find_personal_data(create_documents_df(spark, enumerate(texts)), model),
        STRICT_KINDS,
    )
    assert_no_shuffle_or_python_udf(report_df)
    for row in report_df.collect():
        spans = brute_force.find_pii_spans(texts[row.doc_id])
        counts = tuple(sum(span[0] == kind for span in spans) for kind in STRICT_KINDS)
        assert row[1:6] == (
            *counts,
            brute_force.sha256(brute_force.format_spans(spans)),
        ), texts[row.doc_id]
        assert all(
            brute_force.format_spans([span]) in row.spans.split(",") for span in spans
        )


def test_redacts_edge_cases_and_very_long_texts(spark, model):
    long_prefix = "a" * 200_000 + " @ " + "1 " * 100_000 + "x" + "7" * 200_000
    cases = [
        (None, None),
        ("", ""),
        ("😀 jo@example.org, +1 (212) 555-0100.", "😀 [EMAIL], [PHONE]."),
        ("10.0.0.1@example.org10", "[EMAIL]"),
        ("order 7301958264017395", "order 7301958264017395"),
        ("my card is 7301958264017395", "my card is [CARD]"),
        (f"{long_prefix} at 10.0.0.1", f"{long_prefix} at [IP]"),
        ("é 10.0.0.1 " * 5_000, "é [IP] " * 5_000),
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text, _ in cases]),
        "spans",
        "fields",
    )
    result_df = span_report(find_personal_data(docs_df, model), STRICT_KINDS).select(
        "redacted_text"
    )
    assert_rows(result_df, [(redacted,) for _, redacted in cases])


def test_empty_training_set_and_empty_input(spark):
    untrained_model = fit_span_model(create_documents_df(spark, [], LABELLED_SCHEMA))
    result_df = find_personal_data(
        create_documents_df(spark, [(1, "jo@example.org 212-555-0100")]),
        untrained_model,
    )
    assert [tuple(span) for span in result_df.first().spans] == [("email", 0, 14)]
    assert (
        find_personal_data(create_documents_df(spark, []), untrained_model).collect()
        == []
    )

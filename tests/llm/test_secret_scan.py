"""Tests for secret scanning. All keys, passwords and digests are synthetic."""

import hashlib
import random
import string
import uuid

from patronage.llm import queries
from patronage.llm.secret_scan import PATTERN_KINDS, find_secrets
from patronage.llm.spans import span_report
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)


def expected_base_columns(doc_id, text):
    spans = brute_force.find_secret_spans(text)
    counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
    return doc_id, *counts, brute_force.sha256(brute_force.format_spans(spans))


def detect_random_secrets(spark, candidates):
    rows = find_secrets(
        create_documents_df(
            spark, [(0, f"é 😀 {candidate} end") for candidate in candidates]
        )
    ).collect()
    return [
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "random"
    ]


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "x.y",
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    texts += [
        None,
        "",
        f"{generate_sentence(0, 100_000)} secret=abcdef",
        "aB3" * 100_000,
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "spans",
        "base_spans",
        "n_hex",
    )
    report_df = span_report(find_secrets(docs_df), PATTERN_KINDS).drop(
        "spans", "redacted_text"
    )
    assert_rows(report_df, [expected_base_columns(None, text) for text in texts])


def test_detects_random_keys_in_unknown_formats(spark):
    rng = random.Random(0)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        for _ in range(300)
    ]
    detected = detect_random_secrets(spark, keys)
    assert set(detected) <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_does_not_flag_digests_or_identifiers(spark):
    non_secrets = [
        hashlib.sha1(b"").hexdigest().upper(),
        str(uuid.UUID(bytes=hashlib.md5(b"").digest())),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "parseXMLHttpRequest2",
        "MAX_QX_RETRY_CNT_V2",
        "usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrt",
        "4830175926480317",
    ]
    assert detect_random_secrets(spark, non_secrets) == []


def test_empty_input(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_redacts_secrets(spark, data_dir):
    report_rows = queries.secret_findings(spark, data_dir).collect()
    expected = [
        expected_base_columns(*row)
        for row in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows([row[:5] for row in report_rows], expected)
    assert not any(
        brute_force.find_secret_spans(row.redacted_text) for row in report_rows
    )

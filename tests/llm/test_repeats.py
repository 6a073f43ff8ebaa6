"""Tests for suffix sorting and substring deduplication against brute force. All texts are synthetic."""

import os
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries
from patronage.llm.induced_sort import iter_suffixes_descending
from patronage.llm.repeats import RepeatSettings, remove_repeated_substrings
from tests.comparing import assert_rows, assert_scalable_plans
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)

RUNS = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 4)), max_size=40)


@settings(max_examples=60, deadline=None)
@given(
    RUNS,
    st.integers(1, 4),
    st.sampled_from([1, 7, 400]),
    st.sampled_from([8, 128, 4096]),
)
def test_suffix_order_and_lcp_lengths(runs, num_copies, max_lcp, memory_budget):
    text = [symbol for symbol, length in runs for _ in range(length)] * num_copies + [0]
    positions, lcp_lengths = (
        np.concatenate(chunks).tolist()
        for chunks in zip(
            *iter_suffixes_descending(np.array(text), max_lcp, memory_budget)
        )
    )
    assert positions == sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    common_prefixes = [
        os.path.commonprefix([text[left:], text[right:]])
        for left, right in zip(positions, positions[1:])
    ]
    assert lcp_lengths == [
        0,
        *(min(len(prefix), max_lcp) for prefix in common_prefixes),
    ]


def test_shard_sort_peak_memory_is_below_suffix_array_size():
    text = np.append(
        np.random.default_rng(0).integers(1, 5, 600_000, np.uint8), np.uint8(0)
    )
    tracemalloc.start()
    checksum = sum(
        int(positions.sum())
        for positions, _ in iter_suffixes_descending(text, 400, memory=8192)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert checksum == sum(range(len(text)))
    assert peak_bytes < 4 * len(text)


def assert_matches_brute_force(spark, rows, repeat_settings):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "key", "result", "data", "start", "kept_bytes"
    )
    actual = [
        (
            row.doc_id,
            row.text,
            row.key,
            [tuple(span) for span in row.removed_spans],
            bytes(row.kept_bytes),
        )
        for row in remove_repeated_substrings(docs_df, repeat_settings).collect()
    ]
    expected = brute_force.remove_repeated_spans(
        [text for _, text in rows], repeat_settings.min_bytes
    )
    assert_rows(
        actual, [(*row, "theirs", *result) for row, result in zip(rows, expected)]
    )


def test_edge_cases_and_min_bytes_boundary(spark):
    passage = generate_sentence(1, 99)[:400]
    short_passage = generate_sentence(2, 99)[:399]
    split_passage = generate_sentence(3, 99)[:500]
    long_text = generate_sentence(4, 60_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                f"<{passage}>",
                f"({passage})",
                f"<{short_passage}>",
                f"({short_passage})",
                "a" * 401,
                "b" * 400,
            ]
        ),
        *enumerate(
            [
                split_passage[:250],
                split_passage[250:],
                split_passage,
                "é" + "ü" * 300 + "ä",
                long_text,
                long_text[70_000:71_000],
            ],
            start=10,
        ),
        *[(20, generate_sentence(5, 90))] * 2,
        (20, generate_sentence(6, 90)),
        (None, passage),
        (None, generate_sentence(7, 90)),
    ]
    assert_matches_brute_force(spark, rows, RepeatSettings())


@pytest.mark.parametrize("crowded_bytes", [200, 1 << 20])
def test_matches_brute_force_with_skewed_anchors_and_low_memory(spark, crowded_bytes):
    rng = random.Random(0)
    fragments = [generate_sentence(seed, rng.randint(1, 12)) for seed in range(25)] + [
        "ab" * 30,
        "x" * 45,
    ]
    rows = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(150)
        )
    )
    assert_matches_brute_force(
        spark, rows, RepeatSettings(40, 10_000, crowded_bytes, 2048)
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir, events):
    doc_ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force.remove_repeated_spans(texts, 400)
        )
    ]
    passages = brute_force.shared_passages([*zip(doc_ids, texts)], 51)
    expected = [
        (*row, len(spans), sum(end - start for start, end in spans))
        for row, spans in zip(expected, passages)
    ]
    assert_rows(queries.repeated_strings(spark, data_dir), expected)
    assert_scalable_plans(events)

"""Tests for SimHash search and benchmark decontamination. Inline items and documents are synthetic."""

import random

import numpy as np
import pytest

from patronage.llm import queries
from patronage.llm.decontamination import ContaminationSettings, detect_contamination
from patronage.llm.simhash import HammingIndex, window_fingerprints
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def pairs(result_df):
    return {
        (row.doc_id, item_id) for row in result_df.collect() for item_id in row.item_ids
    }


def test_fingerprints_match_weighted_majority_vote():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 1 << 64, 5_000, np.uint64)
    weights = rng.integers(1, 5, 5_000)
    votes = (
        np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    ) * weights[:, None]
    for size, actual in window_fingerprints(features, weights, [6, 48, 3072]).items():
        expected = [
            np.packbits(votes[i : i + size].sum(0) > 0).view(np.uint64)[0]
            for i in range(0, 5_001 - size, 7)
        ]
        assert actual[::7].tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 5, 7])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(0)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(900)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 9)) for i in range(900)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


def test_recall_on_edited_and_truncated_items(spark):
    rng = random.Random(0)
    items = [(i, generate_sentence(i, rng.randint(14, 90))) for i in range(150)]
    docs = []
    for i in range(600):
        words = items[i % 150][1].split(" ")
        edited = replace_words(
            " ".join(words), *rng.sample(range(len(words)), rng.randint(1, 2))
        )
        passage = edited if i % 4 else " ".join(words[: len(words) * 9 // 10])
        docs.append(
            (
                i,
                f"{generate_sentence(-i - 1000, 40)} {passage} {generate_sentence(i + 5000, 40)}",
            )
        )
    actual = pairs(
        detect_contamination(
            create_documents_df(spark, docs),
            create_documents_df(spark, items, ITEMS_SCHEMA),
        )
    )
    expected = brute_force.leaks(docs, items)
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 300


@pytest.mark.parametrize(
    ("dropped", "added"),
    [(0, 5), (0, 200), (3, 0), (3, 3)],
    ids=["inserted", "far apart", "deleted", "replaced"],
)
def test_detects_mid_item_edits_down_to_similarity_threshold(spark, dropped, added):
    items = [
        (item_id, generate_sentence(item_id, 15 + item_id % 45))
        for item_id in range(180)
    ]
    docs = []
    for item_id, text in items:
        words = text.split(" ")
        middle = len(words) // 2
        words[middle : middle + dropped] = generate_sentence(
            item_id + 1000, added
        ).split(" ")[:added]
        docs.append(
            (
                item_id,
                " ".join(
                    [
                        generate_sentence(item_id + 2000, 40),
                        *words,
                        generate_sentence(item_id + 3000, 40),
                    ]
                ),
            )
        )
    expected = brute_force.leaks(docs, items)
    assert 90 < len(expected) < len(items)
    assert (
        pairs(
            detect_contamination(
                create_documents_df(spark, docs),
                create_documents_df(spark, items, ITEMS_SCHEMA),
            )
        )
        == expected
    )


def test_counts_each_shingle_once_per_item(spark):
    items = [(1, "a b c d e f g h"), (2, "a b c d e f g"), (3, "a b c d e x y z")]
    docs = [
        (1, "a b c d e f g"),
        (2, "a b c d e " * 9),
        (3, "f g h"),
        (4, "d e f g h, b c d e f g"),
    ]
    result_df = detect_contamination(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, ITEMS_SCHEMA),
    )
    expected = [(1, [1, 2], 1.0), (2, [], 0.0), (3, [], 0.0), (4, [1], 0.75)]
    assert_rows(result_df.select("doc_id", "item_ids", "similarity"), expected)


def test_edge_cases_with_multi_block_benchmark(spark):
    medium_item = generate_sentence(1, 30)
    short_item = generate_sentence(2, 5)
    long_item = generate_sentence(3, 9_000)
    items = [
        (1, medium_item),
        (1, medium_item),
        (2, short_item),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "too short"),
        (None, generate_sentence(4, 20)),
    ]
    cases = [
        (1, None, False, []),
        (2, "", False, []),
        (3, "too short", False, []),
        (4, medium_item.upper().replace(" ", ",\n"), True, [1]),
        (
            5,
            f"{generate_sentence(5, 150_000)} {short_item} {medium_item}",
            True,
            [1, 2],
        ),
        (6, medium_item[:90], False, []),
        (7, medium_item[90:], False, []),
        (8, long_item, True, [3]),
        (8, long_item, True, [3]),
        (8, generate_sentence(6, 50), False, []),
        (None, generate_sentence(4, 20), True, []),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "key",
        "result",
        "item_ids",
    )
    result_df = detect_contamination(
        docs_df,
        create_documents_df(spark, items, ITEMS_SCHEMA),
        ContaminationSettings(block_bytes=20_000),
    )
    assert_rows(result_df.select("doc_id", "text", "contaminated", "item_ids"), cases)


def test_empty_documents_or_benchmark(spark):
    rows = [(1, generate_sentence(1, 30))]
    empty_rows = []
    assert (
        detect_contamination(
            create_documents_df(spark, empty_rows),
            create_documents_df(spark, rows, ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        not detect_contamination(
            create_documents_df(spark, rows),
            create_documents_df(spark, empty_rows, ITEMS_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_query_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force.leaks(
        docs, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert expected and pairs(queries.benchmark_leaks(spark, data_dir)) == expected

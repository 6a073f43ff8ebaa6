"""Tests for the Jaccard join and connected components against brute force. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import queries
from patronage.llm.components import connected_components
from patronage.llm.jaccard import JaccardSettings, jaccard_join, near_duplicate_groups
from patronage.llm.signature_tree import UnionFind, find_similar_pairs
from tests.comparing import assert_rows, assert_scalable_plans
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)

SMALL_TILES = JaccardSettings(common_shingles=40, tile_shingles=150, tile_documents=2)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=30),
    st.sampled_from([30, 75, 100]),
)
def test_signature_tree_matches_brute_force(sets, threshold_pct):
    actual = find_similar_pairs(
        [np.array(sorted(shingles)) for shingles in sets],
        threshold_pct,
        range(len(sets)),
        UnionFind(),
    )
    assert sorted((*sorted(pair), overlap) for *pair, overlap in actual) == [
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(range(len(sets)), 2)
        if 100 * len(sets[left] & sets[right])
        >= threshold_pct * len(sets[left] | sets[right])
    ]


def test_large_near_duplicate_cluster_yields_only_spanning_tree_edges():
    sets = [np.array([*range(40), 100 + i]) for i in range(5_000)]
    union_find = UnionFind()
    num_edges = 0
    for left, right, _ in find_similar_pairs(sets, 75, range(len(sets)), union_find):
        union_find.unite(left, right)
        num_edges += 1
    assert num_edges == len(sets) - 1


def generate_near_threshold_rows():
    """Generate variants of a few texts, with many pairs near the similarity threshold."""
    rng = random.Random(0)
    texts = [
        replace_words(
            generate_sentence(seed % 3, 60),
            *rng.sample(range(60), rng.randint(1, 3)),
            word=f"w{seed}",
        )
        for seed in range(150)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_finds_all_similar_pairs_across_tiles(spark):
    rows = generate_near_threshold_rows()
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force.jaccard_links(rows).items()
    ]
    rows += [(1000 + i, rows[i % 4][1]) for i in range(10)]
    join_result = jaccard_join(
        create_documents_df(
            spark, [*rows, (None, rows[0][1]), (2000, None), (2001, None)]
        ),
        SMALL_TILES,
    )
    assert_rows(join_result.pairs, expected)
    degrees = Counter(
        doc_id for pair in brute_force.jaccard_links(rows) for doc_id in pair
    )
    assert_rows(
        join_result.link_counts(), [(doc_id, degrees[doc_id]) for doc_id, _ in rows]
    )
    assert_rows(
        near_duplicate_groups(create_documents_df(spark, rows), SMALL_TILES),
        brute_force.near_duplicate_groups(rows),
    )


def test_edge_cases_and_threshold_boundary(spark):
    long_text = generate_sentence(0, 120_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\nWORDS ", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, "a b c d e f g", 3, 8),
        (9, "a b c d e f g h", 4, 8),
        (10, "a b c d e f", 2, 10),
        (11, long_text, 119_996, 11),
        (12, replace_words(long_text, *range(0, 9_000, 3)), 119_996, 11),
        (13, "twice the same", 1, 13),
        (13, "twice the same", 1, 13),
        (14, "two words", 1, 4),
        (14, "other words", 1, 4),
        (None, "two words", 1, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "block",
        "label",
        "n_shingles",
    )
    assert_rows(
        near_duplicate_groups(docs_df),
        [
            (doc_id, num_shingles, group_id)
            for doc_id, _, num_shingles, group_id in cases
        ],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(1000), 60)
    edges = [sorted(edge, reverse=True) for edge in zip(nodes, nodes[1:])]
    result_df = connected_components(
        create_documents_df(spark, edges, "high long, low long")
    )
    assert_rows(result_df, [(node, min(nodes)) for node in nodes if node != min(nodes)])


def test_query_matches_brute_force(spark, data_dir, events):
    expected = brute_force.near_duplicate_groups(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicates(spark, data_dir), expected)
    assert_scalable_plans(events)

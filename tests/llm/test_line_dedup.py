"""Tests for patience diff and duplicate block removal. All texts are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm import line_dedup, queries, salting
from patronage.llm.line_dedup import remove_duplicate_lines
from patronage.llm.patience import align, common_blocks
from tests.comparing import assert_rows, assert_scalable_plans
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_sentence,
    read_table_rows,
    with_conflicting_columns,
)


def lines(*seeds):
    return "\n".join(
        generate_sentence(seed, 12) if isinstance(seed, int) else seed for seed in seeds
    )


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_alignment_is_common_subsequence(left, right):
    pairs = align(left, right)
    assert all(left[left_idx] == right[right_idx] for left_idx, right_idx in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert bool(pairs) == bool(set(left) & set(right))


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_of_unique_lines_matches_lcs_length(left, right):
    assert len(align(left, right)) == lcs_length(left, right)


def test_prefers_unique_lines_as_anchors():
    assert common_blocks("x...ABy", "zAB...w") == [[4, 5]]
    assert common_blocks("ABxCD", "ABCD") == [[0, 1], [3, 4]]


def test_known_duplicate_blocks_and_edge_cases(spark):
    long_text = lines(*range(1000, 21_000))
    cases = [
        (1, lines(1, "Yes.", 2, 3, "No."), lines(1, "Yes.", 2, 3, "No."), []),
        (
            2,
            lines(4, 1, "Yes.", f" {generate_sentence(2, 12)}\r", 5, "No."),
            lines(4, 5, "No."),
            [1],
        ),
        (3, lines(6, "Yes.", 7), lines(6, "Yes.", 7), []),
        (4, lines(3, 8, 6), lines(8), [1, 3]),
        (5, lines(3, 8, 6), "", [1, 3, 4]),
        (6, None, None, []),
        (7, "", "", []),
        (8, "", "", []),
        (9, lines(9), lines(9), []),
        (9, lines(9), lines(9), []),
        (9, lines(10, 1), lines(10), [1]),
        (None, lines(1), lines(1), []),
        (10, long_text, long_text, []),
        (11, lines(11, long_text, 12), lines(11, 12), [10]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "key",
        "result",
        "lines",
        "n_lines",
    )
    result_df = remove_duplicate_lines(docs_df).select(
        "doc_id", "text", "copied_from", "key"
    )
    assert_rows(
        result_df,
        [
            (doc_id, expected_text, source_ids, "theirs")
            for doc_id, _, expected_text, source_ids in cases
        ],
    )


def test_removes_frequent_duplicates_and_passages_but_keeps_common_heading(spark):
    passage = generate_sentence(0, 60)
    rows = [(doc_id, lines(1)) for doc_id in range(100)]
    rows += [(doc_id, lines(2, doc_id)) for doc_id in range(100, 200)]
    rows += [(doc_id, lines(doc_id, passage)) for doc_id in range(200, 300)]
    expected = [rows[0], *((doc_id, "") for doc_id in range(1, 100)), *rows[100:201]]
    expected += [(doc_id, lines(doc_id)) for doc_id in range(201, 300)]
    assert_rows(
        remove_duplicate_lines(create_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )


@pytest.mark.parametrize("holders", [2, 21])
def test_deduplication_is_independent_of_document_frequency(spark, holders):
    rows = [
        (doc_id, lines(0, doc_id, 1, doc_id + 100))
        for doc_id in range(10, 10 + holders)
    ]
    expected = [
        rows[0],
        *((doc_id, lines(0, doc_id, doc_id + 100)) for doc_id, _ in rows[1:]),
    ]
    assert_rows(
        remove_duplicate_lines(create_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_removes_block_whose_lines_first_appeared_in_separate_documents(spark):
    first_line = "The first half of a block"
    second_line = "and its second, short half."
    cases = [
        (1, lines(1, first_line, "No."), lines(1, first_line, "No."), []),
        (2, lines(2, second_line, "Yes."), lines(2, second_line, "Yes."), []),
        (
            3,
            lines(3, first_line, second_line, 4, "No.", "Yes."),
            lines(3, first_line, second_line, 4, "No.", "Yes."),
            [],
        ),
        (4, lines(5, first_line, second_line), lines(5), [3]),
        (5, lines("No.", "Yes."), "", [3]),
        (6, lines(6, 4, "Yes."), lines(6, "Yes."), [3]),
        (7, lines(7, 4, "Yes."), lines(7), [3, 6]),
        (8, lines(8, 4, 3, 9, 4), lines(8, 9), [3]),
    ]
    result_df = remove_duplicate_lines(
        create_documents_df(spark, [case[:2] for case in cases])
    ).select("doc_id", "text", "copied_from")
    assert_rows(
        result_df,
        [
            (doc_id, expected_text, source_ids)
            for doc_id, _, expected_text, source_ids in cases
        ],
    )


@pytest.mark.parametrize("corpus", ["drawn", "table"])
def test_removes_all_aligned_blocks_and_only_duplicates(spark, data_dir, corpus):
    rng = random.Random(0)
    line_pool = [
        "",
        "",
        generate_sentence(0, 60),
        *(generate_sentence(seed, 1 + seed % 9) for seed in range(1, 25)),
    ]
    random_rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))).strip())
        for i in range(400)
    ]
    rows = (
        random_rows
        if corpus == "drawn"
        else read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    duplicates = brute_force.find_duplicate_lines(rows)
    aligned = brute_force.find_duplicate_lines(rows, common_blocks)
    assert all(
        aligned[doc_id] <= line_indices for doc_id, line_indices in duplicates.items()
    )
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line_idx, line in enumerate(text.split("\n"))
                if line_idx not in duplicates[doc_id]
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows(
        remove_duplicate_lines(create_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_large_document_is_aligned_with_all_overlapping_documents(spark):
    count = 20_000
    earlier_docs = [(i, lines(i)) for i in range(count)]
    large_doc = (count, "\n\n".join(lines(i) for i in range(2 * count)))
    later_docs = [(i + 1, lines(i, -i - 10 * count)) for i in range(count, 2 * count)]
    result_df = remove_duplicate_lines(
        create_documents_df(spark, [*earlier_docs, large_doc, *later_docs])
    )
    expected = [(doc_id, 0, []) for doc_id, _ in earlier_docs] + [
        (doc_id, 1, [count]) for doc_id, _ in later_docs
    ]
    assert_rows(
        result_df.select("doc_id", "n_deleted_lines", "copied_from"),
        [*expected, (count, count, list(range(count)))],
    )


@pytest.mark.parametrize(
    "original", [lines(0), lines(0, 1, 2)], ids=["shorter", "longer"]
)
def test_hot_line_and_source_document_are_distributed_across_tasks(
    spark, configure, events, monkeypatch, original
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(line_dedup, "HOLDERS_PER_TASK", 10)
    monkeypatch.setattr(line_dedup, "PARTNERS_PER_TASK", 10)
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 1)
    later_ids = range(10, 3010)
    docs_df = create_documents_df(
        spark, [(0, original), *((doc_id, lines(0, doc_id)) for doc_id in later_ids)]
    )
    result_df = remove_duplicate_lines(
        docs_df, line_dedup.OverlapSettings(passage_chars=40)
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(0, original), *((doc_id, lines(doc_id)) for doc_id in later_ids)],
    )
    assert all(
        max(row_counts) < sum(row_counts) / 4
        for row_counts in events.shuffled_rows().values()
        if sum(row_counts) >= len(later_ids)
    )


def test_empty_input(spark):
    assert remove_duplicate_lines(create_documents_df(spark, [])).collect() == []


def test_query_empties_duplicate_documents_and_keeps_first_occurrences(
    spark, data_dir, events
):
    before = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    after = dict(
        queries.deduplicated_lines(spark, data_dir).select("doc_id", "text").collect()
    )
    seen_texts, seen_lines = set(), set()
    for doc_id, text in sorted(before.items()):
        assert set(text.split("\n")) - seen_lines <= set(after[doc_id].split("\n"))
        assert text not in seen_texts or after[doc_id] == ""
        seen_texts.add(text)
        seen_lines.update(text.split("\n"))
    assert_scalable_plans(events)

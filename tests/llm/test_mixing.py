"""Tests for mixing sources to their target sizes. Inline documents are synthetic."""

from collections import Counter

import pytest

from patronage.llm import queries
from patronage.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_sentence,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
CYCLIC_WEIGHTS = cyclic_weights((3, 1, 2))


def assert_plan_meets_targets(plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.source_targets(source_sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 1
    )


def test_edge_cases(spark):
    sources = ["a", "B", "", None, "😀", "\uffff", "big"]
    rows = [
        (doc_id, generate_sentence(doc_id, 1 + doc_id % 40), sources[doc_id % 7])
        for doc_id in range(300)
    ]
    rows += [
        (1, None, "a"),
        (2, "", "wordless"),
        (None, "no id", None),
        (3, generate_sentence(0, 100_000), "big"),
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows, SCHEMA),
        "key",
        "range",
        "Size",
        "offset",
        "document",
    )
    plan = plan_mix(docs_df, CYCLIC_WEIGHTS).collect()
    expected = [(*row, len(brute_force.split_words(row[1])), "theirs") for row in rows]
    assert_rows([(*row[:3], row.size, row.range) for row in plan], expected)
    assert_plan_meets_targets(plan)


def test_mix_matches_word_budgets_exactly(spark):
    rows = [
        (doc_id, f"\n{generate_sentence(doc_id, 10)}", "web" if doc_id > 9 else "books")
        for doc_id in range(100)
    ]
    docs_df = create_documents_df(
        spark, [*rows, (100, generate_sentence(0, 10), "spam")], SCHEMA
    )
    mixed_rows = mix_sources(
        docs_df, named_weights({"web": 3, "books": 1}), MixSettings(1.0, max_epochs=4)
    ).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert rows[row.doc_id][1].startswith(row.text) and row.size == len(
            row.text.split()
        )
        word_counts[row.source, row.epoch] += row.size
    assert word_counts == {
        ("web", 0): 758,
        ("books", 0): 100,
        ("books", 1): 100,
        ("books", 2): 53,
    }


def test_skewed_source_is_distributed_and_plan_is_independent_of_partitioning(
    spark, configure, events
):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "if(id % 10 > 0, 'hot', 'cold') AS source"
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    baseline_plan = plan_mix(docs_df, CYCLIC_WEIGHTS).collect()
    assert (
        max(
            count
            for row_counts in events.shuffled_rows().values()
            for count in row_counts
        )
        < 30_000 / 4
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sorted(plan_mix(docs_df.repartition(5), CYCLIC_WEIGHTS).collect()) == sorted(
        baseline_plan
    )


def test_empty_input(spark):
    assert (
        mix_sources(create_documents_df(spark, [], SCHEMA), CYCLIC_WEIGHTS).collect()
        == []
    )


def test_query_meets_source_targets(spark, data_dir):
    assert_plan_meets_targets(queries.source_mix(spark, data_dir).collect())

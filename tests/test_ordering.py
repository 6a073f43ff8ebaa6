"""Test distributed row positions, ranks and quantiles against an in-memory Python sort."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, ceil, lit

from patronage.operators.ordering import (
    select_rows_at_positions,
    value_counts,
    with_descending_rank,
    with_position,
)
from patronage.operators.quantiles import quantiles
from tests.building import create_df
from tests.comparing import assert_rows

SCHEMA = "id long, grp string, value decimal(18,2)"

# Cover ties, nulls, both signs, and adjacent decimals that are indistinguishable at double precision.
BOUNDARY_VALUES = [
    None,
    *map(
        Decimal,
        ("0", "0.01", "-0.01", "5", "-5", "9999999999999999.98", "9999999999999999.99"),
    ),
]
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "b"]),
        st.sampled_from(BOUNDARY_VALUES) | st.decimals(-1000, 1000, places=2),
    ),
    min_size=10,
    max_size=60,
)


def on_generated_rows(test):
    fast_settings = settings(
        max_examples=2,
        deadline=None,
        database=None,
        derandomize=True,
        phases=[Phase.explicit, Phase.generate],
        suppress_health_check=[HealthCheck.function_scoped_fixture],
    )
    boundary_example = example(
        rows=[
            (group, value)
            for group in (None, "a", "a")
            for value in BOUNDARY_VALUES[::-1]
        ]
    )
    return fast_settings(boundary_example(given(rows=ROWS)(test)))


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def sorted_groups(rows):
    sorted_rows = sorted(
        add_row_ids(rows), key=lambda row: (row[2] is not None, row[2] or 0, row[0])
    )
    return [
        [row for row in sorted_rows if row[1] == group]
        for group in {row[1] for row in sorted_rows}
    ]


@on_generated_rows
def test_positions(spark, as_if_large, rows):
    actual = with_position(
        create_df(spark, add_row_ids(rows), SCHEMA),
        ["value", "id"],
        ["grp"],
        count_name="size",
    )
    assert_rows(
        actual,
        [
            (*row, position, len(group))
            for group in sorted_groups(rows)
            for position, row in enumerate(group, 1)
        ],
    )


@on_generated_rows
def test_rows_at_positions(spark, either_size, rows):
    def build_target_positions(count):
        return array(lit(1), ceil(count / 2), count)

    actual = select_rows_at_positions(
        create_df(spark, add_row_ids(rows), SCHEMA),
        ["value", "id"],
        ["grp"],
        build_target_positions,
    )
    expected = [
        (group[0], group[(len(group) - 1) // 2], group[-1])
        for group in sorted_groups(rows)
    ]
    assert_rows(
        actual,
        [
            (*row, index)
            for selected_rows in expected
            for index, row in enumerate(selected_rows)
        ],
    )


@on_generated_rows
def test_ties_share_a_rank_and_null_ranks_last(spark, either_size, rows):
    def compute_expected_rank(value, group):
        return 1 + sum(
            other is not None and (value is None or other > value)
            for *_, other in group
        )

    ranked = with_descending_rank(
        create_df(spark, add_row_ids(rows), SCHEMA), "value", ["grp"]
    )
    assert_rows(
        ranked,
        [
            (*row, compute_expected_rank(row[2], group))
            for group in sorted_groups(rows)
            for row in group
        ],
    )


@on_generated_rows
def test_decimal_quantiles_are_exact(spark, either_size, rows):
    probabilities = {"least": 0, "q1": 0.25, "p90": 0.9, "most": 1}

    def compute_expected_quantiles(group):
        values = [value for *_, value in group if value is not None]
        quantile_values = []
        for probability in probabilities.values():
            index, fraction = divmod((len(values) - 1) * Decimal(str(probability)), 1)
            bounds = values[int(index) : int(index) + 2]
            quantile_values.append(
                bounds[0] + (bounds[-1] - bounds[0]) * fraction if values else None
            )
        return group[0][1], len(values), *quantile_values

    counts = value_counts(create_df(spark, add_row_ids(rows), SCHEMA), "value", ["grp"])
    assert_rows(
        quantiles(counts, "value", probabilities, ["grp"]),
        map(compute_expected_quantiles, sorted_groups(rows)),
    )


def test_quantiles_of_doubles_at_any_magnitude(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=500) * 10.0 ** rng.integers(-200, 200, 500)
    counts = value_counts(
        create_df(spark, [(value,) for value in values], "value double"), "value"
    )
    actual = quantiles(
        counts, "value", {"low": 0.1, "middle": 0.5, "high": 0.975}
    ).first()
    assert list(actual) == pytest.approx(
        [500, *np.quantile(values, [0.1, 0.5, 0.975])], rel=1e-9, abs=0
    )


def test_quantiles_of_empty_input_are_null(spark):
    counts = value_counts(create_df(spark, [], "value int"), "value")
    assert_rows(quantiles(counts, "value", {"median": 0.5}), [(0, None)])

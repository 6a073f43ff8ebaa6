"""Boundary-value tests for column expressions. All malformed inputs are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from functools import partial
from itertools import product

import pandas as pd
import pytest

from patronage.functions import days, fields, rounding, scores, status
from patronage.functions.literals import row_literal
from tests.building import evaluate_column_function, create_df


def evaluate_on_texts(spark, column_fn, texts):
    return dict(
        zip(
            texts,
            evaluate_column_function(
                spark, column_fn, [(text,) for text in texts], "text string"
            ),
        )
    )


def evaluate_by_column_name(spark, column_name_fn, texts):
    return evaluate_on_texts(spark, lambda _: column_name_fn("text"), texts)


@pytest.mark.parametrize(
    "parse, well_formed, malformed",
    [
        (
            fields.parse_id,
            {"7": 7, " 007 ": 7, "9" * 18: 10**18 - 1},
            ["-7", "+7", "7.0", "7\n", "\t7", "٧", "9" * 19, "C-412", "1 2"],
        ),
        (
            fields.parse_amount,
            {
                "0": 0,
                "+12.5": Decimal("12.5"),
                " -3.10 ": Decimal("-3.1"),
                "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
            },
            [
                "12,50",
                "$12.50",
                "1e3",
                "5.",
                ".5",
                "1.005",
                "9" * 17,
                "Infinity",
                "- 1",
            ],
        ),
        (
            fields.parse_timestamp,
            {
                "2024-02-29": datetime(2024, 2, 29),
                " 2025-03-09T02:30:00 ": datetime(2025, 3, 9, 2, 30),
                "2025-06-30 23:59:59": datetime(2025, 6, 30, 23, 59, 59),
            },
            [
                "2025-02-29",
                "2025-6-3",
                "2025-06",
                "2025-06-30 24:00:00",
                "2025-06-30T10:00:00Z",
                "0000-01-01",
                "tbd",
            ],
        ),
    ],
)
def test_parses_only_well_formed_text(spark, parse, well_formed, malformed):
    expected = well_formed | dict.fromkeys([*malformed, *fields.MISSING_TOKENS, None])
    assert evaluate_by_column_name(spark, parse, expected) == expected


def test_missing_tokens_require_exact_match(spark):
    expected = {
        None: True,
        "": True,
        "N/A": True,
        "nan": True,
        " ": False,
        " NA": False,
        "none": False,
        "0": False,
    }
    assert evaluate_by_column_name(spark, fields.is_missing, expected) == expected


def test_alternate_date_formats_do_not_roll_over_or_swap_day_and_month(spark):
    expected = {
        " 03/15/2025 ": date(2025, 3, 15),
        "15/03/2025": None,
        "02/30/2025": None,
        "3/5/2025": None,
    }
    assert (
        evaluate_by_column_name(
            spark, partial(fields.parse_other_date, date_format="MM/DD/YYYY"), expected
        )
        == expected
    )


def test_status_rules(spark):
    expected_by_status = {
        "completed": (True, True, True),
        "SHIPPED": (True, True, True),
        "cancelled": (True, False, False),
        "Cancelled": (True, False, True),
        "Returnéd": (False, False, True),
        "returne\u0301d": (False, False, True),
        "cancelled ": (False, True, True),
        "": (False, True, True),
        None: (False, False, True),
    }
    for rule_index, rule in enumerate(
        (status.is_allowed_status, status.kept_by_table_rule, status.kept_by_file_rule)
    ):
        expected = {
            text: results[rule_index] for text, results in expected_by_status.items()
        }
        assert evaluate_on_texts(spark, rule, expected) == expected


def test_calendar_and_elapsed_days_differ_for_partial_days(spark):
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 18),
        datetime(2024, 1, 2),
        datetime(2024, 1, 2, 10),
        None,
    ]
    rows = [(timestamp, date(2024, 1, 2)) for timestamp in timestamps]
    schema = "moment timestamp_ntz, as_of date"
    assert evaluate_column_function(spark, days.calendar_days, rows, schema) == [
        1,
        1,
        0,
        0,
        None,
    ]
    assert evaluate_column_function(spark, days.elapsed_days, rows, schema) == [
        1,
        0,
        0,
        -1,
        None,
    ]


def test_month_starts_cross_year_boundary():
    assert days.month_starts(date(2025, 2, 17), 3) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]


@pytest.mark.parametrize("digits", [0, 1, 2])
@pytest.mark.parametrize(
    "ratio, mode",
    [
        (rounding.ratio_half_up, ROUND_HALF_UP),
        (rounding.ratio_half_even, ROUND_HALF_EVEN),
    ],
)
def test_ratio_rounding_uses_exact_quotient(spark, ratio, mode, digits):
    numerators = [
        Decimal(text)
        for text in (
            "0",
            "0.25",
            "0.35",
            "-0.25",
            "2.03",
            "160.5",
            "2500000.01",
            "9" * 22,
        )
    ]
    rows = list(product(numerators, [1, -1, 2, 3, 10**7]))
    with localcontext(prec=60):
        expected = [
            (numerator / denominator).quantize(Decimal(1).scaleb(-digits), mode)
            for numerator, denominator in rows
        ]
    undefined_rows = [(Decimal(1), 0), (None, 1)]
    actual = evaluate_column_function(
        spark,
        partial(ratio, digits=digits),
        rows + undefined_rows,
        "top decimal(28,2), bottom long",
    )
    assert actual == expected + [None, None]


def test_quantile_bands_match_pandas_qcut(spark):
    counts = range(2, 60)
    expected = [
        band for count in counts for band in pd.qcut(range(count), 5, labels=False) + 1
    ]
    rows = [(position, count) for count in counts for position in range(1, count + 1)]
    assert (
        evaluate_column_function(
            spark,
            partial(scores.quantile_band, levels=5),
            rows,
            "position long, n long",
        )
        == expected
    )

    band_sizes = Counter((count, band) for (_, count), band in zip(rows, expected))
    bands = list(product(counts, range(1, 6)))
    expected_ends = [
        sum(band_sizes[count, i] for i in range(1, band + 1)) for count, band in bands
    ]
    assert (
        evaluate_column_function(
            spark,
            partial(scores.quantile_band_end, levels=5),
            bands,
            "n long, band int",
        )
        == expected_ends
    )


def test_row_literal_is_lossless(spark):
    row = (
        2**63 - 1,
        Decimal("1" * 26 + ".01"),
        0.1 + 0.2,
        float("inf"),
        datetime(2025, 1, 2, 3, 4, 5, 6),
        ["é", None],
    )
    df = create_df(
        spark,
        [row],
        "a long, b decimal(28,2), c double, d double, e timestamp_ntz, f array<string>",
    )
    assert spark.range(1).select(row_literal(df), row_literal(df.limit(0))).first() == (
        row,
        None,
    )


def test_tier_assignment_for_all_score_combinations(spark):
    score_combinations = list(product(range(1, 6), repeat=3))
    tiers = dict(
        zip(
            score_combinations,
            evaluate_column_function(
                spark, scores.tier, score_combinations, "r int, f int, m int"
            ),
        )
    )
    assert Counter(tiers.values()) == dict(zip(scores.TIER_NAMES, (8, 12, 30, 10, 65)))
    assert (tiers[5, 3, 5], tiers[1, 5, 5], tiers[2, 3, 5]) == (
        "Lost",
        "Loyal Customers",
        "At-Risk",
    )

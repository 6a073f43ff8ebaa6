"""Test RFM scores and tiers under both rule sets against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit

from patronage.operators import gaps, lists, metrics, scoring, summaries
from patronage.rules import FILE_RULES, TABLE_RULES
from tests.building import AS_OF, TINY_ORDERS, create_df, create_df_from_csv
from tests.comparing import assert_rows

METRICS_SCHEMA = (
    "customer_id long, recency_days int, frequency long, monetary decimal(28,2)"
)


def test_score_table_and_tier_kpis(spark):
    scores_df = scoring.score_table(create_df_from_csv(spark, TINY_ORDERS), AS_OF)
    expected = """
        1,1,4,1000.00,9.7,5.00,555,Champions,1
        2,121,3,800.00,30.5,3.67,344,Loyal Customers,1
        3,5,1,40.50,,2.33,511,Potential Loyalists,3
        4,151,2,300.25,20.0,2.67,233,At-Risk,1
        5,213,1,20.00,,1.00,111,Lost,1
        6,10,1,60.00,,2.67,422,Potential Loyalists,1
        7,30,1,60.00,,2.67,422,Potential Loyalists,1
    """
    schema = f"{METRICS_SCHEMA}, gap decimal(10,1), mean decimal(3,2), cell string, tier string, rank long"
    assert_rows(
        scores_df.drop(*scoring.SCORES), create_df_from_csv(spark, expected, schema)
    )

    kpis = summaries.tier_kpis(scores_df).collect()
    assert [row.position for row in kpis] == [1, 2, 3, 4, 5]
    assert tuple(kpis[3]) == (
        "Potential Loyalists",
        3,
        15,
        1,
        54,
        161,
        Decimal("7.0"),
        4,
    )


def test_file_rules_bucket_remainder_rows_differently_and_round_half_to_even(spark):
    scores_df = scoring.score_orders(
        create_df_from_csv(spark, TINY_ORDERS), AS_OF, FILE_RULES
    )
    expected_cells = ["555", "255", "511", "144", "111", "422", "333"]
    assert_rows(
        scores_df.select("customer_id", "rfm_cell"), enumerate(expected_cells, 1)
    )
    assert tuple(summaries.tier_summary(scores_df).first()) == (
        "Loyal Customers",
        2,
        550.1,
        1100.2,
        48.2,
        1,
    )


def test_rule_sets_handle_nulls_differently(spark):
    orders_df = create_df_from_csv(
        spark,
        """
        ,1,2024-06-01,5.00,completed
        ,2,2024-06-03,5.00,completed
        1,3,,5.00,completed
        2,,2024-06-30 18:00:00,,completed
        3,5,2024-06-01,5.00,
        4,6,2024-06-01,5.00,Cancelled
        """,
    )

    def compute_metrics(rules):
        metrics_df = metrics.customer_metrics(
            orders_df, AS_OF, rules, extra=[metrics.avg_order_gap()]
        )
        return metrics_df.select("customer_id", *metrics.METRICS, "avg_order_gap_days")

    assert_rows(
        compute_metrics(TABLE_RULES),
        [(None, 28, 2, 10, None), (1, None, 1, 5, None), (2, 1, 0, None, None)],
    )
    assert_rows(
        compute_metrics(FILE_RULES),
        [(2, 0, 0, 0, None), (3, 30, 1, 5, None), (4, 30, 1, 5, None)],
    )


@pytest.mark.parametrize(
    "rules, recency_scores, frequency_scores",
    [
        (TABLE_RULES, ["5", "54", "543", "55443321"], ["1", "12", "123", "11223345"]),
        (FILE_RULES, ["1", "15", "135", "11233455"], ["1", "15", "135", "11233455"]),
    ],
)
def test_ties_are_broken_by_customer_id_for_any_group_size(
    spark, rules, recency_scores, frequency_scores
):
    rows = [
        (customer_id, 9, 1, Decimal(5), len(scores))
        for scores in recency_scores
        for customer_id in range(len(scores))
    ]
    scores_df = scoring.with_scores(
        create_df(spark, rows, f"{METRICS_SCHEMA}, size int"), rules, ["size"]
    )
    sorted_rows = scores_df.orderBy("size", "customer_id").collect()
    assert "".join(str(row.r_score) for row in sorted_rows) == "".join(recency_scores)
    assert "".join(str(row.f_score) for row in sorted_rows) == "".join(frequency_scores)


def test_scoring_supports_string_ids_and_custom_levels(spark):
    metrics_df = metrics.customer_metrics(
        create_df_from_csv(spark, TINY_ORDERS), AS_OF, FILE_RULES
    )
    string_ids_df = metrics_df.withColumn(
        "customer_id", concat(lit("c-"), "customer_id")
    )
    scores_df = scoring.with_scores(string_ids_df, FILE_RULES, levels=3).select(
        "customer_id", *scoring.SCORES
    )
    assert_rows(
        scores_df,
        scoring.ranked_scores(string_ids_df, levels=3).select(
            "customer_id", *scoring.SCORES
        ),
    )


def test_empty_input_returns_no_scores_and_zero_filled_grid(spark):
    scores_df = scoring.score_table(create_df_from_csv(spark, ""), AS_OF)
    assert scores_df.isEmpty()
    assert_rows(
        summaries.cell_grid(scores_df).select("customers", "revenue"), [(0, 0)] * 125
    )


def test_top_spenders_include_ties_at_limit(spark):
    scores_df = create_df_from_csv(
        spark,
        "1,a,9 \n 2,a,5 \n 3,a,5 \n 4,a,4 \n 5,b, \n 6,b,1",
        "customer_id int, rfm_tier string, monetary int",
    )
    top_spenders_df = lists.get_top_spenders(scores_df, limit=2).select(
        "customer_id", "rank_within_tier"
    )
    assert_rows(top_spenders_df, [(1, 1), (2, 2), (3, 2), (6, 1), (5, 2)])


def test_order_gap_is_zero_for_all_but_first_duplicate(spark, either_size):
    lines = (
        ["1,1,2024-01-01,1,x"] * 2 + ["1,2,2024-01-05 09:00:00,1,x"] * 25 + ["1,3,,1,x"]
    )
    gaps_df = gaps.order_gaps(create_df_from_csv(spark, "\n".join(lines))).select(
        "order_id", "days_between_orders"
    )
    assert_rows(gaps_df, [(1, None), (1, 0), (2, 4), *[(2, 0)] * 24, (3, None)])


def test_revenue_concentration_with_fewer_customers_than_percentiles(spark):
    customers_df = create_df_from_csv(
        spark, "60 \n 60 \n -20", "monetary decimal(28,2)"
    )
    curve = {
        row.top_pct: tuple(row)[1:]
        for row in summaries.revenue_concentration(customers_df).collect()
    }
    assert sorted(curve) == list(range(1, 101))
    assert [curve[33], curve[34], curve[100]] == [
        (1, 60, 60, 60),
        (2, 120, 60, 120),
        (3, 100, -20, 100),
    ]

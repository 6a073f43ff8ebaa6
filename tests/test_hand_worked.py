"""Tests comparing reports on a few synthetic orders with manually calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import log

import pytest

from patronage.clustering.explanation import explain_segments
from patronage.functions.scores import AT_RISK, CHAMPIONS, LOST, LOYAL, POTENTIAL
from patronage.functions.status import kept_by_table_rule
from patronage.operators import (
    activity,
    audits,
    drift,
    gaps,
    lists,
    outliers,
    snapshots,
    summaries,
)
from patronage.operators.forecast import forecast_value
from patronage.operators.scoring import score_orders
from patronage.plans.segmentation import with_log_segments
from patronage.sources import schemas
from patronage.streaming.alerts import get_first_outlier_changes, get_or_create_fences
from tests.building import (
    AS_OF,
    TINY_ORDERS,
    evaluate_column_function,
    create_df,
    create_df_from_csv,
)
from tests.comparing import assert_rows

METRICS_SCHEMA = "recency_days int, frequency long, monetary decimal(28,2)"


def test_trailing_year_metrics(spark):
    csv_text = "1,1,2023-01-01,10,x \n 1,2,2024-01-01,20,x \n 1,3,2024-01-01,40,x \n 1,4,2024-01-02,80,x \n 1,5,,5,x"
    result_df = gaps.trailing_metrics(create_df_from_csv(spark, csv_text)).drop(
        "customer_id", "order_date"
    )
    assert_rows(
        result_df, [(1, None, 0, 0), (2, 365, 1, 10), (3, 365, 1, 10), (4, 1, 2, 60)]
    )


def test_cohort_retention(spark):
    csv_text = "1,1,2024-01-31,10,x \n 2,2,2024-01-01,20,x \n 1,3,2024-03-01,5,x \n 1,4,2024-03-09,6,x"
    csv_text += "\n3,5,2024-03-02,,x"
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    expected = [
        (january, 0, 2, 2, 30, 100.0),
        (january, 2, 2, 1, 11, 50.0),
        (march, 0, 1, 1, 0, 100.0),
    ]
    assert_rows(
        activity.cohort_retention(create_df_from_csv(spark, csv_text)), expected
    )


def test_revenue_cube_counts_distinct_customers_per_subtotal(spark):
    csv_text = "1,1,2024-01-05,10,x,web \n 1,2,2024-02-05,20,x,web \n 2,3,2024-01-09,40,x, \n ,4,2024-01-09,80,x,web"
    tiers_df = create_df(
        spark, [(1, "A"), (2, "B"), (None, "B")], "customer_id long, rfm_tier string"
    )
    cube_df = summaries.revenue_cube(
        create_df_from_csv(spark, csv_text, f"{schemas.ORDERS}, channel string"),
        tiers_df,
    )
    expected = [(3, "A", None, 2, 1, 30), (3, "B", None, 2, 1, 120)]
    expected += [
        (6, None, "web", 3, 1, 110),
        (6, None, None, 1, 1, 40),
        (7, None, None, 4, 2, 150),
    ]
    assert_rows(
        cube_df.filter("total_level in (3, 6, 7)").drop("order_month"), expected
    )


def test_backtest(spark):
    future_orders_csv = "1,901,2024-07-01,10,x \n 1,902,2024-09-28,5,x \n 3,903,2024-09-29,7,x \n 6,904,2024-08-01,,x"
    result_df = snapshots.backtest_tiers(
        create_df_from_csv(
            spark, f"{TINY_ORDERS}{future_orders_csv}\n4,905,2024-08-01,9,cancelled"
        ),
        AS_OF,
    )
    inactive_tier_rows = [(tier, 1, 0, 0, 0, 0.0) for tier in (LOYAL, AT_RISK, LOST)]
    assert_rows(
        result_df,
        [
            (CHAMPIONS, 1, 1, 2, 15, 100.0),
            (POTENTIAL, 3, 1, 1, 0, 100 / 3),
            *inactive_tier_rows,
        ],
    )


def test_new_order_downgrades_tier_of_another_customer(spark):
    scores_df = snapshots.snapshot_scores(
        create_df_from_csv(spark, TINY_ORDERS + "5,906,2024-07-31,5,x"),
        [AS_OF, date(2024, 8, 1)],
    )
    unchanged_rows = [
        (CHAMPIONS, CHAMPIONS, 1, 0),
        (LOYAL, LOYAL, 1, 0),
        (POTENTIAL, POTENTIAL, 3, 0),
        (LOST, LOST, 1, 5),
    ]
    result_df = snapshots.count_transitions(scores_df, "rfm_tier", AS_OF).drop(
        "snapshot_date", "share_pct"
    )
    assert_rows(result_df, [*unchanged_rows, (AT_RISK, LOST, 1, 0)])


def test_segment_transitions(spark):
    csv_text = "2024-07-01,1,a,10 \n 2024-07-01,2,a,20 \n 2024-08-01,1,a,10 \n 2024-08-01,2,b,50 \n 2024-08-01,3,b,7"
    segments_df = create_df_from_csv(
        spark,
        csv_text,
        "snapshot_date date, customer_id long, segment string, monetary int",
    )
    result_df = snapshots.count_transitions(segments_df, "segment", AS_OF).drop(
        "snapshot_date"
    )
    assert_rows(
        result_df,
        [("a", "a", 1, 0, 50.0), ("a", "b", 1, 30, 50.0), ("New", "b", 1, 7, 100.0)],
    )


def test_shifted_batch_is_flagged_only_by_global_fences(spark):
    values = [(1, value) for value in (1, 2, 3, 4, 5, 6, 7, 8, 30)] + [
        (2, 100),
        (2, 200),
    ]
    result_df = outliers.compute_fence_drift(
        create_df(spark, values, "batch_id int, order_value int"), ["batch_id"]
    )
    assert_rows(
        result_df,
        [
            (1, 9, 3.0, 5.0, 7.0, 5 / 6, 0, 1, 0),
            (2, 2, 125.0, 150.0, 175.0, 25.0, 0, 0, 2),
        ],
    )


def test_reconciliation(spark):
    table_df = create_df(
        spark,
        [(1, 5), (2, 5), (4, 5), (5, 5), (None, 5)],
        "order_id long, order_value int",
    )
    export_df = create_df(
        spark,
        [(1, 5), (3, 5), (4, 5), (4, 5), (5, None)],
        "order_id long, order_value int",
    )
    result_df = audits.reconcile(table_df, export_df).select("order_id", "finding")
    assert_rows(
        result_df,
        [(2, "only_table"), (3, "only_export"), (4, "row_count"), (5, "value")],
    )


def test_winback_list_and_action_plan(spark):
    orders_df = create_df_from_csv(
        spark, TINY_ORDERS.replace("401,2024-01-12", "403,2024-02-01")
    )
    scores_df = score_orders(orders_df, AS_OF)
    expected = (4, 1, 151, 2, Decimal("300.25"), 403, datetime(2024, 2, 1), 150)
    assert_rows(lists.find_winback_candidates(scores_df, orders_df), [expected])
    potential_tier_df = summaries.action_plan(scores_df).filter(
        f"rfm_tier = '{POTENTIAL}'"
    )
    assert_rows(
        potential_tier_df,
        [
            (
                POTENTIAL,
                3,
                Decimal("160.5"),
                300 / 7,
                16_050 / 2280.75,
                "Nurture & engage",
            )
        ],
    )


def test_outlier_alerts(spark, tmp_path):
    history = [("web", value) for value in (1, 2, 3, 4, 5)] + [
        ("shop", value) for value in (6, 7, 8, 9)
    ]
    fences = get_or_create_fences(
        create_df(spark, history, "channel string, order_value int"), str(tmp_path)
    )
    csv_text = "1,1,web,10,false \n 3,2,web,11,false \n 4,2,web,99,false \n 5,3,app,19,false \n 6,4,app,20,false"
    changes_df = create_df_from_csv(
        spark,
        csv_text,
        "change_id long, order_id long, channel string, order_value int, is_deleted boolean",
    )
    assert_rows(
        get_first_outlier_changes(changes_df, fences),
        [(2, 3, "web", 11, -4.0, 10.0), (4, 6, "app", 20, -9.0, 19.0)],
    )


def test_dashboard_does_not_cluster_customers_without_order_dates(spark):
    csv_text = "1,1,2024-06-30,900,x \n 2,2,2024-06-28,700,x \n 3,3,2023-07-01,10,x \n 4,4,,800,x"
    measures_df = summaries.dashboard_measures(
        with_log_segments(score_orders(create_df_from_csv(spark, csv_text), AS_OF), k=2)
    )
    columns = (
        "slice",
        "customers",
        "revenue",
        "avg_recency_days",
        "lapsed_customer_pct",
        "customer_share_pct",
    )
    expected = [
        (CHAMPIONS, 2, 1600, 2.0, 0.0, 50.0),
        (LOYAL, 1, 10, 366.0, 100.0, 25.0),
    ]
    expected += [("Unscored", 1, 800, None, 0.0, 25.0)]
    assert_rows(measures_df.filter("slice_by = 'segment'").select(*columns), expected)


def test_table_rule_ignores_only_case_and_accents(spark):
    matching_statuses = ["CANCELLED", "Returnéd", "returne\u0301d", "çancelled"]
    nonmatching_statuses = [
        "\ufeffcancelled",
        "can\u200bcelled",
        "can\u00adcelled",
        "cancelled\0",
    ]
    nonmatching_statuses += ["\uff43ancelled", "cancelled "]
    actual = evaluate_column_function(
        spark,
        kept_by_table_rule,
        zip(matching_statuses + nonmatching_statuses),
        "status string",
    )
    assert actual == [False] * len(matching_statuses) + [True] * len(
        nonmatching_statuses
    )


def test_metric_drift(spark):
    csv_text = "2024-07-01,1,1,1,5 \n 2024-07-01,2,3,1,5 \n" + "\n".join(
        f"2024-08-01,{n},{n},1,7" for n in (1, 2, 3, 4)
    )
    result_df = drift.compute_metric_drift(
        create_df_from_csv(
            spark, csv_text, f"snapshot_date date, customer_id long, {METRICS_SCHEMA}"
        ),
        AS_OF,
        bins=2,
    )
    expected = [("recency_days", 4, 0.5, 0.25 * log(3)), ("frequency", 4, 0.0, 0.0)]
    assert_rows(
        result_df.drop("snapshot_date"),
        [*expected, ("monetary", 4, 2.0, 2 * 0.9999 * log(10_000))],
    )


def test_segment_rules_stop_splitting_at_pure_nodes(spark):
    csv_text = (
        "5,1,10.50,new \n 9,1,20.25,new \n 7,1,90,rich \n" + "300,1,15,gone \n" * 3
    )
    customers_df = create_df_from_csv(
        spark, csv_text, f"{METRICS_SCHEMA}, segment string"
    )
    expected = [
        (1, None, 9, None, None, None, Decimal("20.25"), "new", 2, 2),
        (2, None, 9, None, None, Decimal("20.25"), None, "rich", 1, 1),
        (3, 9, None, None, None, None, None, "gone", 3, 3),
    ]
    assert_rows(explain_segments(customers_df, ["new", "rich", "gone"]), expected)
    assert explain_segments(customers_df.limit(0), ["new"], depth=1).collect() == []


def test_forecast_falls_back_to_previous_year_without_training_data(spark):
    orders_df = create_df_from_csv(
        spark,
        "1,1,2024-03-01,30,x \n 1,2,2024-04-01,30,x \n 1,3,2024-07-01,8,x \n 2,4,2024-07-02,9,x",
    )
    assert list(forecast_value(orders_df, AS_OF).first()) == [
        1,
        2.0,
        pytest.approx(60),
        1,
        8,
    ]
    assert forecast_value(orders_df.limit(0), AS_OF).collect() == []

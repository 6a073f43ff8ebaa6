"""Tests comparing sketch estimates with exact counts, and lapse predictions with observed outcomes."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from patronage.functions.scores import tier
from patronage.operators.lapse import predict_lapse_risk
from patronage.operators.metrics import METRICS
from patronage.operators.scoring import SCORES
from patronage.operators.snapshots import dated_before
from patronage.queries import customers, inputs, quality, scores
from patronage.queries import shared_sql as sql
from tests import brute_force
from tests.building import create_df_from_csv
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_scalable_plans,
    connect,
)


@pytest.fixture(params=["awkward_dir", "large_data_dir"])
def tables(request, events):
    """Yield a directory of edge-case tables, or of tables large enough for the sketches to become approximate."""
    yield request.getfixturevalue(request.param)
    assert_scalable_plans(events)


def fetch_rows(data_dir, query):
    with connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def test_active_customers(spark, tables):
    exact_rows = fetch_rows(
        tables,
        f"""
        WITH visits AS (SELECT DISTINCT customer_id, day FROM {sql.ATTRIBUTED_SALES}),
        latest AS (
            SELECT day + ago::INT AS day, customer_id, min(ago) AS ago
            FROM (SELECT *, unnest(range(90)) AS ago FROM visits) GROUP BY 1, 2)
        SELECT day, orders, count(*) FILTER (ago < 1), count(*) FILTER (ago < 30), count(*)
        FROM (SELECT day, count(*) AS orders FROM {sql.ATTRIBUTED_SALES} GROUP BY day) JOIN latest USING (day)
        GROUP BY ALL ORDER BY day
        """,
    )
    estimated_rows = sorted(customers.approx_active_customers(spark, tables).collect())
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_heavy_hitter_customers(spark, tables):
    exact_counts = fetch_rows(
        tables,
        """
        SELECT date_trunc('month', order_date)::DATE AS month, customer_id, count(*),
            sum(count(*)) OVER (PARTITION BY month)
        FROM shop_orders WHERE customer_id NOTNULL AND order_date NOTNULL GROUP BY month, customer_id
        """,
    )
    heavy_hitters = {
        row[:2]: row
        for row in customers.approx_heavy_customers(spark, tables).collect()
    }
    assert heavy_hitters
    for month, customer_id, customer_rows, month_rows in exact_counts:
        if row := heavy_hitters.pop((month, customer_id), None):
            assert row.month_rows == month_rows and customer_rows >= 0.008 * month_rows
            assert abs(row.estimated_rows - customer_rows) <= 0.001 * month_rows
        else:
            assert customer_rows < 0.01 * month_rows
    assert not heavy_hitters


def test_approximate_outlier_fences(spark, tables):
    query = """
        SELECT channel, date_trunc('month', order_date)::DATE, list_sort(list(order_value))
        FROM shop_orders WHERE order_value NOTNULL GROUP BY ALL
    """
    values_by_group = {
        (channel, month): values for channel, month, values in fetch_rows(tables, query)
    }
    rows = quality.approx_outlier_fences(spark, tables).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group[row.channel, row.order_month]
        for probability, quartile in ((0.25, row.q1), (0.75, row.q3)):
            min_rank = max(math.floor((probability - 0.002) * len(values)), 1)
            max_rank = min(
                math.ceil((probability + 0.002) * len(values)) + 1, len(values)
            )
            assert values[min_rank - 1] <= quartile <= values[max_rank - 1]
        assert (row.lower_fence, row.upper_fence) == (
            4 * row.q1 - 3 * row.q3,
            4 * row.q3 - 3 * row.q1,
        )
        outlier_count = sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )
        assert (row.value_count, row.outlier_count) == (len(values), outlier_count)


def test_approximate_scores(spark, tables):
    result_df = scores.approx_rfm_scores(spark, tables)
    exact_metrics_sql = f"SELECT customer_id, recency_days, frequency, monetary FROM {sql.file_metrics('shop_orders')}"
    assert_matches_sql(
        result_df.select(result_df.columns[:4]), exact_metrics_sql, tables
    )
    assert result_df.where(
        result_df.rfm_tier
        != tier(result_df.r_score, result_df.f_score, result_df.m_score)
    ).isEmpty()

    rows = result_df.collect()
    for metric, score_col, sign in zip(METRICS, SCORES, (-1, 1, 1)):
        values = sorted(sign * row[metric] for row in rows)
        value_scores = sorted({(sign * row[metric], row[score_col]) for row in rows})
        assert len(value_scores) == len(set(values)) and value_scores == sorted(
            value_scores, key=lambda pair: pair[1]
        )
        for value, score in value_scores:
            assert bisect_left(values, value) / len(values) <= score / 5 + 0.002
            assert bisect_right(values, value) / len(values) >= (score - 1) / 5 - 0.002


def test_lapse_model_outperforms_recency_baseline_on_holdout_quarter(
    spark, data_dir, events
):
    result_df = customers.lapse_risk_model(spark, data_dir)
    cutoff = f"DATE '{inputs.QUARTER_BEFORE}'"
    outcomes_sql = f"""
        SELECT customer_id, ({cutoff} - max(day) FILTER (day < {cutoff}))::INT AS recency_days,
            NOT bool_or(day - {cutoff} BETWEEN 0 AND 89) AS lapsed
        FROM {sql.ATTRIBUTED_SALES} GROUP BY customer_id HAVING min(day) < {cutoff}
    """
    assert_matches_sql(result_df.drop("lapse_probability"), outcomes_sql, data_dir)
    assert_scalable_plans(events)

    result_pdf = result_df.toPandas()
    probability, recency, lapsed = (
        result_pdf[name].to_numpy()
        for name in ("lapse_probability", "recency_days", "lapsed")
    )
    assert brute_force.area_under_roc(probability, lapsed) > brute_force.area_under_roc(
        recency, lapsed
    )
    assert probability.mean() == pytest.approx(lapsed.mean(), abs=0.05)

    pre_cutoff_orders_df = inputs.shop_orders(spark, data_dir).where(
        dated_before(inputs.QUARTER_BEFORE)
    )
    pre_cutoff_result_df = predict_lapse_risk(
        pre_cutoff_orders_df, inputs.HALF_YEAR_BEFORE, inputs.QUARTER_BEFORE
    )
    assert_rows(pre_cutoff_result_df.drop("lapsed"), result_df.drop("lapsed"))


@pytest.mark.parametrize(
    "lines",
    [
        "1,1,2025-02-01,5,shipped",
        "1,1,2024-02-01,5,shipped",
        "1,1,2024-02-01,,shipped \n 2,,2024-12-31,-5,shipped \n 2,3,2025-01-01,5,shipped",
    ],
    ids=["nobody to learn from", "one outcome", "outcomes perfectly apart"],
)
def test_lapse_model_handles_minimal_training_data(spark, lines):
    rows = predict_lapse_risk(
        create_df_from_csv(spark, lines), date(2025, 1, 1), date(2025, 4, 1)
    ).collect()
    assert rows and all(0 < row.lapse_probability < 1 for row in rows)


def test_lapse_model_rejects_training_dates_that_leak_future_labels(spark):
    with pytest.raises(ValueError, match="must be known"):
        predict_lapse_risk(
            create_df_from_csv(spark, ""), date(2025, 1, 2), date(2025, 4, 1)
        )

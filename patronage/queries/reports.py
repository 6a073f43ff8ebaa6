"""Dashboard tables and campaign lists built from the order table's RFM scores."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import gaps, lists, summaries
from patronage.plans.scoring import export_winback_list
from patronage.plans.segmentation import with_log_segments
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.sources.storage import new_run_folder


def customers_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a unique global rank by mean RFM score, highest first."""
    return lists.rank_by_mean_score(inputs.shop_scores(spark, data_dir))


CUSTOMERS_BY_SCORE_SQL = f"""
SELECT row_number() OVER (ORDER BY rfm_avg_score DESC, customer_id NULLS FIRST) AS position,
    customer_id, rfm_avg_score, rfm_cell, rfm_tier
FROM {sql.SHOP_SCORES}
"""


def top_customers_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by spend in each tier, including ties."""
    return lists.get_top_spenders(inputs.shop_scores(spark, data_dir), limit=100)


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, rfm_tier, monetary,
    rank() OVER (PARTITION BY rfm_tier ORDER BY monetary DESC NULLS LAST) AS rank_within_tier
FROM {sql.SHOP_SCORES} QUALIFY rank_within_tier <= 100
"""


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export At-Risk customers inactive for at least 90 days, with their latest order, highest spend first."""
    orders = inputs.shop_orders(spark, data_dir)
    return export_winback_list(
        orders, inputs.SNAPSHOT_DAY, new_run_folder(spark, "winback")
    )


WINBACK_LIST_SQL = f"""
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS priority,
    recency_days, frequency, monetary,
    order_id AS last_order_id, order_date AS last_order_date, order_value AS last_order_value
FROM {sql.SHOP_SCORES} JOIN (
    FROM {sql.SALES} QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST, order_value DESC NULLS LAST)
) USING (customer_id)
WHERE rfm_tier = 'At-Risk' AND recency_days >= 90
"""


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each tier who have not ordered for at least 90 days."""
    return summaries.lapsed_by_tier(inputs.shop_scores(spark, data_dir))


LAPSED_CUSTOMERS_SQL = f"""
SELECT rfm_tier, count(*) AS customers, count(*) FILTER (recency_days >= 90) AS lapsed_customers,
    coalesce(sum(monetary) FILTER (recency_days >= 90), 0)::DECIMAL(28, 2) AS lapsed_revenue
FROM {sql.SHOP_SCORES} GROUP BY rfm_tier
"""


def tier_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's recommended action and its share of customers and revenue."""
    return summaries.action_plan(inputs.shop_scores(spark, data_dir))


ACTION_PLAN_SQL = f"""
SELECT rfm_tier, count(*) AS customers, sum(monetary)::DECIMAL(28, 2) AS revenue,
    100 * customers / sum(customers) OVER () AS customer_share_pct,
    100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share_pct,
    CASE rfm_tier
        WHEN 'Champions' THEN 'Reward & retain'
        WHEN 'Loyal Customers' THEN 'Upsell / loyalty programme'
        WHEN 'Potential Loyalists' THEN 'Nurture & engage'
        WHEN 'At-Risk' THEN 'Win-back campaigns'
        WHEN 'Lost' THEN 'Re-engage or deprioritise'
    END AS action
FROM {sql.SHOP_SCORES} GROUP BY rfm_tier
"""


def rfm_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 125 RFM cells with their tier, customer count and revenue, for heat maps."""
    return summaries.cell_grid(inputs.shop_scores(spark, data_dir))


CELL_GRID_SQL = f"""
WITH grid AS (
    SELECT (n // 25 + 1)::INT AS r_score, (n // 5 % 5 + 1)::INT AS f_score, (n % 5 + 1)::INT AS m_score
    FROM range(125) cells(n))
SELECT rfm_cell, cells.r_score, cells.f_score, cells.m_score, cells.rfm_tier, count(frequency) AS customers,
    coalesce(sum(monetary), 0)::DECIMAL(28, 2) AS revenue
FROM {sql.with_labels("grid")} cells LEFT JOIN {sql.SHOP_SCORES} USING (rfm_cell) GROUP BY ALL
"""


def score_band_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum recency, frequency and spend for each score."""
    return summaries.band_limits(inputs.shop_scores(spark, data_dir))


BAND_LIMITS_SQL = f"""
SELECT metric, score, count(*) AS customers, min(amount) AS low, max(amount) AS high
FROM (
    SELECT unnest(['recency_days', 'frequency', 'monetary']) AS metric, unnest([r_score, f_score, m_score]) AS score,
        unnest([recency_days, frequency, monetary]) AS amount
    FROM {sql.SHOP_SCORES})
GROUP BY ALL
"""


def tier_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by tier, month and channel, with all subtotals."""
    return summaries.revenue_cube(
        inputs.shop_sales(spark, data_dir), inputs.shop_scores(spark, data_dir)
    )


REVENUE_CUBE_SQL = f"""
SELECT grouping(rfm_tier, order_month, channel)::INT AS total_level, rfm_tier, order_month, channel,
    count(*) AS order_count, count(DISTINCT sales.customer_id) AS customers, sum(order_value)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {sql.SALES}) sales
JOIN {sql.SHOP_SCORES} scores ON sales.customer_id IS NOT DISTINCT FROM scores.customer_id
GROUP BY CUBE (rfm_tier, order_month, channel) HAVING count(*) > 0
"""


def gap_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of days between a customer's consecutive orders, by tier."""
    return gaps.compute_gap_quantiles(
        inputs.shop_sales(spark, data_dir), inputs.shop_scores(spark, data_dir)
    )


GAP_QUANTILES_SQL = f"""
SELECT rfm_tier, count(*) AS gap_count, avg(gap) AS mean_days, quantile_cont(gap, 0.5) AS median_days,
    quantile_cont(gap, 0.9) AS p90_days, max(gap) AS max_days
FROM {sql.GAPS} JOIN {sql.SHOP_SCORES} USING (customer_id) WHERE gap NOTNULL GROUP BY rfm_tier
"""


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve dashboard measures overall, per tier and per segment.

    Segments are fitted on log-scaled metrics because the shop's guest account would otherwise form its own cluster.
    """
    return summaries.dashboard_measures(
        with_log_segments(inputs.shop_scores(spark, data_dir))
    )

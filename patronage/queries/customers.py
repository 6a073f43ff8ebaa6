"""Customer metrics and purchase patterns, computed before scoring."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import activity, forecast, gaps, lapse, metrics, summaries
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.rules import FILE_RULES, TABLE_RULES


def orders_kept_by_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null status other than cancelled or returned, ignoring case and accents."""
    return inputs.shop_sales(spark, data_dir)


TABLE_RULE_ORDERS_SQL = f"FROM {sql.SALES}"


def orders_kept_by_file_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is null or not an exact match for cancelled or returned."""
    return metrics.valid_orders(inputs.shop_orders(spark, data_dir), FILE_RULES)


FILE_RULE_ORDERS_SQL = f"FROM shop_orders WHERE {sql.FILE_RULE}"


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, spend and mean gap between orders under the table rules."""
    orders = inputs.shop_orders(spark, data_dir)
    customers = metrics.customer_metrics(
        orders, inputs.SNAPSHOT_DAY, TABLE_RULES, extra=[metrics.avg_order_gap()]
    )
    return customers.select("customer_id", *metrics.METRICS, "avg_order_gap_days")


CUSTOMER_METRICS_SQL = (
    f"FROM {sql.table_metrics()} LEFT JOIN {sql.MEAN_GAPS} USING (customer_id)"
)


def customer_metrics_by_file_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last order date, frequency, spend and recency in elapsed days per known customer under the file rules."""
    return metrics.customer_metrics(
        inputs.shop_orders(spark, data_dir), inputs.SNAPSHOT_DAY, FILE_RULES
    )


FILE_RULE_METRICS_SQL = f"FROM {sql.file_metrics('shop_orders')}"


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order with the number of days since the customer's previous order."""
    return gaps.order_gaps(inputs.shop_sales(spark, data_dir))


ORDER_GAPS_SQL = f"""
SELECT customer_id, order_id, order_date,
    (order_date::DATE - lag(order_date::DATE) OVER in_sequence)::INT AS days_between_orders,
    days_between_orders NOTNULL AS is_repeat
FROM {sql.SALES}
WINDOW in_sequence AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id NULLS FIRST)
"""


def repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only repeat orders, with the number of days since the customer's previous order."""
    return order_gaps(spark, data_dir).filter("is_repeat").drop("is_repeat")


REPEAT_ORDERS_SQL = (
    f"SELECT * EXCLUDE (is_repeat) FROM ({ORDER_GAPS_SQL}) WHERE is_repeat"
)


def trailing_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's recency, and their frequency and spend over the preceding 365 days."""
    return gaps.trailing_metrics(inputs.shop_sales(spark, data_dir), days=365)


TRAILING_YEAR_SQL = f"""
WITH sales AS {sql.ATTRIBUTED_SALES},
history AS (
    SELECT today.customer_id, today.day, min(today.day - past.day)::INT AS recency_days,
        count(order_id) FILTER (today.day - past.day <= 365) AS frequency_365d,
        coalesce(sum(order_value) FILTER (today.day - past.day <= 365), 0)::DECIMAL(28, 2) AS monetary_365d
    FROM (SELECT DISTINCT customer_id, day FROM sales) today
    LEFT JOIN sales past ON past.customer_id = today.customer_id AND past.day < today.day
    GROUP BY ALL)
SELECT customer_id, order_id, order_date, recency_days, frequency_365d, monetary_365d
FROM sales JOIN history USING (customer_id, day)
"""


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have been inactive for more than twice their mean order gap, an early sign of churn."""
    return gaps.find_overdue_customers(
        inputs.shop_sales(spark, data_dir), inputs.SNAPSHOT_DAY
    )


OVERDUE_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS dated_orders, max(day) AS last_order_day,
    ({sql.SNAPSHOT} - max(day))::INT AS recency_days, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM {sql.GAPS} GROUP BY customer_id
HAVING dated_orders >= 3 AND sum(gap) > 0 AND recency_days * count(gap) > 2 * sum(gap)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top 1 to 100 percent of customers."""
    return summaries.revenue_concentration(
        metrics.customer_totals(inputs.shop_sales(spark, data_dir))
    )


REVENUE_CONCENTRATION_SQL = f"""
SELECT top_pct::INT AS top_pct, customers, revenue::DECIMAL(28, 2) AS revenue, spend::DECIMAL(28, 2) AS min_spend,
    100 * revenue::DOUBLE / nullif(all_revenue, 0)::DOUBLE AS revenue_share_pct
FROM (
    SELECT spend, row_number() OVER top AS customers, sum(spend) OVER top AS revenue,
        count(*) OVER () AS everybody, sum(spend) OVER () AS all_revenue
    FROM (SELECT customer_id, coalesce(monetary, 0) AS spend FROM {sql.table_metrics()})
    WINDOW top AS (ORDER BY spend DESC, customer_id))
JOIN range(1, 101) percents(top_pct) ON customers = ceil(everybody * top_pct / 100)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts grouped by first order month."""
    return activity.cohort_retention(inputs.shop_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {sql.ATTRIBUTED_SALES}),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, coalesce(sum(order_value), 0)::DECIMAL(28, 2) AS revenue,
    100 * active_customers / cohort_size AS retention_pct
FROM members JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active customers over the trailing 1, 30 and 90 days for each trading day."""
    return activity.active_customers(inputs.shop_sales(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with approximately 1% or more of a month's orders, such as a shared guest account."""
    return activity.heavy_hitter_customers(inputs.shop_orders(spark, data_dir))


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 90-day lapse probability as of a quarter ago, training on the quarter before that."""
    return lapse.predict_lapse_risk(
        inputs.shop_orders(spark, data_dir),
        inputs.HALF_YEAR_BEFORE,
        inputs.QUARTER_BEFORE,
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-year forecast of each customer's orders and revenue against the past year's actuals."""
    return forecast.forecast_value(
        inputs.shop_sales(spark, data_dir), inputs.YEAR_BEFORE
    )

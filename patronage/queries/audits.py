"""Audits that explain discrepancies between the order table and the export, or between the two rule sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronage.operators import audits
from patronage.queries import inputs
from patronage.queries import shared_sql as sql

# The export contains the orders loaded on or after this date.
EXPORT_START = date(2024, 7, 1)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage, from the raw export to scored customers."""
    return audits.stage_counts(inputs.typed_export(spark, data_dir))


STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, 1 AS position, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'clean', 2, count(*) FROM {sql.CLEAN_EXPORT}
UNION ALL SELECT 'valid', 3, count(*) FROM {sql.CLEAN_EXPORT} WHERE {sql.FILE_RULE}
UNION ALL SELECT 'customers', 4, count(*) FROM {sql.file_metrics(sql.CLEAN_EXPORT)}
"""


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids, which inflate frequency and spend."""
    return audits.repeated_order_ids(inputs.shop_orders(spark, data_dir))


REPEATED_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS row_count,
    count(DISTINCT (customer_id, order_date, order_value, order_status)) AS versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    sum(order_value)::DECIMAL(28, 2) AS total_value
FROM shop_orders WHERE order_id NOTNULL GROUP BY order_id HAVING count(*) > 1
"""


def reconcile_export_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing from the export or the order table, or whose row counts or values differ."""
    table_orders = inputs.shop_orders(spark, data_dir).filter(
        col("loaded_at") >= lit(EXPORT_START)
    )
    return audits.reconcile(table_orders, inputs.typed_export(spark, data_dir))


RECONCILIATION_SQL = f"""
SELECT order_id, coalesce(t.n, 0) AS table_rows, coalesce(e.n, 0) AS export_rows,
    t.amount::DECIMAL(28, 2) AS table_value, e.amount::DECIMAL(28, 2) AS export_value,
    CASE WHEN e.n IS NULL THEN 'only_table' WHEN t.n IS NULL THEN 'only_export' WHEN t.n <> e.n THEN 'row_count'
        WHEN t.amount IS DISTINCT FROM e.amount THEN 'value' END AS finding
FROM (
    SELECT order_id, count(*) AS n, sum(order_value) AS amount
    FROM shop_orders WHERE loaded_at >= DATE '{EXPORT_START}' GROUP BY ALL) t
FULL JOIN (SELECT order_id, count(*) AS n, sum(order_value) AS amount FROM {sql.EXPORT} GROUP BY ALL) e USING (order_id)
WHERE order_id NOTNULL AND finding NOTNULL
"""


def status_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and revenue by raw status value, flagging which rule sets include each value."""
    return audits.status_rule_audit(inputs.shop_orders(spark, data_dir))


STATUS_AUDIT_SQL = f"""
SELECT order_status, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    sum(order_value)::DECIMAL(28, 2) AS revenue,
    coalesce({sql.TABLE_RULE}, false) AS kept_by_table_rule, {sql.FILE_RULE} AS kept_by_file_rule
FROM shop_orders GROUP BY order_status
"""


def scoring_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per pair of tiers when the same orders are scored under both rule sets."""
    return audits.rule_disagreement(
        inputs.shop_orders(spark, data_dir), inputs.SNAPSHOT_DAY
    )


RULE_DISAGREEMENT_SQL = f"""
SELECT coalesce(t.rfm_tier, 'Unscored') AS table_tier, coalesce(f.rfm_tier, 'Unscored') AS file_tier,
    count(*) AS customers
FROM {sql.SHOP_SCORES} t FULL JOIN {sql.file_scores("shop_orders")} f USING (customer_id) GROUP BY ALL
"""


def outlier_effect_on_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the export whose tier changes when outlier orders are removed."""
    return audits.outlier_effect_on_tiers(
        inputs.typed_export(spark, data_dir), inputs.SNAPSHOT_DAY
    )


OUTLIER_EFFECT_SQL = f"""
SELECT customer_id, r.rfm_tier AS raw_tier, coalesce(c.rfm_tier, 'Unscored') AS clean_tier,
    r.monetary AS raw_monetary, c.monetary AS clean_monetary
FROM {sql.file_scores(sql.EXPORT)} r LEFT JOIN {sql.file_scores(sql.CLEAN_EXPORT)} c USING (customer_id)
WHERE raw_tier <> clean_tier
"""

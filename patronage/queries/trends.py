"""Scores over time: snapshots, history, migration and refreshes."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import snapshots
from patronage.plans.backfill import backfill_scores, read_snapshots
from patronage.plans.history import TierHistory
from patronage.plans.refresh import ScoreStore
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.sources.storage import new_run_folder
from patronage.sources.tables import read_table

_MONTHLY_SCORES = sql.table_scores(
    sql.expand_by_snapshot("shop_orders", inputs.MONTHLY_SNAPSHOT_DAYS),
    as_of="snapshot_date",
    by="snapshot_date",
)


def monthly_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of monthly score snapshots into a partitioned table, and return that table."""
    path = new_run_folder(spark, "backfill")
    backfill_scores(
        inputs.shop_orders(spark, data_dir), inputs.MONTHLY_SNAPSHOT_DAYS, path
    )
    return read_snapshots(spark, path)


MONTHLY_SCORES_SQL = f"""
SELECT snapshot_date, customer_id, recency_days, frequency, monetary, rfm_cell, rfm_tier FROM {_MONTHLY_SCORES}
"""


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a year of SCD Type 2 customer tier history by backfilling eleven months and merging in the latest."""
    orders = inputs.shop_orders(spark, data_dir)
    history = TierHistory(spark, new_run_folder(spark, "tier-history"))
    *earlier_dates, latest_date = inputs.MONTHLY_SNAPSHOT_DAYS
    history.build(orders, earlier_dates)
    history.merge(orders, latest_date)
    return history.read()


TIER_HISTORY_SQL = f"""
SELECT customer_id, min(snapshot_date) AS valid_from,
    (nullif(max(snapshot_date), {sql.SNAPSHOT}) + INTERVAL 1 MONTH)::DATE AS valid_to, rfm_tier
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY customer_id, rfm_tier ORDER BY snapshot_date) AS stay
    FROM {_MONTHLY_SCORES})
GROUP BY customer_id, rfm_tier, stay
"""


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and added revenue for each tier transition over the last quarter."""
    dates = [inputs.QUARTER_BEFORE, inputs.SNAPSHOT_DAY]
    transitions = snapshots.count_transitions(
        snapshots.snapshot_scores(inputs.shop_orders(spark, data_dir), dates),
        "rfm_tier",
        dates[0],
    )
    return transitions.drop("snapshot_date").withColumnsRenamed(
        {"from_label": "from_tier", "to_label": "to_tier"}
    )


TIER_MIGRATION_SQL = f"""
WITH scores AS {_MONTHLY_SCORES}
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY from_tier) AS share_pct
FROM (
    SELECT coalesce(earlier.rfm_tier, 'New') AS from_tier, later.rfm_tier AS to_tier, count(*) AS customers,
        sum(coalesce(later.monetary, 0) - coalesce(earlier.monetary, 0))::DECIMAL(28, 2) AS added_revenue
    FROM (FROM scores WHERE snapshot_date = {sql.SNAPSHOT}) later
    LEFT JOIN (FROM scores WHERE snapshot_date = DATE '{inputs.QUARTER_BEFORE}') earlier
        ON later.customer_id IS NOT DISTINCT FROM earlier.customer_id
    GROUP BY ALL)
"""


def tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well last quarter's tiers predict orders in the following 90 days."""
    return snapshots.backtest_tiers(
        inputs.shop_orders(spark, data_dir), inputs.QUARTER_BEFORE
    )


TIER_BACKTEST_SQL = f"""
SELECT rfm_tier, count(*) AS customers, count(n) AS buyers, coalesce(sum(n), 0)::BIGINT AS later_orders,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS later_revenue, 100 * buyers / customers AS buyer_pct
FROM (FROM {_MONTHLY_SCORES} WHERE snapshot_date = DATE '{inputs.QUARTER_BEFORE}') scores
LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum(order_value) AS amount
    FROM {sql.SALES} WHERE order_date::DATE - DATE '{inputs.QUARTER_BEFORE}' BETWEEN 0 AND 89 GROUP BY ALL
) later ON scores.customer_id IS NOT DISTINCT FROM later.customer_id
GROUP BY rfm_tier
"""


def rescore_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scores, refresh them after a month of order changes, and include each customer's previous tier."""
    orders = inputs.shop_orders(spark, data_dir)
    store = ScoreStore(spark, new_run_folder(spark, "refresh"))
    store.build(orders, inputs.SNAPSHOT_DAY)
    store.refresh(read_table(spark, data_dir, "order_changes"), inputs.MONTH_AFTER)
    return store.scores.read()


REFRESHED_SCORES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, rfm_cell, rfm_tier, previous_tier
FROM {sql.table_scores(sql.MERGED_ORDERS, f"DATE '{inputs.MONTH_AFTER}'")}
LEFT JOIN (SELECT customer_id AS known_id, rfm_tier AS previous_tier FROM {sql.SHOP_SCORES})
    ON customer_id IS NOT DISTINCT FROM known_id
"""

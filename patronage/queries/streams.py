"""Streaming jobs run over all available source data. Each returns the table it maintains."""

from pyspark.sql import DataFrame, SparkSession

from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.sources import schemas
from patronage.sources.storage import new_run_folder
from patronage.sources.tables import table_path
from patronage.streaming import alerts, changes, ingest, spells, totals
from patronage.streaming.deliveries import read_stream

_SCHEMAS = {
    "shop_orders": schemas.LOADED_ORDERS,
    "member_orders": schemas.ORDERS_BY_DAY,
    "raw_orders": schemas.EXPORTED_ORDERS,
    "order_changes": schemas.ORDER_CHANGES,
}


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), _SCHEMAS[table])


def validate_on_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean each ingestion cycle on arrival, and return one report row per cycle."""
    raw_orders = _read_table_stream(spark, data_dir, "raw_orders")
    return ingest.validate_cycles(
        raw_orders, new_run_folder(spark, "ingest")
    ).reports.read()


CYCLE_REPORTS_SQL = f"""
SELECT batch_id, count(*) AS row_count, NOT bool_or(incomplete) AS null_ok,
    NOT bool_or(bad_date OR negative_value OR invalid_status) AS format_ok,
    lower_fence::DOUBLE AS lower_fence, upper_fence::DOUBLE AS upper_fence,
    count(*) FILTER (is_outlier) AS outlier_count, count(*) FILTER (NOT is_outlier) AS clean_rows
FROM {sql.with_outlier_flag(sql.EXPORT, "batch_id")} GROUP BY ALL
"""


def stream_clean_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each ingestion cycle on arrival and republish all customer scores from the accumulated clean orders."""
    raw_orders = _read_table_stream(spark, data_dir, "raw_orders")
    return ingest.clean_and_rescore_stream(
        raw_orders, new_run_folder(spark, "ingest-scores"), inputs.SNAPSHOT_DAY
    )


CYCLE_CLEANED_SCORES_SQL = f"""
WITH kept AS (FROM {sql.with_outlier_flag(sql.EXPORT, "batch_id")} WHERE NOT is_outlier)
SELECT customer_id, recency_days, frequency, monetary, rfm_cell, rfm_tier FROM {sql.file_scores("kept")}
"""


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's last order date, frequency and spend as orders arrive."""
    orders = _read_table_stream(spark, data_dir, "shop_orders")
    return totals.maintain_customer_metrics(
        orders, new_run_folder(spark, "live-metrics"), inputs.SNAPSHOT_DAY
    )


LIVE_METRICS_SQL = f"FROM {sql.file_metrics('shop_orders')}"


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales and cancellations per channel, including late-arriving orders."""
    return totals.keep_daily_revenue(
        _read_table_stream(spark, data_dir, "shop_orders"),
        new_run_folder(spark, "daily-revenue"),
    )


DAILY_REVENUE_SQL = f"""
SELECT order_date::DATE AS order_day, channel,
    count(*) FILTER (sale) AS valid_orders, coalesce(sum(order_value) FILTER (sale), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (NOT sale) AS excluded_orders,
    coalesce(sum(order_value) FILTER (NOT sale), 0)::DECIMAL(28, 2) AS excluded_value
FROM (SELECT *, coalesce({sql.TABLE_RULE}, false) AS sale FROM shop_orders) WHERE order_date NOTNULL GROUP BY ALL
"""


def stream_assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each member's segment using the active cluster centres and a scaler fitted as of six months earlier."""
    folder = new_run_folder(spark, "live-segments")
    order_history = inputs.member_orders(spark, data_dir)
    centres = inputs.load_active_centres(spark, data_dir)
    model = totals.load_or_create_model(
        order_history, inputs.HALF_YEAR_BEFORE, centres, folder
    )
    return totals.maintain_segments(
        _read_table_stream(spark, data_dir, "member_orders"),
        model,
        folder,
        inputs.SNAPSHOT_DAY,
    )


LIVE_SEGMENTS_SQL = f"""
WITH seen AS {sql.expand_by_snapshot("member_orders", [inputs.HALF_YEAR_BEFORE])},
frozen AS {sql.file_metrics("seen", f"DATE '{inputs.HALF_YEAR_BEFORE}'")}
SELECT customer_id, recency_days, frequency, monetary, cluster, segment
FROM {sql.assign_nearest_centre(sql.with_z_scores(sql.file_metrics("member_orders"), yardstick="frozen"))}
"""


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders with a 90-day inactivity gap, flagging lapses and win-backs."""
    orders = _read_table_stream(spark, data_dir, "shop_orders")
    return spells.maintain_activity_spells(
        orders, new_run_folder(spark, "spells"), inputs.SNAPSHOT_DAY
    )


ACTIVITY_SPELLS_SQL = f"""
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS order_count,
    coalesce(sum(order_value), 0)::DECIMAL(28, 2) AS revenue, spell > 0 AS won_back,
    spell < max(spell) OVER (PARTITION BY customer_id) OR {sql.SNAPSHOT} - max(day) >= 90 AS lapsed
FROM (SELECT *, count(*) FILTER (gap >= 90) OVER (PARTITION BY customer_id ORDER BY day) AS spell FROM {sql.GAPS})
GROUP BY customer_id, spell
"""


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, returning the most recently loaded record and an occurrence count for each."""
    return changes.keep_latest_loads(
        _read_table_stream(spark, data_dir, "shop_orders"),
        new_run_folder(spark, "dedup"),
    ).orders


LATEST_LOADS_SQL = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS times_seen FROM shop_orders WHERE order_id NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, order_date DESC NULLS LAST, order_value DESC NULLS LAST, customer_id DESC NULLS LAST,
        order_status DESC NULLS LAST, channel DESC NULLS LAST)
"""


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into a copy of the order table."""
    change_feed = _read_table_stream(spark, data_dir, "order_changes")
    return changes.merge_changes(
        inputs.shop_orders(spark, data_dir), change_feed, new_run_folder(spark, "merge")
    ).orders


MERGED_ORDERS_SQL = f"FROM {sql.MERGED_ORDERS}"


def stream_changed_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain customer totals from the change feed, retracting cancelled, returned, reassigned or deleted orders."""
    return changes.keep_live_totals(
        _read_table_stream(spark, data_dir, "order_changes"),
        new_run_folder(spark, "live-totals"),
    )


LIVE_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS frequency, sum(order_value)::DECIMAL(28, 2) AS monetary,
    max(order_date) AS last_order_date
FROM {sql.LATEST_CHANGES} WHERE NOT is_deleted AND {sql.TABLE_RULE} GROUP BY customer_id
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per order whose incoming value is outside its channel's historical IQR fences."""
    folder = new_run_folder(spark, "alerts")
    fences = alerts.get_or_create_fences(inputs.shop_orders(spark, data_dir), folder)
    return alerts.upsert_alerts(
        _read_table_stream(spark, data_dir, "order_changes"), fences, folder
    )


OUTLIER_ALERTS_SQL = f"""
SELECT order_id, change_id, channel, order_value, low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence
FROM (
    SELECT order_changes.*, coalesce(own.lower_fence, overall.lower_fence) AS low,
        coalesce(own.upper_fence, overall.upper_fence) AS high
    FROM order_changes
    LEFT JOIN {sql.fences("shop_orders", by="channel")} own USING (channel)
    LEFT JOIN {sql.fences("shop_orders")} overall ON true)
WHERE NOT is_deleted AND order_id NOTNULL AND order_value NOT BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1
"""

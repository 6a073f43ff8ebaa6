"""Data-quality reports: missing values, invalid formats and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.functions.days import truncate_to_month
from patronage.operators import outliers, quality
from patronage.operators.metrics import METRICS
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.sources.schemas import REQUIRED_COLUMNS

_STATISTICS = ("q1", "q3", *outliers.FENCES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column of the export."""
    return quality.null_profile(inputs.raw_export(spark, data_dir))


NULL_PROFILE_SQL = f"""
SELECT column_name, null_count, {sql.round_quotient("100 * null_count", "row_count", 1, "even")}::DOUBLE AS null_pct
FROM (
    SELECT count(*) AS row_count,
        {", ".join(f"count(*) - count({sql.null_if_missing(name)}) AS {name}" for name in REQUIRED_COLUMNS)}
    FROM raw_orders
) UNPIVOT (null_count FOR column_name IN ({", ".join(REQUIRED_COLUMNS)}))
WHERE null_count > 0
"""


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's invalid dates and statuses and negative or non-numeric values, with pass/fail per check."""
    return quality.format_report(inputs.raw_export(spark, data_dir))


FORMAT_REPORT_SQL = f"""
SELECT check_name, bad_rows, bad_rows = 0 OR check_name = 'non_numeric_value' AS passed
FROM (
    SELECT count(*) FILTER (bad_date) AS bad_date, count(*) FILTER (negative_value) AS negative_value,
        count(*) FILTER (invalid_status) AS invalid_status, count(*) FILTER (non_numeric_value) AS non_numeric_value,
        count(*) FILTER (bad_date OR negative_value OR invalid_status) AS overall
    FROM {sql.EXPORT}
) UNPIVOT (bad_rows FOR check_name IN (bad_date, negative_value, invalid_status, non_numeric_value, overall))
"""


def invalid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each invalid order status in the export."""
    return quality.count_invalid_statuses(inputs.raw_export(spark, data_dir))


INVALID_STATUSES_SQL = f"SELECT order_status, count(*) AS row_count FROM {sql.EXPORT} WHERE invalid_status GROUP BY ALL"


def validation_summary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return a one-row summary of the null, format and outlier checks on the export."""
    return quality.validation_summary(inputs.raw_export(spark, data_dir), strict)


VALIDATION_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count(*) FILTER (incomplete) = 0 AS null_ok,
    count(*) FILTER (bad_date OR negative_value OR invalid_status) = 0 AS format_ok,
    count(*) FILTER (is_outlier) AS outlier_count
FROM {sql.with_outlier_flag(sql.EXPORT)}
"""


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and IQR fences of the order values in the order table."""
    fences = outliers.iqr_fences(inputs.shop_orders(spark, data_dir))
    return fences.select([col(name).cast("double") for name in _STATISTICS])


VALUE_FENCES_SQL = f"""
SELECT {", ".join(f"max({name})::DOUBLE AS {name}" for name in _STATISTICS)} FROM {sql.fences("shop_orders")}
"""


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, flagging those whose value is more than 3 * IQR below Q1 or above Q3."""
    return outliers.flag_outliers(
        inputs.shop_orders(spark, data_dir).select(*REQUIRED_COLUMNS)
    )


FLAGGED_ORDERS_SQL = f"SELECT {', '.join(REQUIRED_COLUMNS)}, is_outlier FROM {sql.with_outlier_flag('shop_orders')}"


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's quartiles, IQR fences, outlier count and outlier percentage."""
    report = quality.build_outlier_report(inputs.raw_export(spark, data_dir))
    return report.withColumns({name: col(name).cast("double") for name in _STATISTICS})


OUTLIER_SUMMARY_SQL = f"""
SELECT {", ".join(f"max({name})::DOUBLE AS {name}" for name in _STATISTICS)},
    count(*) FILTER (is_outlier) AS outlier_count, count(*) AS row_count,
    {sql.round_quotient("100 * outlier_count", "row_count", 2, "even")}::DOUBLE AS outlier_pct
FROM {sql.with_outlier_flag(sql.EXPORT)}
"""


def batch_fence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ingestion batch's IQR fences with those of the full export to detect drift in order values."""
    return outliers.compute_fence_drift(
        inputs.raw_export(spark, data_dir), ["batch_id"]
    )


FENCE_DRIFT_SQL = f"""
SELECT batch_id, count(order_value) AS value_count, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
    max(ratio) AS median_ratio,
    count(*) FILTER (is_outlier AND overall_outlier) AS flagged_both,
    count(*) FILTER (is_outlier AND NOT overall_outlier) AS flagged_batch_only,
    count(*) FILTER (overall_outlier AND NOT is_outlier) AS flagged_overall_only
FROM (
    SELECT own.*, own.median::DOUBLE / nullif(overall.median, 0)::DOUBLE AS ratio,
        order_value NOT BETWEEN overall.lower_fence AND overall.upper_fence AS overall_outlier
    FROM {sql.with_outlier_flag(sql.EXPORT, "batch_id")} own LEFT JOIN {sql.fences(sql.EXPORT)} overall ON true)
GROUP BY ALL
"""


def customer_metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with recency, frequency or spend outliers that would distort scaling and clustering."""
    return outliers.find_metric_outliers(
        inputs.file_rule_metrics(inputs.shop_orders(spark, data_dir)), METRICS
    )


METRIC_OUTLIERS_SQL = f"""
WITH metric_values AS (
    SELECT customer_id, unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS metric_value
    FROM {sql.file_metrics("shop_orders")})
SELECT customer_id, metric, metric_value::DOUBLE AS metric_value, lower_fence::DOUBLE AS lower_fence,
    upper_fence::DOUBLE AS upper_fence
FROM metric_values JOIN {sql.fences("metric_values", "metric_value", "metric")} USING (metric)
WHERE metric_value NOT BETWEEN lower_fence AND upper_fence
"""


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast, approximate IQR fences per channel and month, with an exact count of orders outside them."""
    orders = inputs.shop_orders(spark, data_dir).withColumn(
        "order_month", truncate_to_month(col("order_date"))
    )
    return outliers.approximate_fences(orders, ["channel", "order_month"])

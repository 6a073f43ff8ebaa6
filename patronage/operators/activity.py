"""Order activity reports: daily revenue, cohort retention, active customers and heavy hitters."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    months_between,
    when,
)

from patronage.functions import money
from patronage.functions.days import truncate_to_month
from patronage.functions.rounding import percent
from patronage.operators.metrics import filter_attributed_orders
from patronage.rules import TABLE_RULES
from patronage.sources.storage import materialize

# 2^14 registers give a standard error of 0.8%, so a 5% error corresponds to six standard errors.
_LOG_SKETCH_REGISTERS = 14


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Count and sum valid and excluded orders by day and channel, ignoring undated orders. Supports streaming input."""
    is_sale = TABLE_RULES.keeps_status(col("order_status"))
    return (
        orders.filter(col("order_date").isNotNull())
        .groupBy(col("order_date").cast("date").alias("order_day"), "channel")
        .agg(
            count_if(is_sale).alias("valid_orders"),
            money.sum_amount_or_zero(when(is_sale, col("order_value"))).alias(
                "revenue"
            ),
            count_if(~is_sale).alias("excluded_orders"),
            money.sum_amount_or_zero(when(~is_sale, col("order_value"))).alias(
                "excluded_value"
            ),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each cohort, defined by first order month."""
    customer_months = (
        filter_attributed_orders(orders)
        .groupBy("customer_id", truncate_to_month(col("order_date")).alias("month"))
        .agg(money.sum_amount("order_value").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    return (
        customer_months.groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            money.sum_amount_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            "revenue",
            percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        )
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers over trailing 1-, 30- and 90-day windows for each day with orders.

    Orders are aggregated into one HyperLogLog sketch per day; longer windows are unions of those sketches.
    """
    daily = materialize(
        filter_attributed_orders(orders)
        .groupBy(col("order_date").cast("date").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _LOG_SKETCH_REGISTERS).alias("sketch"),
        )
    )
    # Rolling up in stages takes 5 + 6 + 3 unions per day instead of 30 + 90.
    monthly = _roll_up_sketches(
        _roll_up_sketches(daily, span=1, times=5), span=5, times=6
    )
    periods = {
        "active_1d": daily,
        "active_30d": monthly,
        "active_90d": _roll_up_sketches(monthly, span=30, times=3),
    }
    result = daily.drop("sketch")
    for name, sketches in periods.items():
        result = result.join(
            sketches.select("order_day", hll_sketch_estimate("sketch").alias(name)),
            "order_day",
        )
    return result


def _roll_up_sketches(sketches: DataFrame, span: int, times: int) -> DataFrame:
    """Merge sketches of trailing ``span``-day windows into sketches of trailing ``span * times``-day windows."""
    window_ends = array(*[date_add("order_day", span * step) for step in range(times)])
    return (
        sketches.select(explode(window_ends).alias("order_day"), "sketch")
        .groupBy("order_day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def heavy_hitter_customers(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers with roughly ``min_share`` or more of a month's rows, using a frequent-items sketch.

    The count error is less than ``0.1 * min_share`` of the month's rows, so all customers at or above ``min_share`` are
    returned and none below ``0.8 * min_share``. Only one sketch per task and month is shuffled.
    """
    # The sketch's error is at most 3.5 times the row count divided by the number of tracked items.
    max_items_tracked = math.ceil(40 / min_share)
    k = math.ceil(1 / (0.8 * min_share))
    top_customers = call_function(
        "approx_top_k", col("customer_id"), lit(k), lit(max_items_tracked)
    )
    return (
        filter_attributed_orders(orders)
        .groupBy(truncate_to_month(col("order_date")).alias("order_month"))
        .agg(count("*").alias("month_rows"), top_customers.alias("frequent"))
        .select("order_month", "month_rows", inline("frequent"))
        .filter(col("count") >= col("month_rows") * (0.9 * min_share))
        .select(
            "order_month",
            col("item").alias("customer_id"),
            "month_rows",
            col("count").alias("estimated_rows"),
        )
    )

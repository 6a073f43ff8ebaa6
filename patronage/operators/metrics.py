"""Aggregate orders to one row per customer: recency, frequency, spend and the mean gap between orders.

Every metric derives from min, max, count and sum. These are partially aggregated before the shuffle, so an account
with a third of all orders costs one row per task, and totals from separate periods or batches can be merged later.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when

from patronage.functions import money
from patronage.rules import ScoringRules

METRICS = ("recency_days", "frequency", "monetary")

# A customer who has not ordered for this many days has lapsed.
LAPSE_DAYS = 90


def valid_orders(orders: DataFrame, rules: ScoringRules) -> DataFrame:
    """Return the orders whose status counts as a sale under ``rules``. Duplicates are kept."""
    return orders.filter(rules.keeps_status(col("order_status")))


def filter_attributed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have both a customer id and an order date."""
    return orders.filter(col("customer_id").isNotNull() & col("order_date").isNotNull())


def customer_totals(
    orders: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the last order date, order id count, spend and ``extra`` aggregates per group and customer.

    Also supports streaming DataFrames.
    """
    return orders.groupBy(*by, "customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("order_id").alias("frequency"),
        money.sum_amount("order_value").alias("monetary"),
        *extra,
    )


def merge_totals(partial_totals: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Merge ``customer_totals`` of separate sets of orders into one row per customer, with ``extra`` aggregates."""
    return partial_totals.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.sum("frequency").alias("frequency"),
        money.sum_amount("monetary").alias("monetary"),
        *extra,
    )


def metrics_from_totals(
    totals: DataFrame, as_of: date | Column, rules: ScoringRules
) -> DataFrame:
    """Add ``recency_days`` as of the snapshot date, and keep the customers eligible for scoring under ``rules``."""
    if rules.complete_customers_only:
        is_complete = (
            col("customer_id").isNotNull() & col("last_order_date").isNotNull()
        )
        totals = totals.filter(is_complete).withColumn(
            "monetary", money.coalesce_zero("monetary")
        )
    return totals.withColumn(
        "recency_days", rules.days_since(col("last_order_date"), lit(as_of))
    )


def customer_metrics(
    orders: DataFrame,
    as_of: date,
    rules: ScoringRules,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``last_order_date``, RFM metrics and ``extra`` aggregates per group and customer from valid orders."""
    return metrics_from_totals(
        customer_totals(valid_orders(orders, rules), by, extra), as_of, rules
    )


def avg_order_gap() -> Column:
    """Return an aggregate for the mean days between a customer's dated orders, rounded half up to one decimal.

    Consecutive gaps sum to the days between the first and last order, so the mean needs no sort, second scan or
    join. The result is null with fewer than two dated orders, and for a null customer id.
    """
    span = datediff(F.max("order_date").cast("date"), F.min("order_date").cast("date"))
    gaps = count("order_date") - 1
    mean = span.cast("decimal(9,0)") / gaps
    return (
        when(col("customer_id").isNotNull() & (gaps > 0), mean)
        .cast("decimal(10,1)")
        .alias("avg_order_gap_days")
    )

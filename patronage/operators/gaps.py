"""Each customer's orders in sequence: the days between them, and what came before each.

A window over a customer's orders would put a whole guest account in one task. So large accounts are always reduced
to their order *days* first, whose number the calendar bounds.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from patronage.functions import money
from patronage.operators.lookup import join_null_safe, lookup
from patronage.operators.metrics import filter_attributed_orders
from patronage.operators.quantiles import quantiles
from patronage.operators.skew import split_by_account_size
from patronage.sources.storage import materialize

# Copies of one row are written out in pieces of this size, which go to different tasks.
COPIES_PER_PIECE = 10_000

_ORDER_KEY = ("customer_id", "order_id", "order_date")


def aggregate_order_days(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """One row per customer and ``day`` with a dated order: the ``gap`` since their previous day, and ``aggregates``."""
    in_sequence = Window.partitionBy("customer_id").orderBy("day")
    return (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_id", col("order_date").cast("date").alias("day"))
        .agg(count("*").alias("orders"), *aggregates)
        .withColumn("gap", datediff("day", lag("day").over(in_sequence)))
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """One row per order, with the calendar days since the same customer's previous one.

    Orders follow each other by date, then order id. A customer's first order and undated orders have no gap. The
    null customer counts as one customer.
    """
    ordinary, large = split_by_account_size(orders.select(*_ORDER_KEY))
    # Undated orders sort first, so they and the first dated order all come out as null.
    in_sequence = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    day = col("order_date").cast("date")
    return (
        ordinary.withColumn("gap", datediff(day, lag(day).over(in_sequence)))
        .unionByName(_gaps_from_order_days(large))
        .select(
            *_ORDER_KEY,
            col("gap").alias("days_between_orders"),
            col("gap").isNotNull().alias("is_repeat"),
        )
    )


def _gaps_from_order_days(orders: DataFrame) -> DataFrame:
    """Only the order that opens a day has a ``gap`` other than 0, so only the days need to be put in sequence."""
    openers = aggregate_order_days(
        orders, F.min(struct("order_date", "order_id")).alias("opener")
    ).select(
        "customer_id",
        "opener.*",
        lit(0).alias("copies"),
        lit(True).alias("opens_day"),
        "gap",
    )
    # A union and an aggregate match openers to orders like a join would, but also collapse exact copies, of which
    # just one may open the day.
    distinct_orders = (
        orders.select(*_ORDER_KEY, lit(1).alias("copies"))
        .unionByName(openers, allowMissingColumns=True)
        .groupBy(*_ORDER_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.max("opens_day").alias("opens_day"),
            F.max("gap").alias("gap"),
        )
    )
    gap = when(col("opens_day") & (col("copy") == 0), col("gap")).when(
        col("order_date").isNotNull(), 0
    )
    return _explode_copies(distinct_orders).select(*_ORDER_KEY, gap.alias("gap"))


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the repeats from 0 as ``copy``."""
    few = col("copies") <= COPIES_PER_PIECE
    piece_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_PIECE))
    spread = (
        rows.filter(~few)
        .withColumn("_start", explode(piece_starts))
        .repartition(*rows.columns, "_start")
    )
    pieces = rows.filter(few).withColumn("_start", lit(0)).unionByName(spread)
    end = least(col("copies"), col("_start") + COPIES_PER_PIECE)
    return pieces.withColumn("copy", explode(sequence(col("_start"), end - 1))).drop(
        "_start"
    )


def trailing_metrics(orders: DataFrame, days: int = 365) -> DataFrame:
    """Give each attributed order the customer's recency, and their frequency and spend in the ``days`` before.

    Only earlier calendar days count as history, so the figures hold nothing that was unknown when the day began.
    """
    amounts = filter_attributed_orders(orders).select(
        *_ORDER_KEY,
        col("order_date").cast("date").alias("day"),
        col("order_id").isNotNull().cast("long").alias("ids"),
        col("order_value").alias("spend"),
    )
    ordinary, large = split_by_account_size(amounts)
    daily = large.groupBy("customer_id", "day").agg(
        F.sum("ids").alias("ids"), money.sum_amount("spend").alias("spend")
    )
    of_large = lookup(
        large.drop("ids", "spend"), _with_history(daily, days), ["customer_id", "day"]
    )
    return _with_history(ordinary, days).unionByName(of_large).drop("day")


def _with_history(amounts: DataFrame, days: int) -> DataFrame:
    """Replace the ``ids`` and ``spend`` of an order or an order day by the figures of the customer's earlier days."""
    in_sequence = Window.partitionBy("customer_id").orderBy("_day_number")
    earlier, expired = (
        in_sequence.rangeBetween(Window.unboundedPreceding, end)
        for end in (-1, -days - 1)
    )

    def trailing(name: str) -> Column:
        # A sliding frame is summed anew for every row, whereas two growing frames each take one sweep.
        return coalesce(F.sum(name).over(earlier), lit(0)) - coalesce(
            F.sum(name).over(expired), lit(0)
        )

    figures = {
        "recency_days": datediff("day", F.max("day").over(earlier)),
        f"frequency_{days}d": trailing("ids"),
        f"monetary_{days}d": trailing("spend").cast(money.TOTAL_TYPE),
    }
    numbered = amounts.withColumn("_day_number", unix_date("day"))
    return numbered.withColumns(figures).drop("ids", "spend", "_day_number")


def find_overdue_customers(
    orders: DataFrame, as_of: date, factor: float = 2, min_orders: int = 3
) -> DataFrame:
    """Customers with an established rhythm who have been silent for more than ``factor`` times their mean gap."""
    rhythm = (
        aggregate_order_days(filter_attributed_orders(orders))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("dated_orders"),
            F.max("day").alias("last_order_day"),
            F.sum("gap").alias("span"),
            F.max("gap").alias("max_gap_days"),
        )
        .withColumn("recency_days", datediff(lit(as_of), "last_order_day"))
    )
    gaps = col("dated_orders") - 1
    span = col("span")
    # Compared as products, because the mean itself is not exact as a double.
    overdue = (
        (col("dated_orders") >= min_orders)
        & (span > 0)
        & (col("recency_days") * gaps > span * factor)
    )
    mean_gap = try_divide(span, gaps).alias("mean_gap_days")
    return rhythm.filter(overdue).select(
        "customer_id",
        "dated_orders",
        "last_order_day",
        "recency_days",
        mean_gap,
        "max_gap_days",
    )


def compute_gap_quantiles(
    orders: DataFrame, customers: DataFrame, label: str = "rfm_tier"
) -> DataFrame:
    """Pool the gaps between orders by their customer's ``label``: count, mean, median, 90th percentile, maximum."""
    first_of_day = struct("gap", lit(1).cast("long").alias("weight"))
    rest_of_day = struct(lit(0).alias("gap"), (col("orders") - 1).alias("weight"))
    counts = materialize(
        aggregate_order_days(filter_attributed_orders(orders))
        .join(customers.select("customer_id", label), "customer_id")
        .select(label, inline(array(first_of_day, rest_of_day)))
        .filter(col("gap").isNotNull() & (col("weight") > 0))
        .groupBy(label, "gap")
        .agg(F.sum("weight").alias("weight"))
    )
    moments = counts.groupBy(label).agg(
        (F.sum(col("gap") * col("weight")) / F.sum("weight")).alias("mean_days"),
        F.max("gap").alias("max_days"),
    )
    spread = quantiles(counts, "gap", {"median_days": 0.5, "p90_days": 0.9}, [label])
    return join_null_safe(moments, spread, [label]).select(
        label,
        col("value_count").alias("gap_count"),
        "mean_days",
        col("median_days").cast("double"),
        col("p90_days").cast("double"),
        "max_days",
    )

"""Deduplication of change feeds and reloads to the latest version of each order.

Deduplication uses an aggregate rather than a window function. This allows partial aggregation before the shuffle, is
unaffected by arrival order and duplicates, and works on both streaming and batch DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from patronage.operators.metrics import customer_totals, merge_totals
from patronage.sources.schemas import REQUIRED_COLUMNS

# For each order, keep the greatest row, comparing these columns left to right with nulls lowest.
_LOAD_PRECEDENCE = (
    "loaded_at",
    "order_date",
    "order_value",
    "customer_id",
    "order_status",
    "channel",
)


def filter_with_order_id(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``order_id``."""
    return df.filter(col("order_id").isNotNull())


def filter_missing_order_id(df: DataFrame) -> DataFrame:
    """Return rows with a null ``order_id``."""
    return df.filter(col("order_id").isNull())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each order."""
    value_cols = [
        name for name in changes.columns if name not in ("order_id", "change_id")
    ]
    latest = (
        filter_with_order_id(changes)
        .groupBy("order_id")
        .agg(F.max(struct("change_id", *value_cols)).alias("winner"))
    )
    return latest.select("order_id", "winner.*")


def latest_loads(orders: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each order, with the order's total row count in ``times_seen``."""
    latest = F.max(struct(*_LOAD_PRECEDENCE)).alias("latest")
    deduplicated = (
        filter_with_order_id(orders)
        .groupBy("order_id")
        .agg(latest, count("*").alias("times_seen"))
    )
    return deduplicated.select("*", "latest.*").select(
        *REQUIRED_COLUMNS, "channel", "loaded_at", "times_seen"
    )


def recompute_customer_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recompute totals for ``customers`` from all their ``sales``. ``frequency`` is null for those with no sales left.

    A last order date cannot be retracted by subtraction, so totals are recomputed rather than updated incrementally.
    Other customers are filtered out after aggregation, which avoids shuffling individual sales for a join.
    """
    totals = customer_totals(sales).unionByName(
        customers.withColumn("_wanted", lit(True)), allowMissingColumns=True
    )
    return (
        merge_totals(totals, [F.max("_wanted").alias("_wanted")])
        .filter("_wanted")
        .drop("_wanted")
    )

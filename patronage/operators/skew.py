"""Data skew handling: isolate accounts too large for a single task, such as a shared guest account."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.operators.lookup import materialize_and_maybe_broadcast, join_null_safe
from patronage.sources.storage import materialize

# Accounts with more orders than this threshold are treated as skewed keys.
LARGE_ACCOUNT_ORDERS = 2_000


def split_by_account_size(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into those of regular accounts and those of large accounts. Null IDs count as one account.

    ``orders`` is scanned once and materialized, so prune unneeded columns first.
    """
    orders = materialize(orders)
    order_counts = orders.groupBy("customer_id").count()
    skewed_keys = materialize_and_maybe_broadcast(
        order_counts.filter(col("count") > LARGE_ACCOUNT_ORDERS).select("customer_id")
    )
    return tuple(
        join_null_safe(orders, skewed_keys, ["customer_id"], how)
        for how in ("left_anti", "left_semi")
    )

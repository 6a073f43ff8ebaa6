"""Maintain customer totals incrementally, reading only the orders and customers affected by a change."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patronage.operators.changes import recompute_customer_totals
from patronage.operators.metrics import customer_totals, valid_orders
from patronage.rules import TABLE_RULES
from patronage.sources import schemas
from patronage.sources.keyed_table import KeyedTable

ORDER_STATE_SCHEMA = f"change_id bigint, {schemas.ORDERS}, is_deleted boolean"


class OrderStore:
    """The orders, sales and totals tables in ``folder``, which share version numbers.

    Attributes:
        orders: The latest change per order, including deletes. Each version is written here first, and the other
            tables are derived from it.
        totals: Sales totals per customer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = KeyedTable(
            spark, posixpath.join(folder, "orders"), ORDER_STATE_SCHEMA, ["order_id"]
        )
        self._sales = KeyedTable(
            spark,
            posixpath.join(folder, "sales"),
            schemas.ORDERS,
            ["customer_id", "order_id"],
        )
        self.totals = KeyedTable(
            spark,
            posixpath.join(folder, "totals"),
            schemas.CUSTOMER_TOTALS,
            ["customer_id"],
        )

    def unseen(self, latest_changes: DataFrame) -> DataFrame:
        """Return the changes whose order has no stored ``change_id``, or an older one."""
        stored_change_ids = (
            self.orders.matching(latest_changes)
            .groupBy("order_id")
            .agg(F.max("change_id").alias("_booked"))
        )
        is_newer = col("_booked").isNull() | (col("change_id") > col("_booked"))
        return (
            latest_changes.join(stored_change_ids, "order_id", "left")
            .filter(is_newer)
            .drop("_booked")
        )

    def settle(self, version: int) -> None:
        """Propagate a version of ``orders`` to the sales and totals tables, resuming if previously interrupted."""
        if self.totals.has(version):
            return
        if not self.orders.is_upsert(version):
            self._sales.replace(
                _filter_active_sales(self.orders.read(version)), version
            )
            self.totals.replace(customer_totals(self._sales.read(version)), version)
            return
        changed_orders = self.orders.upserted(version)
        retractions = self.orders.matching(changed_orders, version - 1).withColumn(
            "is_deleted", lit(True)
        )
        self._sales.upsert(
            retractions.unionByName(_filter_active_sales(changed_orders)),
            version,
            delete=col("is_deleted"),
        )
        affected_customers = self._sales.upserted(version).select("customer_id")
        updated_totals = recompute_customer_totals(
            self._sales.matching(affected_customers, version, exact=False),
            affected_customers,
        )
        self.totals.upsert(updated_totals, version, delete=col("frequency").isNull())


def _filter_active_sales(order_state: DataFrame) -> DataFrame:
    return valid_orders(order_state.filter(~col("is_deleted")), TABLE_RULES)

"""Streaming jobs for sources that can repeat an order: change data capture (CDC) feeds and reloads.

The state store holds the latest version of each order, including deleted orders, so a late or duplicate
row can never overwrite a newer one.
"""

import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.operators.changes import (
    filter_missing_order_id,
    latest_loads,
    get_latest_changes,
)
from patronage.plans.order_book import OrderStore
from patronage.sources import schemas
from patronage.sources.keyed_table import KeyedTable
from patronage.streaming.deliveries import (
    for_each_batch,
    upsert_stream,
    set_aside,
    upsert_delivery,
)


@dataclass(frozen=True)
class OrderTable:
    """The current orders and the rows quarantined for a missing order ID."""

    orders: DataFrame
    set_aside: DataFrame


def merge_changes(
    initial_orders: DataFrame, changes: DataFrame, folder: str
) -> OrderTable:
    """Merge a CDC feed into a copy of the order table, upserting or deleting each order by its latest change.

    An upsert replaces all existing rows of the order. ``initial_orders`` is copied on the first call only.
    """
    table = KeyedTable(
        changes.sparkSession,
        posixpath.join(folder, "table"),
        schemas.LOADED_ORDERS,
        ["order_id"],
    )
    table.replace(initial_orders, version=0)
    latest_changes = get_latest_changes(changes).withColumnRenamed(
        "arrived_at", "loaded_at"
    )
    process_batch = partial(upsert_delivery, table, delete=col("is_deleted"))
    for_each_batch(latest_changes, folder, process_batch)
    return OrderTable(table.read(), set_aside(filter_missing_order_id(changes), folder))


def keep_latest_loads(orders: DataFrame, folder: str) -> OrderTable:
    """Deduplicate orders, keeping the last loaded row of each, so reloads do not inflate frequency and spend."""
    table = upsert_stream(latest_loads(orders), ["order_id"], folder)
    return OrderTable(table.read(), set_aside(filter_missing_order_id(orders), folder))


def keep_live_totals(changes: DataFrame, folder: str) -> DataFrame:
    """Maintain per-customer totals over active orders, retracting cancelled, reassigned and deleted orders."""
    store = OrderStore(changes.sparkSession, folder)

    def process_batch(latest_changes: DataFrame, version: int) -> None:
        upsert_delivery(store.orders, latest_changes, version)
        store.settle(version)

    projected_changes = changes.select(
        "change_id", *schemas.REQUIRED_COLUMNS, "is_deleted"
    )
    for_each_batch(get_latest_changes(projected_changes), folder, process_batch)
    return store.totals.read()

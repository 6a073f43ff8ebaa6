"""Incremental sessionization of each customer's orders into activity spells.

Spark's session windows either drop late rows or rewrite all sessions on every micro-batch. Instead, each batch is
merged with the stored spells of only its own customers, so an arbitrarily late order can extend a spell or merge two.
"""

import posixpath
from datetime import date

from pyspark.sql import DataFrame

from patronage.operators.metrics import LAPSE_DAYS, valid_orders
from patronage.operators.spells import (
    SPELL_COLUMNS,
    merge_spells,
    build_daily_spells,
    flag_lapsed_spells,
)
from patronage.rules import TABLE_RULES
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.storage import materialize, pin_arguments
from patronage.streaming.deliveries import for_each_batch

SPELLS_SCHEMA = (
    "customer_id bigint, first_day date, last_day date, order_count bigint, revenue decimal(28,2), "
    "won_back boolean, followed boolean"
)


def maintain_activity_spells(
    orders: DataFrame, folder: str, as_of: date, silent_days: int = LAPSE_DAYS
) -> DataFrame:
    """Update the activity spell table and return it with lapsed spells flagged as of ``as_of``."""
    pin_arguments(orders.sparkSession, folder, silent_days=silent_days)
    # Key by customer so an upsert replaces all of a customer's spells, removing any that were merged.
    table = KeyedTable(
        orders.sparkSession,
        posixpath.join(folder, "table"),
        SPELLS_SCHEMA,
        ["customer_id"],
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_spells = materialize(build_daily_spells(batch_df))
        existing_spells = table.matching(new_spells, version - 1).select(*SPELL_COLUMNS)
        table.upsert(
            merge_spells(existing_spells.unionByName(new_spells), silent_days), version
        )

    sales = valid_orders(orders, TABLE_RULES).select(
        "customer_id", "order_date", "order_value"
    )
    for_each_batch(sales, folder, process_batch)
    return flag_lapsed_spells(table.read(), as_of, silent_days)

"""Sessionize orders into activity spells: runs of a customer's order days with no long inactivity gap."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from patronage.functions import money
from patronage.operators.metrics import LAPSE_DAYS, filter_attributed_orders

SPELL_COLUMNS = ("customer_id", "first_day", "last_day", "order_count", "revenue")


def build_daily_spells(orders: DataFrame) -> DataFrame:
    """Aggregate orders into single-day spells. This limits downstream data to one row per customer and day."""
    return (
        filter_attributed_orders(orders)
        .groupBy("customer_id", col("order_date").cast("date").alias("first_day"))
        .agg(
            count("*").alias("order_count"),
            money.sum_amount_or_zero("order_value").alias("revenue"),
        )
        .withColumn("last_day", col("first_day"))
        .select(*SPELL_COLUMNS)
    )


def merge_spells(spells: DataFrame, inactivity_days: int = LAPSE_DAYS) -> DataFrame:
    """Merge spells that overlap or are fewer than ``inactivity_days`` apart.

    ``won_back`` and ``followed`` flag whether the customer has an earlier and a later spell, respectively. Spells
    built from disjoint sets of orders can be merged in any order with the same result.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
    previous_active_day = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spells = (
        spells.withColumn(
            "_after_silence",
            datediff("first_day", previous_active_day) >= inactivity_days,
        )
        .withColumn("_spell", count_if("_after_silence").over(customer_window))
        .groupBy("customer_id", "_spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("order_count").alias("order_count"),
            money.sum_amount("revenue").alias("revenue"),
        )
    )
    has_next_spell = col("_spell") < F.max("_spell").over(
        Window.partitionBy("customer_id")
    )
    return merged_spells.select(
        *SPELL_COLUMNS,
        (col("_spell") > 0).alias("won_back"),
        has_next_spell.alias("followed")
    )


def flag_lapsed_spells(
    spells: DataFrame, as_of: date, inactivity_days: int = LAPSE_DAYS
) -> DataFrame:
    """Flag a merged spell as ``lapsed`` if another follows or it ended ``inactivity_days`` or more before ``as_of``."""
    is_inactive = datediff(lit(as_of), "last_day") >= inactivity_days
    return spells.withColumn("lapsed", col("followed") | is_inactive).drop("followed")

"""Ranked lists of scored customers, for account managers and campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, row_number, struct

from patronage.functions.scores import AT_RISK
from patronage.operators.lookup import materialize_and_maybe_broadcast, join_null_safe
from patronage.operators.metrics import LAPSE_DAYS, METRICS
from patronage.operators.ordering import value_counts, with_position
from patronage.operators.scoring import LABELS


def rank_by_mean_score(scores: DataFrame) -> DataFrame:
    """Assign each customer a 1-based position, ordered by descending mean score, then by id."""
    ranked = with_position(
        scores.select("customer_id", *LABELS), [desc("rfm_avg_score"), "customer_id"]
    )
    return ranked.select("position", "customer_id", *LABELS)


def get_top_spenders(scores: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` customers by spend in each tier, including all ties at the cutoff.

    Ranks are computed over distinct amounts, with each task keeping only its top ``limit`` per tier, then joined back.
    No single task has to process an entire tier or all customers tied on one amount.
    """
    spend_window = Window.partitionBy("rfm_tier").orderBy(desc_nulls_last("monetary"))
    ranks = (
        value_counts(scores, "monetary", ["rfm_tier"])
        .withColumn("_place", row_number().over(spend_window))
        .filter(col("_place") <= limit)
        .withColumn(
            "rank_within_tier", F.sum("weight").over(spend_window) - col("weight") + 1
        )
        .filter(col("rank_within_tier") <= limit)
        .select("rfm_tier", "monetary", "rank_within_tier")
    )
    customers = scores.select("customer_id", "rfm_tier", "monetary")
    return join_null_safe(
        customers, materialize_and_maybe_broadcast(ranks), ["rfm_tier", "monetary"]
    )


def find_winback_candidates(
    scores: DataFrame, sales: DataFrame, inactive_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return identified At-Risk customers inactive for at least ``inactive_days``, with ``priority`` by spend.

    Each customer's last order is looked up in ``sales`` by date. Ties are broken by highest order id, then value.
    """
    candidates = scores.filter(
        (col("rfm_tier") == AT_RISK)
        & col("customer_id").isNotNull()
        & (col("recency_days") >= inactive_days)
    ).select("customer_id", *METRICS, "last_order_date")
    ranked = with_position(
        candidates, [desc_nulls_last("monetary"), "customer_id"], name="priority"
    )
    order = struct(
        col("order_id").alias("last_order_id"),
        col("order_value").alias("last_order_value"),
    )
    last_order_columns = (
        "last.last_order_id",
        "last_order_date",
        "last.last_order_value",
    )
    return (
        sales.select(
            "customer_id",
            col("order_date").alias("last_order_date"),
            "order_id",
            "order_value",
        )
        .join(
            materialize_and_maybe_broadcast(ranked), ["customer_id", "last_order_date"]
        )
        .groupBy(*ranked.columns)
        .agg(F.max(order).alias("last"))
        .select("customer_id", "priority", *METRICS, *last_order_columns)
    )

"""Point-in-time customer snapshots and the transitions between them.

A snapshot includes only orders dated before the snapshot date, so later orders and undated orders never affect it.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from patronage.functions import money
from patronage.functions.rounding import percent
from patronage.operators.lookup import join_null_safe
from patronage.operators.metrics import (
    LAPSE_DAYS,
    METRICS,
    customer_totals,
    metrics_from_totals,
    valid_orders,
)
from patronage.operators.scoring import score_customers, score_orders
from patronage.rules import TABLE_RULES, ScoringRules
from patronage.sources.storage import materialize

# Label for customers who were not in the previous snapshot.
NEW_CUSTOMER_LABEL = "New"


def _customer_snapshot_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("snapshot_date")


def dated_before(cutoff_date: date) -> Column:
    """True for orders dated before 00:00 on ``cutoff_date``."""
    return col("order_date") < lit(cutoff_date)


def dated_within(start_date: date, days: int) -> Column:
    """True for orders dated in the ``days`` calendar days starting on ``start_date``."""
    return ~dated_before(start_date) & dated_before(start_date + timedelta(days))


def snapshot_metrics(
    orders: DataFrame, snapshot_dates: Sequence[date], rules: ScoringRules
) -> DataFrame:
    """Compute each customer's metrics at every ``snapshot_date`` after their first order.

    Orders are read and shuffled once regardless of the number of snapshots: each order is aggregated into the first
    snapshot that includes it, and the running totals are forward-filled.
    """
    sorted_dates = sorted(set(snapshot_dates))
    if not sorted_dates:
        raise ValueError("at least one snapshot day is needed")
    first_snapshot_idx = sum(
        ((~dated_before(day)).cast("int") for day in sorted_dates[:-1]), lit(0)
    )
    eligible_orders = (
        valid_orders(orders, rules)
        .filter(dated_before(sorted_dates[-1]))
        .withColumn("_period", first_snapshot_idx)
    )

    cumulative_window = Window.partitionBy("customer_id").orderBy("_period")
    running_totals = customer_totals(eligible_orders, ["_period"]).select(
        "customer_id",
        "last_order_date",
        F.sum("frequency").over(cumulative_window).alias("frequency"),
        F.sum("monetary")
        .over(cumulative_window)
        .cast(money.TOTAL_TYPE)
        .alias("monetary"),
        "_period",
        (
            lead("_period", default=len(sorted_dates)).over(cumulative_window)
            - col("_period")
        ).alias("_unchanged_for"),
    )
    effective_dates = F.slice(
        lit(sorted_dates), col("_period") + 1, col("_unchanged_for")
    )
    totals = running_totals.withColumn("snapshot_date", explode(effective_dates))
    return metrics_from_totals(totals, col("snapshot_date"), rules).select(
        "snapshot_date", "customer_id", *METRICS
    )


def snapshot_scores(
    orders: DataFrame, snapshot_dates: Sequence[date], rules: ScoringRules = TABLE_RULES
) -> DataFrame:
    """Score customers independently within each snapshot."""
    return score_customers(
        materialize(snapshot_metrics(orders, snapshot_dates, rules)),
        rules,
        ["snapshot_date"],
    )


def count_transitions(
    snapshots: DataFrame, label_col: str, first_snapshot_date: date
) -> DataFrame:
    """Count customers per (``from_label``, ``to_label``) transition for each snapshot after the first.

    ``added_revenue`` is their change in spend, and ``share_pct`` their percentage of all customers with that
    ``from_label``.
    """
    spend = money.coalesce_zero("monetary")
    transitions = snapshots.select(
        "snapshot_date",
        lag(label_col, default=NEW_CUSTOMER_LABEL)
        .over(_customer_snapshot_window())
        .alias("from_label"),
        col(label_col).alias("to_label"),
        (
            spend
            - money.coalesce_zero(lag("monetary").over(_customer_snapshot_window()))
        ).alias("growth"),
    )
    transition_counts = (
        transitions.filter(col("snapshot_date") > first_snapshot_date)
        .groupBy("snapshot_date", "from_label", "to_label")
        .agg(
            count("*").alias("customers"),
            money.sum_amount("growth").alias("added_revenue"),
        )
    )
    from_label_total = F.sum("customers").over(
        Window.partitionBy("snapshot_date", "from_label")
    )
    return transition_counts.withColumn(
        "share_pct", percent(col("customers"), from_label_total)
    )


def build_tier_periods(scores: DataFrame) -> DataFrame:
    """Build an SCD Type 2 tier history from score snapshots. ``valid_to`` is null for the current period."""
    return (
        scores.withColumn(
            "_previous", lag("rfm_tier").over(_customer_snapshot_window())
        )
        .filter(~col("_previous").eqNullSafe(col("rfm_tier")))
        .select(
            "customer_id",
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(_customer_snapshot_window()).alias("valid_to"),
            "rfm_tier",
        )
    )


def get_changed_periods(
    history: DataFrame, scores: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the tier periods closed or opened by a later snapshot's scores. Unchanged customers are omitted."""
    current_periods = history.filter(col("valid_to").isNull()).select(
        "customer_id", "valid_from", col("rfm_tier").alias("_previous")
    )
    changes = join_null_safe(
        scores.select("customer_id", "rfm_tier"),
        current_periods,
        ["customer_id"],
        "left",
    ).filter(~col("_previous").eqNullSafe(col("rfm_tier")))
    closed_period = struct(
        "valid_from",
        lit(snapshot_date).alias("valid_to"),
        col("_previous").alias("rfm_tier"),
    )
    new_period = struct(
        lit(snapshot_date).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        "rfm_tier",
    )
    return changes.select(
        "customer_id", inline(array(closed_period, new_period))
    ).filter(col("rfm_tier").isNotNull())


def backtest_tiers(
    orders: DataFrame, snapshot_date: date, horizon_days: int = LAPSE_DAYS
) -> DataFrame:
    """Score as of ``snapshot_date``, then report buyers, orders and revenue per tier over the next ``horizon_days``."""
    scores = score_orders(
        orders.filter(dated_before(snapshot_date)), snapshot_date
    ).select("customer_id", "rfm_tier")
    holdout_totals = (
        valid_orders(orders, TABLE_RULES)
        .filter(dated_within(snapshot_date, horizon_days))
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"), money.sum_amount("order_value").alias("revenue")
        )
    )
    return (
        join_null_safe(scores, holdout_totals, ["customer_id"], "left")
        .groupBy("rfm_tier")
        .agg(
            count("*").alias("customers"),
            count("orders").alias("buyers"),
            coalesce(F.sum("orders"), lit(0)).alias("later_orders"),
            money.sum_amount_or_zero("revenue").alias("later_revenue"),
        )
        .withColumn("buyer_pct", percent(col("buyers"), col("customers")))
    )

"""Dashboard summary tables for scored or segmented customers.

Each summary aggregates first, so the windows for shares and ranks process only one row per tier, segment or cell.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    count,
    count_if,
    create_map,
    desc_nulls_last,
    explode,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from patronage.functions import money
from patronage.functions.days import truncate_to_month
from patronage.functions.literals import json_literal, create_literal_df
from patronage.functions.rounding import percent, ratio_half_even, ratio_half_up
from patronage.functions.scores import SCORE_CELLS, TIER_ACTIONS
from patronage.operators.metrics import LAPSE_DAYS, METRICS
from patronage.operators.ordering import value_counts, with_running_totals
from patronage.operators.scoring import SCORES, with_labels


def _sum_over_partition(column: str, *partition_cols: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_cols))


def rank_by_revenue(summary: DataFrame, label_col: str) -> DataFrame:
    """Rank and sort summary rows by descending ``total_revenue``, breaking ties by ``label_col``."""
    position = row_number().over(
        Window.orderBy(desc_nulls_last("total_revenue"), label_col)
    )
    return summary.withColumn("position", position).orderBy("position")


def tier_kpis(scores: DataFrame) -> DataFrame:
    """Compute dashboard KPIs per tier, rounding half away from zero. Shares are computed from unrounded totals."""

    def rounded_mean(metric: str, scale: int) -> Column:
        return ratio_half_up(F.sum(metric), count(metric), scale)

    tier_stats = scores.groupBy("rfm_tier").agg(
        count("*").alias("customer_count"),
        rounded_mean("recency_days", 1).cast("decimal(12,1)").alias("avg_recency_days"),
        rounded_mean("frequency", 1).cast("decimal(20,1)").alias("avg_frequency"),
        rounded_mean("monetary", 0).cast("decimal(28,0)").alias("avg_monetary"),
        money.sum_amount("monetary").alias("total_revenue"),
    )
    revenue_share = ratio_half_up(col("total_revenue") * 100, col("_all_tiers"), 1)
    rounded_cols = {
        "total_revenue": col("total_revenue").cast("decimal(28,0)"),
        "revenue_share_pct": revenue_share.cast("decimal(12,1)"),
    }
    kpis = (
        tier_stats.withColumn("_all_tiers", _sum_over_partition("total_revenue"))
        .withColumns(rounded_cols)
        .drop("_all_tiers")
    )
    return rank_by_revenue(kpis, "rfm_tier")


def revenue_profile(
    customers: DataFrame, label_col: str, mean_cols: Mapping[str, str], share: str
) -> DataFrame:
    """Compute customer count, means, revenue and revenue share per ``label_col``, rounded half-even to one decimal.

    Shares are computed from the rounded totals, so readers can reproduce them from the table.

    Args:
        mean_cols: Mapping of output column name to the metric to average.
        share: The name of the revenue share column.
    """
    group_stats = (
        customers.withColumn("monetary", col("monetary").cast(money.TOTAL_TYPE))
        .groupBy(label_col)
        .agg(
            count("*").alias("customers"),
            *[
                ratio_half_even(F.sum(metric), count(metric), 1).alias(name)
                for name, metric in mean_cols.items()
            ],
            bround(money.sum_amount("monetary"), 1).alias("total_revenue"),
        )
        .withColumn("_all_groups", _sum_over_partition("total_revenue"))
        .withColumn(
            share, ratio_half_even(col("total_revenue") * 100, col("_all_groups"), 1)
        )
    )
    measures = [
        col(name).cast("double") for name in (*mean_cols, "total_revenue", share)
    ]
    return rank_by_revenue(group_stats, label_col).select(
        label_col, "customers", *measures, "position"
    )


def tier_summary(scores: DataFrame) -> DataFrame:
    """Build the summary for a score file: customer count, mean spend, revenue and revenue share ``pct`` per tier."""
    return revenue_profile(
        scores, "rfm_tier", {"avg_monetary": "monetary"}, share="pct"
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Compute customer count, mean metrics, revenue and revenue share per segment."""
    mean_cols = {
        "avg_recency": "recency_days",
        "avg_frequency": "frequency",
        "avg_monetary": "monetary",
    }
    return revenue_profile(segments, "segment", mean_cols, share="revenue_pct")


def lapsed_by_tier(scores: DataFrame, inactivity_days: int = LAPSE_DAYS) -> DataFrame:
    """Compute the count and total spend of customers inactive for at least ``inactivity_days``, per tier."""
    is_lapsed = col("recency_days") >= inactivity_days
    return scores.groupBy("rfm_tier").agg(
        count("*").alias("customers"),
        count_if(is_lapsed).alias("lapsed_customers"),
        money.sum_amount_or_zero(when(is_lapsed, col("monetary"))).alias(
            "lapsed_revenue"
        ),
    )


def action_plan(
    customers: DataFrame,
    label_col: str = "rfm_tier",
    actions: Mapping[str, str] = TIER_ACTIONS,
) -> DataFrame:
    """Return the marketing action, customer share and revenue share for each tier or segment."""
    return summarize_customers_by(customers, [label_col]).withColumns(
        {
            "customer_share_pct": percent(
                col("customers"), _sum_over_partition("customers")
            ),
            "revenue_share_pct": percent(
                col("revenue"), _sum_over_partition("revenue")
            ),
            "action": json_literal(dict(actions), "map<string, string>")[
                col(label_col)
            ],
        }
    )


def cell_grid(scores: DataFrame) -> DataFrame:
    """Return the tier, customer count and revenue for all 125 score combinations, including empty cells."""
    grid = create_literal_df(
        scores.sparkSession, SCORE_CELLS, ", ".join(f"{name} int" for name in SCORES)
    )
    cell_totals = (
        scores.select(*SCORES, "monetary", lit(True).alias("_customer"))
        .unionByName(grid, allowMissingColumns=True)
        .groupBy(*SCORES)
        .agg(
            count("_customer").alias("customers"),
            money.sum_amount_or_zero("monetary").alias("revenue"),
        )
    )
    return with_labels(cell_totals).select(
        "rfm_cell", *SCORES, "rfm_tier", "customers", "revenue"
    )


def band_limits(scores: DataFrame) -> DataFrame:
    """Return the customer count and the minimum and maximum value for each metric and score."""

    def build_metric_struct(metric: str, score: str) -> Column:
        value = col(metric).cast(money.TOTAL_TYPE)
        return struct(
            lit(metric).alias("metric"), col(score).alias("score"), value.alias("value")
        )

    return (
        scores.select(inline(array(*map(build_metric_struct, METRICS, SCORES))))
        .groupBy("metric", "score")
        .agg(
            count("*").alias("customers"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def revenue_concentration(customers: DataFrame) -> DataFrame:
    """Compute revenue, revenue share and minimum spend for the top 1, 2, ... 100 percent of customers by spend."""
    spend_counts = value_counts(
        customers.select(money.coalesce_zero("monetary").alias("spend")), "spend"
    )
    spend_totals = spend_counts.withColumns(
        {
            "_order": -col("spend"),
            "amount": (col("spend") * col("weight")).cast(money.TOTAL_TYPE),
        }
    )
    running_totals = with_running_totals(
        spend_totals, "_order", weights=["weight", "amount"]
    )

    # Each percentile cutoff maps to its last customer's spend. Subtract the spend of tied customers past the cutoff.
    first_pct = expr("int(100 * (weight_through - weight) div weight_total) + 1")
    last_pct = expr("int(100 * weight_through div weight_total)")
    excess_revenue = (col("weight_through") - col("customers")) * col("spend")
    return (
        running_totals.filter(first_pct <= last_pct)
        .withColumn("top_pct", explode(sequence(first_pct, last_pct)))
        .withColumn("customers", expr("(weight_total * top_pct + 99) div 100"))
        .withColumn(
            "revenue", (col("amount_through") - excess_revenue).cast(money.TOTAL_TYPE)
        )
        .withColumn("revenue_share_pct", percent(col("revenue"), col("amount_total")))
        .select(
            "top_pct",
            "customers",
            "revenue",
            col("spend").alias("min_spend"),
            "revenue_share_pct",
        )
    )


def revenue_cube(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate order count, distinct buyers and revenue by tier, month and channel, with all subtotals.

    ``total_level`` is the grouping ID bitmask: 4, 2 and 1 mark a rolled-up tier, month and channel, respectively.
    It distinguishes subtotals from nulls in the data.
    """
    # A struct join key makes plain equality null-safe, which lets the windows reuse the join's shuffle.
    join_key = struct("customer_id").alias("_customer")
    purchases = (
        orders.groupBy(
            "customer_id",
            truncate_to_month(col("order_date")).alias("order_month"),
            "channel",
        )
        .agg(
            count("*").alias("order_count"),
            money.sum_amount("order_value").alias("revenue"),
        )
        .select("*", join_key)
        .join(scores.select(join_key, "rfm_tier"), "_customer")
    )

    def flag_distinct_buyer(*group_cols: str) -> Column:
        """Flag one row per non-null customer and group with 1, so that a sum gives the distinct buyer count."""
        row_num = row_number().over(
            Window.partitionBy("_customer", *group_cols).orderBy(
                "order_month", "channel"
            )
        )
        return (col("customer_id").isNotNull() & (row_num == 1)).cast("long")

    # Order must match the grouping ID's two low bits: neither rolled up, channel rolled up, month rolled up, both.
    buyer_flags = {
        "_per_month_and_channel": col("customer_id").isNotNull().cast("long"),
        "_per_month": flag_distinct_buyer("order_month"),
        "_per_channel": flag_distinct_buyer("channel"),
        "_overall": flag_distinct_buyer(),
    }
    dimensions = ("rfm_tier", "order_month", "channel")
    agg_exprs = [F.sum(name).alias(name) for name in ("order_count", *buyer_flags)] + [
        money.sum_amount("revenue").alias("revenue")
    ]
    base_totals = (
        purchases.withColumns(buyer_flags).groupBy(*dimensions).agg(*agg_exprs)
    )
    return (
        base_totals.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("total_level"), *agg_exprs)
        .withColumn(
            "customers", get(array(*buyer_flags), col("total_level").bitwiseAND(3))
        )
        .select("total_level", *dimensions, "order_count", "customers", "revenue")
    )


def summarize_customers_by(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute customer count and revenue, grouped by the ``by`` columns."""
    return customers.groupBy(*by).agg(
        count("*").alias("customers"), money.sum_amount("monetary").alias("revenue")
    )


def tier_segment_crosstab(customers: DataFrame) -> DataFrame:
    """Cross-tabulate tiers and cluster segments. Both use the same labels, but can differ for a given customer."""
    crosstab = summarize_customers_by(customers, ["rfm_tier", "segment"])
    return crosstab.withColumn(
        "tier_pct",
        percent(col("customers"), _sum_over_partition("customers", "rfm_tier")),
    )


def dashboard_measures(
    customers: DataFrame, inactivity_days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute twelve unrounded measures overall, per tier and per segment.

    ``slice_by`` is ``all``, ``tier`` or ``segment``, and ``slice`` names the tier or segment.
    """
    is_lapsed = col("recency_days") >= inactivity_days
    customer_count = count("*")
    revenue = money.sum_amount_or_zero("monetary")
    slices = create_map(
        lit("all"), lit("All"), lit("tier"), "rfm_tier", lit("segment"), "segment"
    )
    measures = (
        customers.select("*", explode(slices).alias("slice_by", "slice"))
        .groupBy("slice_by", "slice")
        .agg(
            customer_count.alias("customers"),
            F.sum("frequency").alias("orders"),
            revenue.alias("revenue"),
            try_divide(revenue.cast("double"), F.sum("frequency")).alias(
                "avg_order_value"
            ),
            avg("recency_days").alias("avg_recency_days"),
            avg("frequency").alias("avg_frequency"),
            try_divide(revenue.cast("double"), count("monetary")).alias("avg_monetary"),
            (avg(sum(map(col, SCORES), lit(0))) / len(SCORES)).alias("avg_rfm_score"),
            percent(count_if(col("frequency") > 1), customer_count).alias(
                "repeat_customer_pct"
            ),
            percent(count_if(is_lapsed), customer_count).alias("lapsed_customer_pct"),
        )
    )
    return measures.withColumns(
        {
            "customer_share_pct": percent(
                col("customers"), _sum_over_partition("customers", "slice_by")
            ),
            "revenue_share_pct": percent(
                col("revenue"), _sum_over_partition("revenue", "slice_by")
            ),
        }
    )

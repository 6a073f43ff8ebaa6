"""Audits for customer count discrepancies: duplicates, missing rows, status variants, rule sets and outlier removal."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from patronage.functions import money
from patronage.operators.outliers import flag_outliers
from patronage.operators.scoring import score_orders
from patronage.rules import FILE_RULES, TABLE_RULES
from patronage.sources.schemas import REQUIRED_COLUMNS

# Placeholder tier for a customer missing from one of the two runs being compared.
UNSCORED = "Unscored"


def _union_sides(sides: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    left_df, right_df = (
        df.select(lit(side).alias("side"), *columns) for side, df in sides.items()
    )
    return left_df.unionByName(right_df)


def _value_for_side(side: str, column: str) -> Column:
    return when(col("side") == side, col(column))


def _tier_for_side(side: str) -> Column:
    return coalesce(F.max(_value_for_side(side, "rfm_tier")), lit(UNSCORED)).alias(
        f"{side}_tier"
    )


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    """Find duplicate order IDs. ``versions`` is 1 for exact duplicates and higher if the required columns differ."""
    versions = (
        orders.filter(col("order_id").isNotNull())
        .groupBy(*REQUIRED_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
            money.sum_amount(col("order_value") * col("copies")).alias("total_value"),
        )
        .filter(col("row_count") > 1)
    )


def reconcile(table_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return order IDs that differ between the order table and a typed export, with the first applicable ``finding``.

    Both sides are unioned and aggregated together, which takes one shuffle and no join.
    """
    sides = {"table": table_df, "export": export_df}
    finding = (
        when(col("export_rows") == 0, "only_table")
        .when(col("table_rows") == 0, "only_export")
        .when(col("table_rows") != col("export_rows"), "row_count")
        .when(~col("table_value").eqNullSafe(col("export_value")), "value")
    )
    return (
        _union_sides(sides, "order_id", "order_value")
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *[count_if(col("side") == side).alias(f"{side}_rows") for side in sides],
            *[
                money.sum_amount(_value_for_side(side, "order_value")).alias(
                    f"{side}_value"
                )
                for side in sides
            ],
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def status_rule_audit(orders: DataFrame) -> DataFrame:
    """Report rows, customers and revenue for each raw status value, and whether each rule set counts it as a sale."""
    status = col("order_status")
    return (
        orders.groupBy(status)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            money.sum_amount("order_value").alias("revenue"),
        )
        .withColumn("kept_by_table_rule", TABLE_RULES.keeps_status(status))
        .withColumn("kept_by_file_rule", FILE_RULES.keeps_status(status))
    )


def rule_disagreement(orders: DataFrame, as_of: date) -> DataFrame:
    """Score the same orders under both rule sets and count the customers for each pair of tiers."""
    sides = {
        "table": score_orders(orders, as_of, TABLE_RULES),
        "file": score_orders(orders, as_of, FILE_RULES),
    }
    return (
        _union_sides(sides, "customer_id", "rfm_tier")
        .groupBy("customer_id")
        .agg(_tier_for_side("table"), _tier_for_side("file"))
        .groupBy("table_tier", "file_tier")
        .agg(F.count("*").alias("customers"))
    )


def outlier_effect_on_tiers(orders: DataFrame, as_of: date) -> DataFrame:
    """Return customers whose tier changes when outlier orders are removed, with their tier and spend before and after.

    Removing one customer's order shifts the score bands, so customers with no outliers may also appear.
    """
    sides = when(col("is_outlier"), lit(["raw"])).otherwise(lit(["raw", "clean"]))
    orders_by_side = flag_outliers(orders).withColumn("side", explode(sides))
    scores = score_orders(orders_by_side, as_of, FILE_RULES, ["side"])
    spend_aggs = [
        F.max(_value_for_side(side, "monetary")).alias(f"{side}_monetary")
        for side in ("raw", "clean")
    ]
    return (
        scores.groupBy("customer_id")
        .agg(_tier_for_side("raw"), _tier_for_side("clean"), *spend_aggs)
        .filter(col("raw_tier") != col("clean_tier"))
    )


def stage_counts(orders: DataFrame) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from typed export to scored customers."""
    is_clean = ~col("is_outlier")
    is_valid = is_clean & FILE_RULES.keeps_status(col("order_status"))
    counts = {
        "raw": F.count("*"),
        "clean": count_if(is_clean),
        "valid": count_if(is_valid),
        "customers": count_distinct(
            when(is_valid & col("order_date").isNotNull(), col("customer_id"))
        ),
    }
    return (
        flag_outliers(orders)
        .agg(*[count.alias(stage) for stage, count in counts.items()])
        .unpivot([], list(counts), "stage", "row_count")
        .withColumn(
            "position", array_position(lit(list(counts)), col("stage")).cast("int")
        )
        .select("stage", "position", "row_count")
    )

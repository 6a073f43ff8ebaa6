"""Interquartile range (IQR) outlier detection: values strictly outside ``[Q1 - m * IQR, Q3 + m * IQR]``."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    isnan,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from patronage.functions.fields import parse_amount
from patronage.functions.money import TOTAL_TYPE
from patronage.operators.lookup import lookup
from patronage.operators.ordering import value_counts
from patronage.operators.quantiles import quantiles
from patronage.sources.storage import materialize

# Twice the standard 1.5, because large orders are normal in sales data.
FENCE_MULTIPLIER = 3

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCES = ("lower_fence", "upper_fence")


def as_numeric(rows: DataFrame, column: str) -> Column:
    """Return ``column`` as a number, parsing strings as amounts and converting NaN to null."""
    data_type = dict(rows.dtypes)[column]
    if data_type == "string":
        return parse_amount(column)
    return (
        when(~isnan(column), col(column))
        if data_type in ("float", "double")
        else col(column)
    )


def is_outside_fences(
    value: Column, lower: str = "lower_fence", upper: str = "upper_fence"
) -> Column:
    """Return whether ``value`` is strictly outside the fences. False if the value or the fences are null."""
    return coalesce((value < col(lower)) | (value > col(upper)), lit(False))


def weighted_count_if(condition: Column) -> Column:
    """Count source rows by summing ``weight`` over the value counts that meet ``condition``."""
    return coalesce(F.sum(when(condition, col("weight"))), lit(0))


def _with_fences(quartiles: DataFrame, multiplier: float) -> DataFrame:
    margin = (col("q3") - col("q1")) * lit(Decimal(str(multiplier)))
    return quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def fences_from_counts(
    counts: DataFrame, by: Sequence[str] = (), multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Compute the same result as ``iqr_fences`` from the ``weight`` of each distinct ``value``."""
    return _with_fences(quantiles(counts, "value", QUARTILES, by), multiplier)


def _count_numeric_values(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return value_counts(
        rows.select(*by, as_numeric(rows, column).alias("value")), "value", by
    )


def iqr_fences(
    rows: DataFrame,
    column: str = "order_value",
    multiplier: float = FENCE_MULTIPLIER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with ``value_count``, the exact ``q1``, ``median`` and ``q3``, and both fences."""
    return fences_from_counts(_count_numeric_values(rows, column, by), by, multiplier)


def flag_outliers(
    rows: DataFrame,
    column: str = "order_value",
    multiplier: float = FENCE_MULTIPLIER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a non-null ``is_outlier`` flag, using fences computed from all values in the row's group."""
    return flag_outside_fences(
        rows, iqr_fences(rows, column, multiplier, by), column, by
    )


def flag_outside_fences(
    rows: DataFrame,
    fences: DataFrame,
    column: str = "order_value",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an ``is_outlier`` flag, using precomputed ``fences``."""
    with_fences = lookup(rows, fences.select(*by, *FENCES), by)
    return with_fences.withColumn(
        "is_outlier", is_outside_fences(as_numeric(rows, column))
    ).drop(*FENCES)


def drop_flagged(flagged: DataFrame) -> DataFrame:
    """Filter out flagged rows and drop the ``is_outlier`` column."""
    return flagged.filter(~col("is_outlier")).drop("is_outlier")


def compute_fence_drift(
    rows: DataFrame,
    by: Sequence[str],
    column: str = "order_value",
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Compare each group's fences with the overall fences.

    A group's own fences cannot detect a shift in all its values, such as a change from euros to cents. That drift
    shows up in ``median_ratio`` and ``flagged_overall_only``. The source is scanned once.
    """
    counts = materialize(_count_numeric_values(rows, column, by))
    overall_counts = counts.groupBy("value").agg(F.sum("weight").alias("weight"))
    overall_fences = fences_from_counts(overall_counts, (), multiplier).select(
        [col(name).alias(f"overall_{name}") for name in ("median", *FENCES)]
    )
    with_fences = lookup(
        lookup(counts, overall_fences), fences_from_counts(counts, by, multiplier), by
    )
    is_group_outlier = is_outside_fences(col("value"))
    is_overall_outlier = is_outside_fences(
        col("value"), "overall_lower_fence", "overall_upper_fence"
    )
    median_ratio = try_divide(
        F.max("median").cast("double"), F.max("overall_median").cast("double")
    )
    return with_fences.groupBy(*by).agg(
        F.max("value_count").alias("value_count"),
        *[F.max(name).cast("double").alias(name) for name in QUARTILES],
        median_ratio.alias("median_ratio"),
        weighted_count_if(is_group_outlier & is_overall_outlier).alias("flagged_both"),
        weighted_count_if(is_group_outlier & ~is_overall_outlier).alias(
            "flagged_batch_only"
        ),
        weighted_count_if(~is_group_outlier & is_overall_outlier).alias(
            "flagged_overall_only"
        ),
    )


def find_metric_outliers(
    customers: DataFrame, metrics: Sequence[str], multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return one row per customer and metric whose value is outside that metric's fences."""
    materialized = materialize(customers.select("customer_id", *metrics))
    values = materialized.unpivot(
        "customer_id", list(metrics), "metric", "metric_value"
    )
    # Safe to broadcast: there is only one row per metric.
    fences = broadcast(iqr_fences(values, "metric_value", multiplier, ["metric"]))
    return (
        values.join(fences, "metric")
        .filter(is_outside_fences(col("metric_value")))
        .select(
            "customer_id",
            "metric",
            *[col(name).cast("double") for name in ("metric_value", *FENCES)],
        )
    )


def approximate_fences(
    rows: DataFrame,
    by: Sequence[str],
    column: str = "order_value",
    multiplier: float = FENCE_MULTIPLIER,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each group's fences, to the cent, from approximate quartiles, with the exact count outside them.

    A quartile's rank is off by at most ``rank_error`` times the group's size. Only quantile sketches are shuffled.
    """
    values = rows.select(*by, as_numeric(rows, column).alias("value")).filter(
        col("value").isNotNull()
    )
    estimates = percentile_approx(
        col("value").cast("double"), [0.25, 0.75], round(1 / rank_error)
    )
    # Clamp to the group's range: the sketch uses doubles, so rounding can push a very large amount just outside it.
    q1, q3 = (
        greatest(F.min("value"), least(F.max("value"), estimates[i].cast(TOTAL_TYPE)))
        for i in (0, 1)
    )
    fences = _with_fences(
        values.groupBy(*by).agg(q1.alias("q1"), q3.alias("q3")), multiplier
    )
    stat_columns = ("q1", "q3", *FENCES)
    with_fences = lookup(
        values,
        fences.select(*by, *[col(name).cast(TOTAL_TYPE) for name in stat_columns]),
        by,
    )
    return with_fences.groupBy(*by).agg(
        count("*").alias("value_count"),
        *[first(name).alias(name) for name in stat_columns],
        count_if(is_outside_fences(col("value"))).alias("outlier_count"),
    )

"""Distributed computation of exact quantiles.

Spark's ``percentile`` collects every distinct value of a group in one in-memory buffer, and ``percentile_approx``
does not interpolate. Running totals over value counts give the exact result without either drawback.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from patronage.operators.ordering import with_running_totals


def quantiles(
    counts: DataFrame,
    value_col: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles by linear interpolation at the zero-based position ``(n - 1) * level``.

    This is definition 7 of Hyndman and Fan (1996). Integer and decimal inputs produce decimals without any rounding.

    Args:
        counts: One row per group and distinct value, with its ``weight``. Null values are ignored.
        levels: Mapping of output column name to quantile level, between 0 and 1.

    Returns:
        One row per group, with ``value_count`` and the quantiles, which are null for a group with no non-null values.
    """
    # Give nulls zero weight instead of filtering them out, so that all-null groups still appear in the output.
    weighted = counts.select(
        *by,
        value_col,
        when(col(value_col).isNotNull(), col("weight")).otherwise(0).alias("weight"),
    )
    return (
        with_running_totals(weighted, value_col, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("weight"), lit(0)).alias("value_count"),
            *[
                _interpolate_quantile(col(value_col), lit(Decimal(str(level)))).alias(
                    name
                )
                for name, level in levels.items()
            ],
        )
    )


def _interpolate_quantile(value: Column, level: Column) -> Column:
    index = (col("weight_total") - 1) * level
    lower_value = F.min(when(col("weight_through") > index, value))
    upper_value = F.min(when(col("weight_through") - 1 >= index, value))
    fraction = ((F.sum("weight") - 1) * level) % 1
    return lower_value + (upper_value - lower_value) * fraction

"""Monetary aggregations that use decimals, so totals do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

TOTAL_TYPE = "decimal(28,2)"


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum to two decimal places, or null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_amount_or_zero(amount: Column | str) -> Column:
    """Return the exact sum to two decimal places, or 0 if there are no non-null amounts."""
    return coalesce_zero(F.sum(amount))

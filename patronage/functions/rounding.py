"""Exact rounding for means and percentages.

Rounding after division causes double rounding: Spark reduces a high-precision decimal quotient to six places, which
turns 0.2500004 into a tie. These functions round using the remainder of the division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod, when


def ratio_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers or decimals, rounding half away from zero; null if the denominator is 0."""
    return _rounded_ratio(numerator, denominator, digits, halves_to_even=False)


def ratio_half_even(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers or decimals, rounding half to even; null if the denominator is 0."""
    return _rounded_ratio(numerator, denominator, digits, halves_to_even=True)


def _rounded_ratio(
    numerator: Column, denominator: Column, digits: int, halves_to_even: bool
) -> Column:
    # a / b + 1/2 equals (2a + b) / 2b. Its floor rounds half up, and it is an integer if and only if a / b is a tie.
    dividend = F.abs(numerator) * lit(Decimal(2 * 10**digits)) + F.abs(denominator)
    divisor = F.abs(denominator) * 2
    remainder = try_mod(dividend, divisor)
    quotient = try_divide(dividend - remainder, divisor)
    if halves_to_even:
        quotient = quotient - (try_mod(dividend, divisor * 2) == divisor).cast("int")
    scale_factor = Decimal(1).scaleb(-digits)
    signed_factor = when(
        (numerator < 0) == (denominator < 0), lit(scale_factor)
    ).otherwise(lit(-scale_factor))
    return (quotient * signed_factor).cast(f"decimal(38,{digits})")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is 0."""
    return try_divide(part.cast("double"), total.cast("double")) * 100

"""RFM score band boundaries, combined scores and tier assignment."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, get, greatest, least, lit

from patronage.functions.literals import json_literal

# Names shared by tiers and cluster segments, most valuable first.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
POTENTIAL = "Potential Loyalists"
AT_RISK = "At-Risk"
LOST = "Lost"
TIER_NAMES = (CHAMPIONS, LOYAL, POTENTIAL, AT_RISK, LOST)

# Inclusive recency, frequency and monetary score ranges per tier. The first match applies; the default is Lost.
TIER_RULES = {
    CHAMPIONS: ((4, 5), (4, 5), (4, 5)),
    LOYAL: ((1, 5), (4, 5), (4, 5)),
    POTENTIAL: ((3, 5), (1, 2), (1, 5)),
    AT_RISK: ((1, 2), (3, 5), (3, 5)),
}

# Recommended marketing action for each tier.
TIER_ACTIONS = {
    CHAMPIONS: "Reward & retain",
    LOYAL: "Upsell / loyalty programme",
    POTENTIAL: "Nurture & engage",
    AT_RISK: "Win-back campaigns",
    LOST: "Re-engage or deprioritise",
}

SCORE_LEVELS = 5
SCORE_CELLS = tuple(product(range(1, SCORE_LEVELS + 1), repeat=3))


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def equal_band_end(count: Column, band: Column, levels: int) -> Column:
    """Return the last position in ``band`` when ``count`` rows are split evenly into ``levels`` bands.

    Matches SQL's ``NTILE``: remainder rows are distributed one per band, starting with the first.
    """
    return band * _floor_div(count, levels) + least(band, count % levels)


def quantile_band_end(count: Column, band: Column, levels: int) -> Column:
    """Return the last position in ``band`` when positions 1 to ``count`` are binned by interpolated quantiles.

    Matches ``pandas.qcut`` over unique ranks.
    """
    return _floor_div(band * (count - 1), levels) + 1


def quantile_band(position: Column, count: Column, levels: int) -> Column:
    """Return the band of ``position`` as defined by ``quantile_band_end``, using exact integer arithmetic."""
    intervals = greatest(count - 1, lit(1))
    return greatest(
        _floor_div((position - 1) * levels + intervals - 1, intervals), lit(1)
    ).cast("int")


def mean_score(r: Column, f: Column, m: Column) -> Column:
    """Return the unweighted mean of the RFM scores to two decimal places."""
    return ((r + f + m).cast("decimal(3,0)") / 3).cast("decimal(3,2)")


def score_cell(r: Column, f: Column, m: Column) -> Column:
    """Concatenate the RFM scores into a cell code, such as ``"545"``."""
    return concat(r.cast("string"), f.cast("string"), m.cast("string"))


def _get_tier(cell: tuple[int, ...]) -> str:
    for name, ranges in TIER_RULES.items():
        if all(
            min_score <= score <= max_score
            for score, (min_score, max_score) in zip(cell, ranges)
        ):
            return name
    return LOST


def tier(r: Column, f: Column, m: Column) -> Column:
    """Map RFM scores from 1 to 5 to a tier using ``TIER_RULES``."""
    # An array lookup references each score once. A CASE WHEN chain would be inlined repeatedly in a filter on the tier.
    tier_lookup = json_literal(
        [_get_tier(cell) for cell in SCORE_CELLS], "array<string>"
    )
    return get(tier_lookup, ((r - 1) * SCORE_LEVELS + f - 1) * SCORE_LEVELS + m - 1)

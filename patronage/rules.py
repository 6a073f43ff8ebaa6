"""Scoring rule sets for the table and file pipelines.

Customers are scored both directly from the order table and from cleaned CSV exports. The two pipelines share tier
definitions but differ in calculation details. Each has downstream consumers that depend on its results, so every
scoring step takes the rule set as an argument.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from patronage.functions.days import calendar_days, elapsed_days
from patronage.functions.scores import equal_band_end, quantile_band_end
from patronage.functions.status import kept_by_file_rule, kept_by_table_rule


@dataclass(frozen=True)
class ScoringRules:
    """Rules for computing RFM scores from orders.

    Attributes:
        keeps_status: Predicate that selects the order statuses to include.
        days_since: Computes recency from the last order date and the snapshot date.
        complete_customers_only: Exclude null customer IDs and customers with no order date, and treat null spend as 0.
        band_end: Computes the last rank in a score band from the customer count.
        newest_first: Rank the most recent customers first and assign recency scores in descending order. This
            determines which bands receive ties and remainder rows.
    """

    keeps_status: Callable[[Column], Column]
    days_since: Callable[[Column, Column], Column]
    complete_customers_only: bool
    band_end: Callable[[Column, Column, int], Column]
    newest_first: bool


TABLE_RULES = ScoringRules(
    keeps_status=kept_by_table_rule,
    days_since=calendar_days,
    complete_customers_only=False,
    band_end=equal_band_end,
    newest_first=True,
)

FILE_RULES = ScoringRules(
    keeps_status=kept_by_file_rule,
    days_since=elapsed_days,
    complete_customers_only=True,
    band_end=quantile_band_end,
    newest_first=False,
)

"""Recency, frequency and monetary (RFM) scores from 1 to 5, and the tiers derived from them.

Bands are equal in size, so customers with the same value can fall in different bands; ``customer_id`` breaks ties.
Instead of ranking every customer, scoring uses the last customer of each band as its boundary and compares the rest
against those boundaries, so the customer table itself is never shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from patronage.functions.scores import (
    SCORE_LEVELS,
    mean_score,
    quantile_band,
    score_cell,
    tier,
)
from patronage.operators.lookup import lookup
from patronage.operators.metrics import METRICS, avg_order_gap, customer_metrics
from patronage.operators.ordering import (
    select_rows_at_positions,
    with_descending_rank,
    with_position,
)
from patronage.rules import TABLE_RULES, ScoringRules
from patronage.sources.storage import materialize

SCORES = ("r_score", "f_score", "m_score")
RANKS = ("r_rank", "f_rank", "m_rank")
LABELS = ("rfm_avg_score", "rfm_cell", "rfm_tier")

# High-precision decimals are slow to compare, so metrics are sorted as doubles. The exact amount breaks ties in spend.
_SORT_KEY_FIELDS = ("_value", "_exact", "customer_id")


def _ascending_values(newest_first: bool) -> list[Column]:
    """Return the three metrics as doubles, signed so that each can be bucketed in ascending order."""
    recency, frequency, monetary = (col(name).cast("double") for name in METRICS)
    return [recency if newest_first else -recency, frequency, monetary]


def _sort_keys(newest_first: bool) -> list[Column]:
    """Build a sort key for each metric: a struct of ``_SORT_KEY_FIELDS`` that is unique per customer."""
    exact_amounts = [when(lit(name == "monetary"), col("monetary")) for name in METRICS]
    return [
        struct(value.alias("_value"), exact_amount.alias("_exact"), "customer_id")
        for value, exact_amount in zip(_ascending_values(newest_first), exact_amounts)
    ]


def _unpivot_metrics(
    customers: DataFrame, keys: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    return customers.select(
        *by, posexplode(array(*keys)).alias("_metric", "key")
    ).select(*by, "_metric", "key.*")


def _bucketize(key: Column, boundaries: Sequence[Column]) -> Column:
    """Return the 1-based bucket of ``key``: one plus the number of ascending boundaries it exceeds."""
    return sum(((key > boundary).cast("int") for boundary in boundaries), lit(1))


def with_scores(
    customers: DataFrame,
    rules: ScoringRules,
    by: Sequence[str] = (),
    levels: int = SCORE_LEVELS,
) -> DataFrame:
    """Add the three exact scores from 1 to ``levels``, computed within each ``by`` group. Higher is better.

    ``customers`` is read several times, so it should be a stored or materialized table.
    """
    if levels < 2:
        raise ValueError("scores need at least two levels")
    keys = _sort_keys(rules.newest_first)
    bounded_bands = sequence(lit(1), lit(levels - 1))
    boundary_rows = select_rows_at_positions(
        _unpivot_metrics(customers, keys, by),
        _SORT_KEY_FIELDS,
        [*by, "_metric"],
        lambda count: transform(
            bounded_bands, lambda band: rules.band_end(count, band, levels)
        ),
    )
    boundary = struct("_metric", "slot", struct(*_SORT_KEY_FIELDS).alias("key"))
    boundaries = boundary_rows.groupBy(*by).agg(
        sort_array(collect_list(boundary))["key"].alias("_limits")
    )

    scores = {
        name: _bucketize(
            keys[metric_idx],
            [get("_limits", metric_idx * (levels - 1) + i) for i in range(levels - 1)],
        )
        for metric_idx, name in enumerate(SCORES)
    }
    if rules.newest_first:
        scores["r_score"] = levels + 1 - scores["r_score"]
    return lookup(customers, boundaries, by).withColumns(scores).drop("_limits")


def with_labels(scores: DataFrame) -> DataFrame:
    """Add the mean score, the three-digit RFM cell and the tier to rows that have scores from 1 to 5."""
    r, f, m = (col(name) for name in SCORES)
    return scores.withColumns(
        {
            "rfm_avg_score": mean_score(r, f, m),
            "rfm_cell": score_cell(r, f, m),
            "rfm_tier": tier(r, f, m),
        }
    )


def score_customers(
    customers: DataFrame, rules: ScoringRules, by: Sequence[str] = ()
) -> DataFrame:
    """Add scores, mean score, RFM cell and tier to a materialized table of customer metrics."""
    return with_labels(with_scores(customers, rules, by))


def score_orders(
    orders: DataFrame,
    as_of: date,
    rules: ScoringRules = TABLE_RULES,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute customer scores with one scan and one shuffle of the orders. The result is cheap to reuse."""
    return score_customers(
        materialize(customer_metrics(orders, as_of, rules, by, extra)), rules, by
    )


def score_table(orders: DataFrame, as_of: date) -> DataFrame:
    """Build the reporting table: metrics, mean order gap, scores, tier and rank by spend within the tier."""
    scores = score_orders(orders, as_of, TABLE_RULES, extra=[avg_order_gap()])
    report = scores.select(
        "customer_id", *METRICS, "avg_order_gap_days", *SCORES, *LABELS
    )
    return with_descending_rank(report, "monetary", ["rfm_tier"], "rank_within_tier")


def ranked_scores(customers: DataFrame, levels: int = 10) -> DataFrame:
    """Return each customer's metrics, unique ranks from worst to best, and quantile bands from 1 to ``levels``."""
    unpivoted = _unpivot_metrics(customers, _sort_keys(newest_first=False))
    ranked = with_position(unpivoted, _SORT_KEY_FIELDS, ["_metric"], "_rank", "_count")

    def pivot_metric(metric_idx: int, column: Column) -> Column:
        return F.max(when(col("_metric") == metric_idx, column))

    # The sort keys contain the metric values, so pivoting back to one row per customer needs no join.
    values = (-col("_value").cast("int"), col("_value").cast("long"), col("_exact"))
    band = quantile_band(col("_rank"), col("_count"), levels)
    return ranked.groupBy("customer_id").agg(
        *[
            pivot_metric(metric_idx, values[metric_idx]).alias(name)
            for metric_idx, name in enumerate(METRICS)
        ],
        *[
            pivot_metric(metric_idx, col("_rank")).alias(name)
            for metric_idx, name in enumerate(RANKS)
        ],
        *[
            pivot_metric(metric_idx, band).alias(name)
            for metric_idx, name in enumerate(SCORES)
        ],
    )


def with_approximate_scores(
    customers: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Add scores based on approximate quintiles. Equal values get equal scores, so bands may differ in size.

    A single-pass quantile sketch replaces sorting. Each boundary's rank is off by at most ``relative_error`` times
    the number of customers.
    """
    customers = materialize(customers)
    values = _ascending_values(newest_first=False)
    probabilities = [band / SCORE_LEVELS for band in range(1, SCORE_LEVELS)]
    approx_quantiles = [
        percentile_approx(value, probabilities, round(1 / relative_error))
        for value in values
    ]
    customers_with_boundaries = lookup(
        customers, customers.agg(array(*approx_quantiles).alias("_limits"))
    )
    scores = {
        name: _bucketize(
            values[metric_idx],
            [col("_limits")[metric_idx][i] for i in range(len(probabilities))],
        )
        for metric_idx, name in enumerate(SCORES)
    }
    return customers_with_boundaries.withColumns(scores).drop("_limits")

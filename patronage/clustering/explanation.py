"""Approximate segments with a few RFM threshold rules that a campaign tool can apply without the model.

The rules are the leaves of a greedy Gini decision tree. MLlib's trees only try sample quantiles as thresholds; here
running totals over the value counts evaluate every distinct value, in a single pass for all leaves at each depth.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from patronage.functions.literals import create_literal_df
from patronage.functions.money import TOTAL_TYPE
from patronage.operators.metrics import METRICS
from patronage.operators.ordering import with_running_totals
from patronage.sources.storage import materialize

# Column prefix and data type of each metric's bounds.
_METRIC_BOUND_COLUMNS = {
    "recency_days": ("recency", "int"),
    "frequency": ("frequency", "bigint"),
    "monetary": ("monetary", TOTAL_TYPE),
}


@dataclass(frozen=True)
class _Rule:
    """Exclusive lower bounds (``above``) and inclusive upper bounds (``up_to``), keyed by metric."""

    above: dict[str, Decimal] = field(default_factory=dict)
    up_to: dict[str, Decimal] = field(default_factory=dict)

    def covers(self) -> Column:
        conditions = [col(metric) > bound for metric, bound in self.above.items()]
        conditions += [col(metric) <= bound for metric, bound in self.up_to.items()]
        return reduce(operator.and_, conditions, lit(True))

    def split(self, metric: str, threshold: Decimal) -> list["_Rule"]:
        return [
            _Rule(self.above, self.up_to | {metric: threshold}),
            _Rule(self.above | {metric: threshold}, self.up_to),
        ]


def _with_rule_ids(customers: DataFrame, rules: Sequence[_Rule]) -> DataFrame:
    return customers.withColumn(
        "rule_id",
        coalesce(
            *(when(rule.covers(), rule_id) for rule_id, rule in enumerate(rules, 1))
        ),
    )


def _purity(counts: Sequence[Column]) -> Column:
    """Return the group's size minus its size-weighted Gini impurity."""
    return sum((count.cast("double") ** 2 for count in counts), lit(0.0)) / sum(
        counts, lit(0)
    )


def _find_best_splits(
    assigned_df: DataFrame, segments: Sequence[str]
) -> dict[int, tuple[str, Decimal]]:
    """Find the metric and threshold that minimize Gini impurity for each rule. Single-segment rules are not split."""
    segment_by_col = {f"segment_{index}": name for index, name in enumerate(segments)}
    counts_df = (
        assigned_df.withColumns({name: col(name).cast(TOTAL_TYPE) for name in METRICS})
        .unpivot(["rule_id", "segment"], list(METRICS), "metric", "value")
        .groupBy("rule_id", "metric", "value")
        .agg(
            *(
                count_if(col("segment") == name).alias(column)
                for column, name in segment_by_col.items()
            )
        )
    )
    left_counts, totals = (
        [col(f"{column}_{suffix}") for column in segment_by_col]
        for suffix in ("through", "total")
    )
    right_counts = [
        total - left_count for total, left_count in zip(totals, left_counts)
    ]
    is_impure = greatest(lit(0), *totals) < sum(totals, lit(0))
    best_splits_df = (
        with_running_totals(
            counts_df, "value", ["rule_id", "metric"], list(segment_by_col)
        )
        .filter(is_impure & (sum(right_counts, lit(0)) > 0))
        .groupBy("rule_id")
        .agg(
            F.max(
                struct(_purity(left_counts) + _purity(right_counts), "metric", "value")
            )
        )
    )
    return {
        rule_id: (split.metric, split.value)
        for rule_id, split in best_splits_df.collect()
    }


def explain_segments(
    customers: DataFrame, segments: Sequence[str], depth: int = 4
) -> DataFrame:
    """Fit up to ``2 ** depth`` rules that partition the metric space, using customers' metrics and ``segment``.

    ``_above`` bounds are exclusive, ``_up_to`` bounds are inclusive, and null means unbounded. A rule's ``segment`` is
    the most frequent among its ``customers`` (ties broken alphabetically), and ``matching`` counts those in it.
    """
    customers, rules = materialize(customers.select(*METRICS, "segment")), [_Rule()]
    for _ in range(depth):
        splits = _find_best_splits(
            _with_rule_ids(customers, rules), sorted(set(segments))
        )
        split_rules = (
            rule.split(*splits[rule_id]) if rule_id in splits else [rule]
            for rule_id, rule in enumerate(rules, 1)
        )
        rules = [rule for children in split_rules for rule in children]

    bound_keys = [(metric, side) for metric in METRICS for side in ("above", "up_to")]
    rows = [
        (
            rule_id,
            [str(getattr(rule, side).get(metric, "")) for metric, side in bound_keys],
        )
        for rule_id, rule in enumerate(rules, 1)
    ]
    bound_cols = [
        col("limits")[index]
        .try_cast(TOTAL_TYPE)
        .cast(_METRIC_BOUND_COLUMNS[metric][1])
        .alias(f"{_METRIC_BOUND_COLUMNS[metric][0]}_{side}")
        for index, (metric, side) in enumerate(bound_keys)
    ]
    return (
        _with_rule_ids(customers, rules)
        .groupBy("rule_id", "segment")
        .count()
        .groupBy("rule_id")
        .agg(
            F.min(struct(-col("count"), "segment"))["segment"].alias("segment"),
            F.sum("count").alias("customers"),
            F.max("count").alias("matching"),
        )
        .join(
            create_literal_df(
                customers.sparkSession, rows, "rule_id int, limits array<string>"
            ),
            "rule_id",
        )
        .select("rule_id", *bound_cols, "segment", "customers", "matching")
    )

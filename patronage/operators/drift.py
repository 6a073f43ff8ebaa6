"""Drift in customer metrics relative to a model's training baseline, used to decide when to retrain."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from patronage.functions.money import TOTAL_TYPE
from patronage.operators.lookup import lookup
from patronage.operators.metrics import METRICS
from patronage.operators.ordering import select_rows_at_positions
from patronage.sources.storage import materialize

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def compute_metric_drift(
    snapshots: DataFrame, baseline_date: date, bins: int = 10
) -> DataFrame:
    """Compare each metric in every later snapshot with the ``baseline_date`` snapshot. Metrics must not be null.

    ``mean_shift`` is measured in population standard deviations of the baseline. ``psi`` is the population stability
    index, with bin edges at the baseline's exact quantiles; by convention, a value above 0.25 calls for retraining.
    An empty baseline gives an empty result.
    """
    metrics = materialize(snapshots).withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in METRICS}
    )
    values = metrics.unpivot(
        ["snapshot_date", "customer_id"], list(METRICS), "feature", "value"
    )
    is_baseline = col("snapshot_date") == baseline_date

    def get_quantile_ranks(count: Column) -> Column:
        return array(
            *(
                call_function("div", i * count + bins - 1, lit(bins))
                for i in range(1, bins)
            )
        )

    edges = select_rows_at_positions(
        values.filter(is_baseline),
        ["value", "customer_id"],
        ["feature"],
        get_quantile_ranks,
    )
    edges_by_feature = edges.groupBy("feature").agg(collect_list("value").alias("cuts"))
    bin_index = sum(
        ((col("cuts")[i] < col("value")).cast("int") for i in range(bins - 1)), lit(0)
    )
    bin_shares = (
        greatest(count_if(col("bin") == i) / F.count("*"), lit(MIN_BIN_SHARE))
        for i in range(bins)
    )
    profiles = materialize(
        lookup(values, edges_by_feature, ["feature"])
        .withColumn("bin", bin_index)
        .groupBy("snapshot_date", "feature")
        .agg(
            F.count("*").alias("customers"),
            (F.sum("value").cast("double") / F.count("*")).alias("mean"),
            when(F.min("value") == F.max("value"), 1.0)
            .otherwise(stddev_pop("value"))
            .alias("deviation"),
            array(*bin_shares).alias("shares"),
        )
    )
    baseline = profiles.filter(is_baseline).select(
        "feature", struct("mean", "deviation", "shares").alias("then")
    )
    psi_terms = zip_with(
        "shares",
        "then.shares",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return (
        profiles.filter(col("snapshot_date") > baseline_date)
        .join(baseline, "feature")
        .select(
            "snapshot_date",
            "feature",
            "customers",
            ((col("mean") - col("then.mean")) / col("then.deviation")).alias(
                "mean_shift"
            ),
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
        )
    )

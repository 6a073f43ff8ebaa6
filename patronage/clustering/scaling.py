"""Z-score standardization of the recency, frequency and monetary metrics.

Unlike MLlib's ``StandardScaler``, this uses the population (not sample) standard deviation and can scale per group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log1p, stddev_pop, when

from patronage.operators.lookup import lookup
from patronage.sources.storage import materialize

# Maps each clustering feature to its source metric. Monetary must come last because it is used to name segments.
FEATURE_SOURCES = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary",
}
FEATURES = tuple(FEATURE_SOURCES)


def as_is(metric: Column) -> Column:
    """Cast the metric to double without transforming it."""
    return metric.cast("double")


def log_scale(metric: Column) -> Column:
    """Apply ``ln(1 + max(0, x))`` so that large outliers do not dominate the scale. Null maps to 0."""
    return log1p(greatest(metric.cast("double"), lit(0.0)))


def fit_scaler(
    customers: DataFrame,
    by: Sequence[str] = (),
    transform: Callable[[Column], Column] = as_is,
    feature_sources: Mapping[str, str] = FEATURE_SOURCES,
) -> DataFrame:
    """Compute ``<feature>_mean`` and ``<feature>_deviation`` per group. A constant feature gets a deviation of 1."""
    agg_exprs = []
    for feature, metric in feature_sources.items():
        value = transform(col(metric))
        # Floating-point error can give a constant feature a tiny deviation, and dividing by it would amplify the noise.
        is_constant = F.min(value) == F.max(value)
        agg_exprs.append(
            when(is_constant, F.min(value))
            .otherwise(avg(value))
            .alias(f"{feature}_mean")
        )
        agg_exprs.append(
            when(is_constant, 1.0)
            .otherwise(stddev_pop(value))
            .alias(f"{feature}_deviation")
        )
    return customers.groupBy(*by).agg(*agg_exprs)


def apply_scaler(
    customers: DataFrame,
    scaler: DataFrame,
    by: Sequence[str] = (),
    transform: Callable[[Column], Column] = as_is,
    feature_sources: Mapping[str, str] = FEATURE_SOURCES,
) -> DataFrame:
    """Add z-score feature columns using ``scaler``, which may have been fitted on a different dataset."""
    z_scores = {
        feature: (transform(col(metric)) - col(f"{feature}_mean"))
        / col(f"{feature}_deviation")
        for feature, metric in feature_sources.items()
    }
    return (
        lookup(customers, scaler, by)
        .withColumns(z_scores)
        .drop(*[c for c in scaler.columns if c not in by])
    )


def standardize(
    customers: DataFrame,
    by: Sequence[str] = (),
    transform: Callable[[Column], Column] = as_is,
    feature_sources: Mapping[str, str] = FEATURE_SOURCES,
) -> DataFrame:
    """Add z-score feature columns per group. The input is materialized, so the result is cheap to reuse."""
    customers = materialize(customers)
    return apply_scaler(
        customers,
        fit_scaler(customers, by, transform, feature_sources),
        by,
        transform,
        feature_sources,
    )

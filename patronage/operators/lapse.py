"""Predict each customer's lapse (churn) probability with a model trained on an earlier snapshot."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from patronage.operators.metrics import (
    LAPSE_DAYS,
    filter_attributed_orders,
    avg_order_gap,
    customer_metrics,
)
from patronage.operators.snapshots import dated_before
from patronage.rules import TABLE_RULES
from patronage.sources.storage import materialize


def build_lapse_dataset(
    orders: DataFrame, snapshot: date, days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute metrics and mean gap before ``snapshot``, labeled ``lapsed`` if no order followed within ``days``."""
    is_prior = dated_before(snapshot)
    # Null out the id, date and value of later orders, so one aggregation yields features and label without leakage.
    masked = (
        filter_attributed_orders(orders)
        .filter(dated_before(snapshot + timedelta(days)))
        .withColumns(
            {
                name: when(is_prior, col(name))
                for name in ("order_id", "order_date", "order_value")
            }
        )
    )
    lapsed = bool_and(col("order_date").isNotNull()).alias("lapsed")
    customers = customer_metrics(
        masked, snapshot, TABLE_RULES, extra=[avg_order_gap(), lapsed]
    )
    return customers.filter(col("last_order_date").isNotNull())


def _with_features(customers: DataFrame) -> DataFrame:
    def log_scale(name: str) -> Column:
        return log1p(greatest(col(name).cast("double"), lit(0.0)))

    features = {
        "_recency": log_scale("recency_days"),
        "_recency_squared": log_scale("recency_days") ** 2,
        "_frequency": log_scale("frequency"),
        "_spend": log_scale("monetary"),
        "_gap": log_scale("avg_order_gap_days"),
        "_has_gap": col("avg_order_gap_days").isNotNull().cast("double"),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(customers.withColumns(features)).drop(*features)


def predict_lapse_risk(
    orders: DataFrame, train_at: date, predict_at: date, days: int = LAPSE_DAYS
) -> DataFrame:
    """Fit a logistic regression at ``train_at`` and predict each customer's ``lapse_probability`` at ``predict_at``.

    ``lapsed`` is the observed outcome, based on the available orders.
    """
    if train_at + timedelta(days) > predict_at:
        raise ValueError(
            "the training outcomes must be known by the day of the prediction"
        )
    train_set = materialize(
        _with_features(build_lapse_dataset(orders, train_at, days)).select(
            "features", "lapsed"
        )
    )
    customers = build_lapse_dataset(orders, predict_at, days)

    total_count, lapsed_count = train_set.agg(count("*"), count_if("lapsed")).first()
    if lapsed_count in (0, total_count):
        # A classifier needs both classes to train on, so fall back to the smoothed base rate.
        predictions = customers.withColumn(
            "lapse_probability", lit((lapsed_count + 1) / (total_count + 2))
        )
    else:
        # Iteratively reweighted least squares converges in a few passes. A small L2 penalty keeps the weights finite.
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=1e-3,
            tol=1e-4,
            predictionCol="lapse_probability",
        )
        model = regression.fit(
            train_set.withColumn("label", col("lapsed").cast("double"))
        )
        predictions = model.transform(_with_features(customers))
    return predictions.select(
        "customer_id", "recency_days", "lapse_probability", "lapsed"
    )

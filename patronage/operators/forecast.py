"""Per-customer order and revenue forecasts for the next period, trained using the most recent period as labels.

Order counts come from a Poisson regression on recency, tenure and frequency. Revenue uses the customer's geometric mean
order value, shrunk towards the global geometric mean so that a single mistyped amount does not distort the forecast.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from patronage.functions import money
from patronage.operators.lookup import lookup
from patronage.operators.metrics import filter_attributed_orders
from patronage.sources.storage import materialize

# Time constant of the activity feature: an order's weight decays by a factor of e over this many days.
DECAY_DAYS = 120

# An account exceeding both this share of all orders and this order count, such as a guest checkout, is treated as a
# shared account. It would skew the regression, and is stable enough to forecast from its own previous period.
LARGE_ACCOUNT_SHARE = 0.05
LARGE_ACCOUNT_ORDERS = 100


def _build_customer_histories(
    sales: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Aggregate each existing customer's history before each ``snapshot`` and actuals for the next ``horizon_days``."""
    age = col("age")
    value = col("order_value").cast("double")
    is_historical = age > 0
    is_recent = age.between(1, horizon_days)
    in_horizon = age.between(1 - horizon_days, 0)
    is_priced = is_historical & (value > 0)
    return (
        filter_attributed_orders(sales)
        .withColumn("snapshot", explode(lit(snapshot_dates)))
        .withColumn("age", datediff("snapshot", col("order_date").cast("date")))
        .groupBy("snapshot", "customer_id")
        .agg(
            count_if(is_historical).alias("orders"),
            count_if(is_recent).alias("recent_orders"),
            F.sum(when(is_recent, exp(-age / DECAY_DAYS)).otherwise(0)).alias(
                "activity"
            ),
            F.min(when(is_historical, age)).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(is_priced).alias("priced_orders"),
            F.sum(when(is_priced, log(value)).otherwise(0)).alias("log_spend"),
            F.sum(when(is_historical, value)).alias("spend"),
            count_if(in_horizon).alias("actual_orders"),
            money.sum_amount_or_zero(when(in_horizon, col("order_value"))).alias(
                "actual_revenue"
            ),
        )
        .filter(col("orders") > 0)
    )


def _with_features(customers: DataFrame, horizon_days: int) -> DataFrame:
    # Cap tenure and recency so that placeholder dates and longer histories do not produce out-of-distribution features.
    features = {
        "_frequency": log(col("recent_orders") + 0.5),
        "_activity": log(col("activity") + 0.1),
        "_tenure": log(least("tenure", lit(horizon_days)) + 30),
        "_recency": least(col("recency") / horizon_days, lit(2.0)),
    }
    with_totals = lookup(customers, customers.agg(F.sum("orders").alias("all_orders")))
    is_large_account = col("orders") > greatest(
        LARGE_ACCOUNT_SHARE * col("all_orders"), lit(LARGE_ACCOUNT_ORDERS)
    )
    features_df = with_totals.withColumns({**features, "is_crowd": is_large_account})
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )


def _calibrated_order_value(customers: DataFrame) -> Column:
    """Return each customer's smoothed geometric mean order value, scaled to reproduce total historical revenue."""
    global_log_mean = (
        customers.agg(try_divide(F.sum("log_spend"), F.sum("priced_orders"))).first()[0]
        or 0.0
    )
    smoothed_value = exp(
        (col("log_spend") + global_log_mean) / (col("priced_orders") + 1)
    )
    scale = (
        customers.agg(
            try_divide(F.sum("spend"), F.sum(smoothed_value * col("orders")))
        ).first()[0]
        or 0.0
    )
    return smoothed_value * max(scale, 0.0)


def forecast_value(sales: DataFrame, as_of: date, horizon_days: int = 365) -> DataFrame:
    """Forecast ``expected_orders`` and ``expected_revenue`` for ``horizon_days`` from ``as_of``, alongside the actuals.

    Returns one row per customer with an order before ``as_of``. Only orders before that date affect the forecast.
    """
    cutoff = as_of - timedelta(horizon_days)
    histories = materialize(
        _build_customer_histories(sales, [cutoff, as_of], horizon_days)
    )
    train_df = _with_features(
        histories.filter(col("snapshot") == cutoff), horizon_days
    ).filter(~col("is_crowd"))
    customers = _with_features(histories.filter(col("snapshot") == as_of), horizon_days)

    expected_orders = col("recent_orders").cast("double")
    # If the training data has no repeat purchases, fall back to each customer's order count from the previous period.
    if not train_df.filter(col("actual_orders") > 0).isEmpty():
        regression = GeneralizedLinearRegression(
            family="poisson", regParam=1e-3, tol=1e-4, labelCol="actual_orders"
        )
        customers = regression.fit(
            materialize(train_df.select("features", "actual_orders"))
        ).transform(customers)
        expected_orders = when(col("is_crowd"), expected_orders).otherwise(
            col("prediction")
        )
    return customers.select(
        "customer_id",
        expected_orders.alias("expected_orders"),
        (expected_orders * _calibrated_order_value(customers)).alias(
            "expected_revenue"
        ),
        "actual_orders",
        "actual_revenue",
    )

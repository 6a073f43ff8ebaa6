"""Streaming aggregations over orders. Totals are held in Spark's state store, and only updated rows are written."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.clustering.centres import Centres
from patronage.clustering.model import SegmentModel
from patronage.operators.activity import daily_revenue
from patronage.operators.metrics import (
    METRICS,
    customer_metrics,
    customer_totals,
    metrics_from_totals,
    valid_orders,
)
from patronage.operators.snapshots import dated_before
from patronage.rules import FILE_RULES
from patronage.sources.storage import is_complete, pin_arguments, read_pinned_arguments
from patronage.streaming.deliveries import upsert_stream


def maintain_customer_metrics(orders: DataFrame, folder: str, as_of: date) -> DataFrame:
    """Maintain each customer's last order, frequency and spend, and return their metrics as of ``as_of``.

    Recency changes daily for every customer, so it is computed on read rather than stored.
    """
    customer_orders = valid_orders(orders, FILE_RULES).filter(
        col("customer_id").isNotNull()
    )
    totals = upsert_stream(customer_totals(customer_orders), ["customer_id"], folder)
    return metrics_from_totals(totals.read(), as_of, FILE_RULES)


def keep_daily_revenue(orders: DataFrame, folder: str) -> DataFrame:
    """Maintain sales and cancellations by day and channel. Late orders update their order day, with no cutoff."""
    return upsert_stream(daily_revenue(orders), ["order_day", "channel"], folder).read()


def load_or_create_model(
    history: DataFrame, frozen_at: date, centres: Centres, folder: str
) -> SegmentModel:
    """Load the job's model, or create it from ``centres`` and a scaler fitted on orders before ``frozen_at``.

    The model is saved on first use and reloaded afterwards, so segments stay stable across restarts.
    """
    spark = history.sparkSession
    path = posixpath.join(folder, "model")
    if not is_complete(spark, path):
        customers = customer_metrics(
            history.filter(dated_before(frozen_at)), frozen_at, FILE_RULES
        )
        SegmentModel.around(centres, customers).save(spark, path)
    return SegmentModel.load(spark, path)


def maintain_segments(
    orders: DataFrame, model: SegmentModel, folder: str, as_of: date | None = None
) -> DataFrame:
    """Maintain each customer's metrics and segment as of the snapshot date, using a fixed model.

    ``as_of`` defaults to the date of the job's first run, even after a restart.
    """
    as_of = as_of or read_pinned_arguments(orders.sparkSession, folder).get(
        "as_of", date.today()
    )
    pin_arguments(orders.sparkSession, folder, as_of=as_of)
    segments = model.assign(customer_metrics(orders, as_of, FILE_RULES))
    return upsert_stream(
        segments.select("customer_id", *METRICS, "cluster", "segment"),
        ["customer_id"],
        folder,
    ).read()

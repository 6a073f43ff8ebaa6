"""Alerts for incoming order values outside their channel's historical IQR fences."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from patronage.operators.changes import filter_with_order_id
from patronage.operators.lookup import lookup
from patronage.operators.outliers import (
    FENCE_MULTIPLIER,
    FENCES,
    iqr_fences,
    is_outside_fences,
)
from patronage.sources.storage import is_complete, write_with_marker
from patronage.streaming.deliveries import upsert_stream


def get_or_create_fences(
    order_history: DataFrame, folder: str, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return the IQR fences per channel, with the global fences stored under the null channel.

    The fences are saved on first use and reloaded afterwards, so that a restarted job applies the same thresholds.
    """
    spark = order_history.sparkSession
    path = posixpath.join(folder, "fences")
    if not is_complete(spark, path):
        grouping_key = explode(array_distinct(array("channel", lit(None))))
        order_values = order_history.select(
            grouping_key.alias("channel"), "order_value"
        )
        fences = iqr_fences(order_values, multiplier=multiplier, by=["channel"])
        write_with_marker(fences.select("channel", *FENCES), path)
    return spark.read.parquet(path)


def get_first_outlier_changes(changes: DataFrame, fences: DataFrame) -> DataFrame:
    """For each order, return the change with the lowest ID whose value is outside its channel's fences.

    Channels without their own fences fall back to the global fences.
    """
    global_fences = fences.filter(col("channel").isNull()).select(
        struct(*FENCES).alias("_overall")
    )
    changes_with_fences = lookup(
        lookup(filter_with_order_id(changes).filter(~col("is_deleted")), global_fences),
        fences,
        ["channel"],
    )
    fence_columns = [col(name).cast("double").alias(name) for name in FENCES]
    return (
        changes_with_fences.withColumns(
            {name: coalesce(name, col("_overall")[name]) for name in FENCES}
        )
        .filter(is_outside_fences(col("order_value")))
        .groupBy("order_id")
        .agg(
            F.min(struct("change_id", "channel", "order_value", *fence_columns)).alias(
                "first"
            )
        )
        .select("order_id", "first.*")
    )


def upsert_alerts(changes: DataFrame, fences: DataFrame, folder: str) -> DataFrame:
    """Upsert one alert per outlier order. Duplicates, updates and deletes neither repeat nor retract an alert."""
    return upsert_stream(
        get_first_outlier_changes(changes, fences), ["order_id"], folder
    ).read()

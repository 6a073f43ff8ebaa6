"""Backfill historical score snapshots, partitioned by ``snapshot_date`` so each can be overwritten independently."""

import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import create_literal_df
from patronage.operators.snapshots import snapshot_scores
from patronage.sources.schemas import TIERED_METRICS, conform_to_schema
from patronage.sources.storage import (
    list_child_names,
    is_complete,
    mark_complete,
    write_with_marker,
)
from patronage.sources.tables import overwrite_partitions

SNAPSHOT_SCHEMA = f"snapshot_date date, {TIERED_METRICS}"


def _partition_path(path: str, snapshot_date: date) -> str:
    return posixpath.join(path, f"snapshot_date={snapshot_date.isoformat()}")


def write_snapshots(orders: DataFrame, snapshots: Sequence[date], path: str) -> None:
    """Score ``snapshots`` in one scan of the orders and overwrite only their partitions."""
    scores = conform_to_schema(snapshot_scores(orders, snapshots), SNAPSHOT_SCHEMA)
    overwrite_partitions(
        scores.hint("rebalance", "snapshot_date"), path, "snapshot_date"
    )
    # Snapshots before the first order have no rows, so the overwrite skips them. Write empty partitions explicitly.
    first_nonempty_date = scores.agg(F.min("snapshot_date")).first()[0] or date.max
    for snapshot_date in set(snapshots):
        if snapshot_date < first_nonempty_date:
            write_with_marker(
                scores.drop("snapshot_date").limit(0),
                _partition_path(path, snapshot_date),
            )
        else:
            mark_complete(orders.sparkSession, _partition_path(path, snapshot_date))


def backfill_scores(
    orders: DataFrame, snapshots: Sequence[date], path: str, per_pass: int = 12
) -> list[date]:
    """Write the ``snapshots`` that are not yet marked complete, and return their dates.

    Args:
        per_pass: Number of snapshots per scan of the orders. Smaller batches lose less work if the job is
            interrupted, but require more scans.
    """
    pending_dates = [
        day
        for day in sorted(set(snapshots))
        if not is_complete(orders.sparkSession, _partition_path(path, day))
    ]
    for batch_start in range(0, len(pending_dates), per_pass):
        write_snapshots(
            orders, pending_dates[batch_start : batch_start + per_pass], path
        )
    return pending_dates


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all snapshot partitions that are marked complete."""
    partitions = [
        posixpath.join(path, name)
        for name in list_child_names(spark, path)
        if name.startswith("snapshot_date=")
    ]
    complete_partitions = [
        partition for partition in partitions if is_complete(spark, partition)
    ]
    if not complete_partitions:
        return create_literal_df(spark, [], SNAPSHOT_SCHEMA)
    return conform_to_schema(
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("basePath", path)
        .parquet(*complete_partitions),
        SNAPSHOT_SCHEMA,
    )

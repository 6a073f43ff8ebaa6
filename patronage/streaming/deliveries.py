"""Micro-batch processing helpers with idempotent table writes, so replaying a batch is safe."""

import posixpath
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.sources.keyed_table import KeyedTable
from patronage.sources.storage import (
    list_child_names,
    is_complete,
    is_file,
    mark_complete,
)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_delivery: int = 10_000,
) -> DataFrame:
    """Read a Parquet stream from ``path``, which can be a directory or a single file.

    Each micro-batch reads at most ``files_per_delivery`` files, which limits the work lost to an interruption.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_delivery
    )
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call ``process_batch`` with each available micro-batch and its 1-based version, blocking until done.

    For an aggregated stream, a batch contains the updated groups. After a restart, the unfinished batch is replayed
    with the same rows and version.
    """
    spark = stream.sparkSession
    checkpoint_dir = posixpath.join(folder, "progress")
    if is_complete(spark, folder) and not list_child_names(spark, checkpoint_dir):
        # Without the checkpoint, versions would restart at 1 and the tables would treat new batches as replays.
        raise RuntimeError(
            f"the job in {folder} has lost its progress; start again in a new folder"
        )
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id + 1)
    ).outputMode("update")
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
    mark_complete(spark, folder)


def upsert_delivery(
    table: KeyedTable, rows: DataFrame, version: int, delete: Column | bool = False
) -> None:
    """Upsert a micro-batch idempotently, evaluating it exactly once."""
    if table.has(version):
        # This version is already written, but the batch must still be consumed for Spark to commit the stream's state.
        rows.write.format("noop").mode("overwrite").save()
    else:
        table.upsert(rows, version, delete)


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> KeyedTable:
    """Write an aggregated stream to a table by upserting the groups updated in each micro-batch."""
    table = KeyedTable(
        aggregated_df.sparkSession,
        posixpath.join(folder, "table"),
        aggregated_df.schema,
        keys,
    )
    for_each_batch(aggregated_df, folder, partial(upsert_delivery, table))
    return table


def set_aside(stream: DataFrame, folder: str) -> DataFrame:
    """Append each row exactly once to the job's ``set_aside`` quarantine directory and return all quarantined rows."""
    path = posixpath.join(folder, "set_aside")
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{path}_progress"
    )
    writer.trigger(availableNow=True).start(path).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)

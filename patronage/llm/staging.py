"""Staging of large intermediate results in shared storage, so that they survive executor loss."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.storage import passing_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame under a descriptive name and returns the staged copy.
Stage = Callable[[DataFrame, str], DataFrame]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back.

    Parquet takes a fraction of a checkpoint's space and supports column pruning. Upstream shuffle files are cleaned up
    as soon as the write completes, so a job with several such steps only needs shuffle space for the largest one.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession, job: str) -> Iterator[Stage]:
    """Yield a function that stages tables until the context exits. Results used afterwards must not depend on them."""
    with passing_folder(spark, job) as staging_dir:
        yield lambda df, name: write_table(
            df, posixpath.join(staging_dir, f"{name}-{uuid.uuid4().hex[:8]}")
        )

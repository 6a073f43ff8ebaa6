"""Utilities for the shared working folder, and completion markers that distinguish complete from partial output.

All access uses the Hadoop FileSystem API, so paths may be on HDFS, an object store or a mounted disk.
"""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Clusters may disable Spark's _SUCCESS file, so completion is recorded separately.
_COMPLETION_MARKER = "_COMPLETE"
_ARGUMENTS = "arguments"
_OUTPUT_FILE_GLOB = "{part-*,_*,.part-*,._*,.spark-staging-*}"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="patronage-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return posixpath.join(
        shared_folder(spark), "patronage", f"{job}-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a unique temporary folder and delete it recursively on exit."""
    folder = new_run_folder(spark, job)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer partitions. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme, so that it resolves identically in any session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if overwriting the output folder would delete the input."""
    source, target = (
        posixpath.join(qualified_path(spark, path), "")
        for path in (input_path, output_path)
    )
    if source.startswith(target):
        raise ValueError(
            f"the output {output_path} would overwrite the input {input_path}"
        )


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer in overwrite mode. Raise ``ValueError`` if ``folder`` contains anything but job output."""
    spark = df.sparkSession
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_FILE_GLOB)
        if len(fs.listStatus(hadoop_path, output_filter)) < len(
            fs.listStatus(hadoop_path)
        ):
            raise ValueError(
                f"{folder} holds files that are not a job's output, so it is not overwritten"
            )
    return df.write.mode("overwrite")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. Overwriting the folder removes the marker."""
    fs, marker_path = _get_fs_and_path(
        spark, posixpath.join(folder, _COMPLETION_MARKER)
    )
    fs.create(marker_path, True).close()


def write_with_marker(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with Parquet files and then write a completion marker."""
    get_overwrite_writer(df, folder).parquet(folder)
    mark_complete(df.sparkSession, folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    fs, marker_path = _get_fs_and_path(
        spark, posixpath.join(folder, _COMPLETION_MARKER)
    )
    return fs.exists(marker_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def read_pinned_arguments(spark: SparkSession, folder: str) -> dict[str, object]:
    """Return the arguments saved by a job's first run in ``folder``, or an empty dict if there are none."""
    path = posixpath.join(folder, _ARGUMENTS)
    return spark.read.parquet(path).first().asDict() if is_complete(spark, path) else {}


def pin_arguments(spark: SparkSession, folder: str, **arguments: object) -> None:
    """Save a job's arguments on its first run and reject different ones later, to keep its outputs consistent."""
    pinned = read_pinned_arguments(spark, folder)
    if not pinned:
        arguments_df = spark.range(1, numPartitions=1).select(
            [lit(value).alias(name) for name, value in arguments.items()]
        )
        write_with_marker(arguments_df, posixpath.join(folder, _ARGUMENTS))
    elif pinned != arguments:
        raise ValueError(
            f"{folder} belongs to a run with {pinned}; use a new folder for other arguments"
        )

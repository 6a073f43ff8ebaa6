"""CSV I/O with headers. Round trips preserve leading and trailing whitespace, quotes, backslashes and line breaks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, regexp_replace, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from patronage.functions.fields import null_if_missing
from patronage.functions.literals import create_literal_df
from patronage.sources.schemas import require_columns
from patronage.sources.storage import get_overwrite_writer, ensure_min_partitions

# Multiline CSV files are not splittable, so each must be small enough for a single task.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with CSV files that include a header row."""
    writer = get_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = False
) -> DataFrame:
    """Read CSV files, failing on any header or field that does not match ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def save_csv(df: DataFrame, path: str, line_breaks: bool = False) -> DataFrame:
    """Overwrite the CSV folder at ``path`` with ``df`` and read it back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, line_breaks)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its ``file_name``, ``file_id`` (name hash) and ``content`` (null if empty)."""
    files = spark.read.format("binaryFile").load(path)

    def strip_scheme(uri_col: str) -> Column:
        return regexp_replace(uri_col, r"^\w+:/*", "/").alias("file_name")

    contents = files.select(
        strip_scheme("_metadata.file_path"), make_valid_utf8("content").alias("content")
    )
    # The scan skips zero-byte files, but they must still be reported to their senders.
    all_files = create_literal_df(spark, zip(files.inputFiles()), "uri string").select(
        strip_scheme("uri")
    )
    empty_files = all_files.join(contents.select("file_name"), "file_name", "left_anti")
    return contents.unionByName(empty_files, allowMissingColumns=True).withColumn(
        "file_id", xxhash64("file_name")
    )


def write_export(orders: DataFrame, path: str) -> None:
    """Write an order export with enough files for downstream reads to use all cores."""
    write_csv(ensure_min_partitions(orders), path)


def read_export(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read an order export with all columns as strings and missing fields as null.

    Raw strings let validation distinguish missing fields from malformed ones. Column order follows the header, extra
    columns are preserved, and a missing required column raises an error. All files in a folder must share one header.

    Args:
        line_breaks: Whether quoted fields may contain line breaks. If true, each file is read by a single task;
            otherwise, large files are split.
    """
    options = {**_CSV_OPTIONS, "multiLine": line_breaks, "enforceSchema": False}
    columns = require_columns(spark.read.options(**options).csv(path)).columns
    schema = StructType([StructField(name, StringType()) for name in columns])
    raw_df = spark.read.options(**options).schema(schema).csv(path)
    return raw_df.select([null_if_missing(name).alias(name) for name in columns])

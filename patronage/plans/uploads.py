"""Report validation findings for uploaded CSV files and load each file at most once into a typed table."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.operators.lookup import materialize_and_maybe_broadcast
from patronage.operators.uploads import (
    file_findings,
    validate_headers,
    parse_uploaded_orders,
)
from patronage.sources import schemas
from patronage.sources.csv_files import read_whole_files, save_csv
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.storage import require_no_path_overlap, ensure_min_partitions

ORDERS_SCHEMA = f"file_id bigint, record_no bigint, {schemas.ORDERS}"
MANIFEST_SCHEMA = "file_id bigint, file_name string, rejection string"


def report_findings(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Validate each file independently, overwrite the CSV report at ``output_path`` and return the saved report.

    Args:
        input_path: A CSV file, a folder of CSV files, or a table of uploads if the path ends in ``.parquet``.
    """
    require_no_path_overlap(spark, input_path, output_path)
    is_parquet = input_path.rstrip("/").endswith(".parquet")
    files = (
        spark.read.parquet(input_path)
        if is_parquet
        else read_whole_files(spark, input_path)
    )
    findings = files.select("file_id", "file_name").join(
        file_findings(ensure_min_partitions(files)), "file_id"
    )
    return save_csv(findings, output_path, line_breaks=True)


class UploadStore:
    """The order table in ``folder``, and a manifest of all loaded or rejected files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = KeyedTable(
            spark, posixpath.join(folder, "orders"), ORDERS_SCHEMA, ["file_id"]
        )
        self._ledger = KeyedTable(
            spark, posixpath.join(folder, "ledger"), MANIFEST_SCHEMA, ["file_id"]
        )

    def orders(self) -> DataFrame:
        """Return all loaded orders with their source file id and record number."""
        return self._orders.read()

    def rejected_files(self) -> DataFrame:
        """Return the rejected files, with the reason in ``rejection``."""
        return self._ledger.read().filter(col("rejection").isNotNull())

    def load(self, files: DataFrame) -> None:
        """Load the files whose ``file_id`` is not yet in the manifest.

        The manifest is written last. If the job stops before then, a retry reloads the files and overwrites their rows.
        """
        if self._ledger.version() is not None:
            new_file_ids = files.select("file_id").join(
                self._ledger.read(), "file_id", "left_anti"
            )
            files = files.join(
                materialize_and_maybe_broadcast(new_file_ids), "file_id", "left_semi"
            )
        version = (self._orders.version() or 0) + 1
        self._orders.upsert(parse_uploaded_orders(files), version)
        self._ledger.upsert(validate_headers(files), version)

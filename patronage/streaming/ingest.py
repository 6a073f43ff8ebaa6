"""Incremental validation, cleaning and rescoring of an export by ingestion cycle.

Each cycle (``batch_id``) is validated independently on all its rows, but micro-batches may not align with cycles.
Incoming rows are therefore partitioned by cycle, and every cycle affected by a micro-batch is revalidated in full.
"""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from patronage.functions.fields import null_if_missing, parse_required_fields
from patronage.operators.metrics import (
    customer_totals,
    merge_totals,
    metrics_from_totals,
    valid_orders,
)
from patronage.operators.outliers import drop_flagged, flag_outside_fences
from patronage.operators.quality import validation_report
from patronage.operators.scoring import score_customers
from patronage.rules import FILE_RULES
from patronage.sources import schemas
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.storage import materialize
from patronage.sources.tables import overwrite_partitions
from patronage.streaming.deliveries import for_each_batch

REPORT_SCHEMA = (
    "batch_id bigint, row_count bigint, null_ok boolean, format_ok boolean, lower_fence double, upper_fence double, "
    "outlier_count bigint, clean_rows bigint"
)


class CycleStore:
    """Storage under ``folder`` for the raw rows, clean rows and validation report of each cycle (``batch_id``)."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._arrivals = posixpath.join(folder, "arrivals")
        self._clean = posixpath.join(folder, "clean")
        self.reports = KeyedTable(
            spark, posixpath.join(folder, "reports"), REPORT_SCHEMA, ["batch_id"]
        )

    def clean_rows(self) -> DataFrame:
        """Return the rows that are not outliers in their cycle. Fields remain strings, with missing values as null."""
        return self._spark.read.schema(self._schema).parquet(self._clean)

    def receive(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Store a micro-batch, overwrite the affected cycles' clean rows and reports, and return those clean rows."""
        normalized = {
            name: null_if_missing(name)
            for name, data_type in batch_df.dtypes
            if data_type == "string"
        }
        observation = Observation()
        raw_df = batch_df.filter(col("batch_id").isNotNull()).withColumns(
            {**normalized, "delivery": lit(version)}
        )
        observed_df = raw_df.observe(
            observation, collect_set("batch_id").alias("cycles")
        )
        overwrite_partitions(observed_df, self._arrivals, "batch_id", "delivery")
        # List and read only the affected partitions. Cycles follow the calendar, so their number is bounded.
        partition_paths = [
            posixpath.join(self._arrivals, f"batch_id={cycle}")
            for cycle in observation.get["cycles"]
        ]
        reader = self._spark.read.schema(raw_df.schema).option(
            "basePath", self._arrivals
        )
        cycles_df = reader.parquet(*partition_paths).select(*batch_df.columns)
        report = materialize(validation_report(cycles_df, ["batch_id"]))
        clean_df = drop_flagged(flag_outside_fences(cycles_df, report, by=["batch_id"]))
        overwrite_partitions(clean_df, self._clean, "batch_id")
        self.reports.upsert(
            report.withColumn("clean_rows", col("row_count") - col("outlier_count")),
            version,
        )
        return clean_df


def validate_cycles(export: DataFrame, folder: str) -> CycleStore:
    """Validate each cycle of a raw export against its own outlier fences, and store its clean rows and report."""
    store = CycleStore(
        export.sparkSession, folder, schemas.require_columns(export).schema
    )
    for_each_batch(export, folder, store.receive)
    return store


def clean_and_rescore_stream(export: DataFrame, folder: str, as_of: date) -> DataFrame:
    """Clean each cycle and, after every micro-batch, publish scores for all customers from all clean rows so far.

    Customer totals are stored per cycle, so a micro-batch only reads the rows of the cycles it affects.
    """
    spark = export.sparkSession
    store = CycleStore(spark, folder, schemas.require_columns(export).schema)
    totals_schema = f"batch_id bigint, {schemas.CUSTOMER_TOTALS}"
    totals = KeyedTable(
        spark, posixpath.join(folder, "totals"), totals_schema, ["batch_id"]
    )
    scores = KeyedTable(
        spark, posixpath.join(folder, "scores"), schemas.TIERED_METRICS, ["customer_id"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        orders = valid_orders(
            store.receive(batch_df, version).withColumns(parse_required_fields()),
            FILE_RULES,
        )
        # A key-only tombstone row per cycle clears its previous totals even if it has no orders left.
        tombstones = store.reports.upserted(version).select("batch_id")
        updated_totals = customer_totals(orders, ["batch_id"]).unionByName(
            tombstones, allowMissingColumns=True
        )
        totals.upsert(updated_totals, version, delete=col("frequency").isNull())
        metrics = materialize(
            metrics_from_totals(merge_totals(totals.read(version)), as_of, FILE_RULES)
        )
        scores.replace(score_customers(metrics, FILE_RULES), version)

    for_each_batch(export, folder, process_batch)
    return scores.read()

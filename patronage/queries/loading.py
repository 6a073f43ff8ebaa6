"""Ingest orders from the order table, the CSV export and uploaded files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronage.functions.fields import parse_required_fields
from patronage.operators import outliers, quality, uploads
from patronage.plans.cleaning import clean_export, load_with_quarantine
from patronage.plans.uploads import UploadStore, report_findings
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.sources.csv_files import read_export
from patronage.sources.schemas import REQUIRED_COLUMNS
from patronage.sources.storage import new_run_folder
from patronage.sources.tables import table_path


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an order table with different column names and floating-point prices as the five required columns."""
    return inputs.wholesale_orders(spark, data_dir).select(*REQUIRED_COLUMNS)


BOUND_ORDERS_SQL = f"FROM {sql.WHOLESALE_ORDERS}"


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export using its header and parse it into typed orders. Unparseable fields become null."""
    path = inputs.write_raw_export(
        spark, data_dir, new_run_folder(spark, "scan-export")
    )
    return (
        read_export(spark, path)
        .select(*REQUIRED_COLUMNS)
        .withColumns(parse_required_fields())
    )


TYPED_EXPORT_SQL = f"SELECT {', '.join(REQUIRED_COLUMNS)} FROM {sql.EXPORT}"


def clean_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV export, save it without order value outliers and return the saved rows."""
    folder = new_run_folder(spark, "clean-export")
    return clean_export(
        spark,
        inputs.write_raw_export(spark, data_dir, folder),
        posixpath.join(folder, "clean"),
    ).orders


CLEAN_EXPORT_SQL = f"""
SELECT {", ".join(f"{sql.null_if_missing(name)} AS {name}" for name in (*REQUIRED_COLUMNS, "channel", "note"))}
FROM (SELECT unnest(text) FROM {sql.CLEAN_EXPORT})
"""


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table with order value outliers removed."""
    return outliers.drop_flagged(
        outliers.flag_outliers(inputs.shop_orders(spark, data_dir))
    )


ORDERS_WITHOUT_OUTLIERS_SQL = f"""
SELECT {", ".join(REQUIRED_COLUMNS)}, channel, loaded_at FROM {sql.with_outlier_flag("shop_orders")} WHERE NOT is_outlier
"""


def strict_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export's valid rows, quarantine the rest and return every row with its failed columns."""
    folder = new_run_folder(spark, "strict-load")
    paths = (posixpath.join(folder, name) for name in ("orders", "quarantine"))
    result = load_with_quarantine(inputs.raw_export(spark, data_dir), *paths)
    combined = result.orders.withColumn("failed_columns", lit("")).unionByName(
        result.quarantine.withColumns(parse_required_fields())
    )
    is_accepted = col("failed_columns") == ""
    return combined.select(
        "batch_id", *REQUIRED_COLUMNS, "failed_columns", is_accepted.alias("accepted")
    )


ROW_VERDICTS_SQL = f"""
SELECT batch_id, {", ".join(REQUIRED_COLUMNS)},
    concat_ws(',',
        if(customer_id IS NULL, 'customer_id', NULL),
        if(order_id IS NULL, 'order_id', NULL),
        if(order_date IS NULL, 'order_date', NULL),
        if(order_value IS NULL OR negative_value, 'order_value', NULL),
        if(invalid_status, 'order_status', NULL)) AS failed_columns,
    failed_columns = '' AS accepted
FROM {sql.EXPORT}
"""


def repair_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's malformed dates, with the parsed date for those that match another known format."""
    repaired = quality.repair_dates(inputs.raw_export(spark, data_dir))
    return repaired.select(
        "batch_id",
        "order_id",
        col("order_date").alias("raw_date"),
        "date_format",
        "order_day",
    )


REPAIRED_DATES_SQL = rf"""
SELECT batch_id, text.order_id, text.order_date AS raw_date,
    if(day NOTNULL, shape, NULL) AS date_format, if(shape NOTNULL, day, NULL) AS order_day
FROM (
    SELECT *, trim(text.order_date, ' ') AS bare,
        try_strptime(bare, ['%m/%d/%Y', '%d.%m.%Y', '%Y/%m/%d'])::DATE AS day,
        CASE regexp_replace(bare, '\d', '9', 'g')
            WHEN '99/99/9999' THEN 'MM/DD/YYYY' WHEN '99.99.9999' THEN 'DD.MM.YYYY' WHEN '9999/99/99' THEN 'YYYY/MM/DD'
        END AS shape
    FROM {sql.EXPORT} WHERE bad_date)
"""


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch shops' uploaded CSV files into one typed order table, regardless of column order."""
    store = UploadStore(spark, new_run_folder(spark, "uploads"))
    store.load(inputs.uploaded_files(spark, data_dir))
    return store.orders()


def order_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and format check results and any missing required columns for each uploaded file."""
    return uploads.validate_files(inputs.uploaded_files(spark, data_dir))


def order_file_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the issues to fix in each uploaded file: missing columns, invalid fields and outliers."""
    report = report_findings(
        spark,
        table_path(data_dir, "order_files"),
        new_run_folder(spark, "file-findings"),
    )
    return report.drop("file_name")

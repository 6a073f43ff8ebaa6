"""Source tables, reporting dates and preprocessing steps shared by the queries."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.clustering.centres import Centres, assign_segments, centre_set
from patronage.clustering.scaling import standardize
from patronage.functions.days import month_starts
from patronage.functions.fields import parse_required_fields
from patronage.operators.metrics import METRICS, customer_metrics, valid_orders
from patronage.operators.scoring import score_orders
from patronage.plans.cleaning import clean_export
from patronage.plans.scoring import score_export
from patronage.rules import FILE_RULES, TABLE_RULES
from patronage.sources.csv_files import write_export
from patronage.sources.storage import ensure_min_partitions
from patronage.sources.tables import map_order_columns, read_table

SNAPSHOT_DAY = date(2025, 7, 1)
QUARTER_BEFORE = date(2025, 4, 1)
HALF_YEAR_BEFORE = date(2025, 1, 1)
YEAR_BEFORE = date(2024, 7, 1)
MONTH_AFTER = date(2025, 8, 1)
MONTHLY_SNAPSHOT_DAYS = month_starts(SNAPSHOT_DAY, 12)

ACTIVE_CENTRE_SET = "current"

# The wholesale order table uses different column names, and its data ends on 2001-08-01.
WHOLESALE_COLUMN_MAPPING = {
    "customer_id": "o_custkey",
    "order_id": "o_orderkey",
    "order_date": "o_orderdate",
    "order_value": "o_totalprice",
    "order_status": "o_orderstatus",
}
WHOLESALE_SNAPSHOT_DAY = date(2001, 8, 2)


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main shop's order table."""
    return map_order_columns(read_table(spark, data_dir, "shop_orders"))


def shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main shop's orders that are valid under the table rules."""
    return valid_orders(shop_orders(spark, data_dir), TABLE_RULES)


def shop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the main shop's customers under the table rules."""
    return score_orders(shop_orders(spark, data_dir), SNAPSHOT_DAY)


def member_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the members-only shop's order table."""
    return map_order_columns(read_table(spark, data_dir, "member_orders"))


def wholesale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wholesale order table and map it to the required columns."""
    return map_order_columns(
        read_table(spark, data_dir, "orders"), WHOLESALE_COLUMN_MAPPING
    )


def file_rule_metrics(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute recency, frequency and spend under the file rules. These metrics are never null."""
    return customer_metrics(orders, SNAPSHOT_DAY, FILE_RULES, group_cols).select(
        *group_cols, "customer_id", *METRICS
    )


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the members' metrics and their z-scores."""
    return standardize(file_rule_metrics(member_orders(spark, data_dir)))


def load_active_centres(spark: SparkSession, data_dir: str) -> Centres:
    """Load the manually defined cluster centres currently used to segment members."""
    return centre_set(read_table(spark, data_dir, "centre_sets"), ACTIVE_CENTRE_SET)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign members to segments using the active cluster centres."""
    return assign_segments(
        member_features(spark, data_dir), load_active_centres(spark, data_dir)
    )


def uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch shops' CSVs. They compress well but parse slowly, so even a small table is repartitioned."""
    return ensure_min_partitions(read_table(spark, data_dir, "order_files"))


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main shop's export with its fields as unparsed strings."""
    return read_table(spark, data_dir, "raw_orders")


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and parse its required columns into their target types."""
    return raw_export(spark, data_dir).withColumns(parse_required_fields())


def write_raw_export(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the export as a CSV with a header row for the file-based jobs and return its path."""
    path = posixpath.join(folder, "export")
    write_export(raw_export(spark, data_dir).drop("batch_id"), path)
    return path


def write_score_file(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Clean and score the CSV export, write the result to ``scores`` in ``folder`` and return the saved scores."""
    clean_path = posixpath.join(folder, "clean")
    scores_path = posixpath.join(folder, "scores")
    clean_export(spark, write_raw_export(spark, data_dir, folder), clean_path)
    return score_export(spark, clean_path, scores_path, SNAPSHOT_DAY).scores

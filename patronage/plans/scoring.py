"""Jobs that score the order table into named tables, or a cleaned export into a score file."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from patronage.functions.fields import parse_required_fields
from patronage.operators.lists import find_winback_candidates
from patronage.operators.metrics import (
    LAPSE_DAYS,
    customer_totals,
    metrics_from_totals,
    valid_orders,
)
from patronage.operators.scoring import score_customers, score_orders, score_table
from patronage.operators.summaries import tier_kpis
from patronage.rules import FILE_RULES, TABLE_RULES
from patronage.sources import schemas
from patronage.sources.csv_files import read_export, save_csv
from patronage.sources.storage import materialize, require_no_path_overlap
from patronage.sources.tables import TableRelease, map_order_columns

log = logging.getLogger(__name__)

SCORES_TABLE = "rfm_scores"
KPIS_TABLE = "rfm_tier_kpis"


@dataclass(frozen=True)
class ScoredExport:
    """The number of orders that passed the status filter, and the score file read back from storage."""

    valid_orders: int
    scores: DataFrame


def publish_scores(
    source: DataFrame,
    as_of: date,
    folder: str,
    scores_table: str = SCORES_TABLE,
    kpis_table: str | None = KPIS_TABLE,
    column_mapping: Mapping[str, str] | None = None,
) -> None:
    """Score an order table and publish the scores and tier KPIs as named tables, replacing the previous run.

    Args:
        folder: The storage location for the tables' data files.
        kpis_table: The name of the tier KPI table, or None to publish only the scores.
        column_mapping: Maps required column names to source column names, where they differ.
    """
    release = TableRelease(source.sparkSession, folder)
    scores = release.add(
        scores_table, score_table(map_order_columns(source, column_mapping), as_of)
    )
    if kpis_table:
        release.add(kpis_table, tier_kpis(scores))
    release.publish()


def score_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    as_of: date,
    text_ids: bool = False,
    line_breaks: bool = True,
) -> ScoredExport:
    """Score the customers in a cleaned CSV export and overwrite the CSV folder at ``output_path`` with the result.

    Non-numeric ids are treated as null unless ``text_ids`` is set, which keeps all ids as strings. If there are no
    multiline fields, disabling ``line_breaks`` lets Spark split a large file.
    """
    require_no_path_overlap(spark, input_path, output_path)
    orders = valid_orders(
        read_export(spark, input_path, line_breaks).withColumns(
            parse_required_fields(text_ids)
        ),
        FILE_RULES,
    )
    totals = materialize(customer_totals(orders, extra=[F.count("*").alias("rows")]))
    counts = totals.agg(
        F.sum("rows"), F.sum(when(col("customer_id").isNull(), col("rows")))
    ).first()
    order_count, null_customer_count = (count or 0 for count in counts)
    log.info(
        "the status filter left %d orders of %s; %d have no usable customer",
        order_count,
        input_path,
        null_customer_count,
    )

    scores = score_customers(metrics_from_totals(totals, as_of, FILE_RULES), FILE_RULES)
    return ScoredExport(
        order_count,
        save_csv(
            schemas.conform_to_schema(scores, schemas.score_file_schema(text_ids)),
            output_path,
        ),
    )


def export_winback_list(
    orders: DataFrame, as_of: date, path: str, inactive_days: int = LAPSE_DAYS
) -> DataFrame:
    """Overwrite the CSV folder at ``path`` with the At-Risk win-back candidates and return the saved rows."""
    candidates = find_winback_candidates(
        score_orders(orders, as_of), valid_orders(orders, TABLE_RULES), inactive_days
    )
    return save_csv(candidates, path)

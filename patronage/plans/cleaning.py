"""Clean an order export, either by dropping outliers or by strict row-level validation."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.functions.fields import parse_required_fields
from patronage.operators import quality
from patronage.operators.outliers import (
    FENCE_MULTIPLIER,
    drop_flagged,
    flag_outside_fences,
)
from patronage.sources.csv_files import read_export, write_csv, write_export
from patronage.sources.schemas import require_columns
from patronage.sources.storage import materialize, require_no_path_overlap
from patronage.sources.tables import save_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedExport:
    """The single-row validation report for the input, and the cleaned export read back from storage."""

    report: DataFrame
    orders: DataFrame


@dataclass(frozen=True)
class StrictLoadResult:
    """The valid, typed orders, and the quarantined rows as raw strings with their ``failed_columns``."""

    orders: DataFrame
    quarantine: DataFrame


def clean_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiplier: float = FENCE_MULTIPLIER,
    strict: bool = False,
    line_breaks: bool = True,
    report_folder: str | None = None,
) -> CleanedExport:
    """Validate a CSV export, drop order value outliers and overwrite ``output_path`` with the remaining rows.

    Null and format check failures are reported but do not drop rows. With ``strict``, they fail the job before the
    output is written. The export is scanned twice: once for all checks and the outlier fences, and once to write.
    For a single large file with no multiline fields, disable ``line_breaks`` so that Spark can split it.

    If ``report_folder`` is set, the check results, fences and outlier count are written to ``validation``, and a third
    scan writes the failure details to ``findings``. Both are written before ``strict`` fails the job.
    """
    require_no_path_overlap(spark, input_path, output_path)
    export = read_export(spark, input_path, line_breaks)
    report = materialize(quality.validation_report(export, multiplier=multiplier))
    log.info("validated %s: %s", input_path, report.first().asDict())
    if report_folder:
        for name, df in (
            ("validation", report),
            ("findings", quality.summarize_findings(export, report)),
        ):
            require_no_path_overlap(
                spark, input_path, posixpath.join(report_folder, name)
            )
            write_csv(df, posixpath.join(report_folder, name))
    if strict:
        quality.raise_if_invalid(report)
    write_export(drop_flagged(flag_outside_fences(export, report)), output_path)
    return CleanedExport(report, read_export(spark, output_path))


def load_with_quarantine(
    export: DataFrame, orders_path: str, quarantine_path: str
) -> StrictLoadResult:
    """Write each row of a raw export to either a typed order table or a quarantine table, overwriting both."""
    validated = require_columns(export).withColumn(
        "failed_columns", quality.failed_columns()
    )
    is_valid = col("failed_columns") == ""
    orders = (
        validated.filter(is_valid)
        .drop("failed_columns")
        .withColumns(parse_required_fields())
    )
    return StrictLoadResult(
        save_parquet(orders, orders_path),
        save_parquet(validated.filter(~is_valid), quarantine_path),
    )

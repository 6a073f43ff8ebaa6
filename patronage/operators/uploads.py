"""Parse and validate uploaded CSV files, stored one per row (``file_id``, ``content``), each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    when,
)

from patronage.functions import csv_text
from patronage.functions.fields import parse_required_fields
from patronage.operators.quality import (
    summarize_findings,
    format_checks,
    has_missing_field,
    build_outlier_report,
)
from patronage.sources.schemas import REQUIRED_COLUMNS
from patronage.sources.storage import materialize

# Records from files above this size are repartitioned before parsing. Smaller files skip the shuffle.
LARGE_FILE_BYTES = 1 << 20


def _missing_columns() -> Column:
    return array_except(lit(sorted(REQUIRED_COLUMNS)), col("_header"))


def _with_header(files: DataFrame) -> DataFrame:
    return files.withColumn("_header", csv_text.parse_header(col("content")))


def _parse_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with the required fields as strings and their indices. The header is record 0."""
    column_indices = [
        (array_position("_header", name) - 1).cast("int").alias(name)
        for name in REQUIRED_COLUMNS
    ]

    def explode_records(df: DataFrame) -> DataFrame:
        indexed_files = _with_header(df).select(
            "file_id", "content", struct(*column_indices).alias("_places")
        )
        records = posexplode_outer(csv_text.split_records(col("content"))).alias(
            "record_no", "_record"
        )
        return indexed_files.select("file_id", "_places", records)

    is_large = coalesce(octet_length("content"), lit(0)) > LARGE_FILE_BYTES
    records = explode_records(files.filter(~is_large)).unionByName(
        explode_records(files.filter(is_large)).repartition("file_id", "record_no")
    )
    fields = [
        csv_text.unquote(get("_fields", col("_places")[name])).alias(name)
        for name in REQUIRED_COLUMNS
    ]
    return records.withColumn(
        "_fields", csv_text.split_raw_fields(col("_record"))
    ).select("file_id", col("record_no").cast("long"), "_places", *fields)


def _has_column(name: str) -> Column:
    return col("_places")[name] >= 0


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header, dropping ``content`` and adding a ``rejection`` reason that is null if valid."""
    reason = when(col("_header") == lit([""]), "empty file").when(
        size(_missing_columns()) > 0,
        concat(lit("absent columns: "), array_join(_missing_columns(), ",")),
    )
    return (
        _with_header(files).withColumn("rejection", reason).drop("content", "_header")
    )


def parse_uploaded_orders(files: DataFrame) -> DataFrame:
    """Parse typed orders from files that have all required columns. Records are numbered from 1 within each file."""
    has_required_columns = least(*[_has_column(name) for name in REQUIRED_COLUMNS])
    return (
        _parse_records(files)
        .filter(has_required_columns & (col("record_no") > 0))
        .drop("_places")
        .withColumns(parse_required_fields())
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file independently. Checks on columns missing from the file are skipped and reported as null."""
    is_data_row = col("record_no") > 0
    checks = format_checks()
    checks_by_output_col = {
        "bad_dates": ("order_date", checks["bad_date"]),
        "negative_values": ("order_value", checks["negative_value"]),
        "invalid_statuses": ("order_status", checks["invalid_status"]),
    }
    totals = (
        _parse_records(files)
        .groupBy("file_id", "_places")
        .agg(
            count_if(is_data_row).alias("row_count"),
            count_if(is_data_row & has_missing_field()).alias("incomplete"),
            *[
                count_if(is_data_row & condition).alias(name)
                for name, (_, condition) in checks_by_output_col.items()
            ],
        )
    )
    missing_cols = concat_ws(
        ",", *[when(~_has_column(name), name) for name in sorted(REQUIRED_COLUMNS)]
    )
    failure_counts = {
        name: when(_has_column(column), col(name))
        for name, (column, _) in checks_by_output_col.items()
    }
    return totals.select(
        "file_id",
        missing_cols.alias("absent_columns"),
        "row_count",
        when(missing_cols == "", col("incomplete") == 0).alias("null_ok"),
        *[count.alias(name) for name, count in failure_counts.items()],
        (greatest(lit(0), *failure_counts.values()) == 0).alias("format_ok"),
    )


def file_findings(files: DataFrame) -> DataFrame:
    """Return all validation findings per file. A column missing from the header is only reported as absent."""
    records = materialize(_parse_records(files))
    data_rows = records.filter(col("record_no") > 0)
    missing_cols = array_compact(
        array(*(when(~_has_column(name), name) for name in REQUIRED_COLUMNS))
    )
    header_findings = records.filter(coalesce("record_no", lit(0)) == 0).select(
        "file_id",
        lit("absent_column").alias("finding"),
        explode(missing_cols).alias("column_name"),
    )
    row_findings = summarize_findings(
        data_rows,
        materialize(build_outlier_report(data_rows, ["file_id"])),
        ["file_id"],
        _has_column,
    )
    return row_findings.unionByName(header_findings, allowMissingColumns=True)

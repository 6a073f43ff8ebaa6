"""Null, format and outlier checks on a raw order export with string columns.

Checks never drop rows: failures are reported in a DataFrame, and the caller decides how to handle them.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
)

from patronage.functions import fields
from patronage.functions.rounding import ratio_half_even
from patronage.functions.status import is_allowed_status
from patronage.operators.lookup import lookup
from patronage.operators.outliers import (
    FENCE_MULTIPLIER,
    FENCES,
    fences_from_counts,
    as_numeric,
    is_outside_fences,
    weighted_count_if,
)
from patronage.sources.schemas import REQUIRED_COLUMNS, require_columns
from patronage.sources.storage import materialize

# Non-numeric values are counted, but do not fail format validation.
INFORMATIONAL_CHECKS = ("non_numeric_value",)


class ValidationError(ValueError):
    """Raised when an export fails validation in strict mode."""


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def has_missing_field() -> Column:
    """True if any required field in the row is missing."""
    return _any(fields.is_missing(name) for name in REQUIRED_COLUMNS)


def is_malformed(name: str) -> Column:
    """True if the required field ``name`` is present but cannot be parsed."""
    return ~fields.is_missing(name) & fields.FIELD_PARSERS[name](name).isNull()


def format_checks(columns: Sequence[str] = REQUIRED_COLUMNS) -> dict[str, Column]:
    """Return the format checks that apply to ``columns``. Each condition is true for invalid rows and never null."""
    checks = [
        ("bad_date", "order_date", is_malformed("order_date")),
        (
            "negative_value",
            "order_value",
            coalesce(fields.parse_amount("order_value") < 0, lit(False)),
        ),
        ("invalid_status", "order_status", ~is_allowed_status(col("order_status"))),
        ("non_numeric_value", "order_value", is_malformed("order_value")),
    ]
    return {name: condition for name, column, condition in checks if column in columns}


def fails_format(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """True if the row fails any non-informational format check."""
    return _any(
        condition
        for name, condition in format_checks(columns).items()
        if name not in INFORMATIONAL_CHECKS
    )


def null_profile(export: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each required column that has any. Empty means a pass."""
    null_counts = [
        count_if(fields.is_missing(name)).alias(name) for name in REQUIRED_COLUMNS
    ]
    null_pct = ratio_half_even(col("null_count") * 100, col("row_count"), 1).cast(
        "double"
    )
    return (
        require_columns(export)
        .agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", list(REQUIRED_COLUMNS), "column_name", "null_count")
        .filter(col("null_count") > 0)
        .select("column_name", "null_count", null_pct.alias("null_pct"))
    )


def format_report(export: DataFrame) -> DataFrame:
    """Report ``bad_rows`` and ``passed`` per format check and ``overall``. Checks on missing columns are skipped."""
    checks = {**format_checks(export.columns), "overall": fails_format(export.columns)}
    return (
        export.agg(
            *[count_if(condition).alias(name) for name, condition in checks.items()]
        )
        .unpivot([], list(checks), "check_name", "bad_rows")
        .withColumn(
            "passed",
            (col("bad_rows") == 0) | col("check_name").isin(*INFORMATIONAL_CHECKS),
        )
    )


def count_invalid_statuses(export: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each invalid raw status value. Missing statuses are grouped under null."""
    return (
        export.filter(~is_allowed_status(col("order_status")))
        .groupBy(fields.null_if_missing("order_status").alias("order_status"))
        .agg(count("*").alias("row_count"))
    )


def build_outlier_report(
    export: DataFrame,
    by: Sequence[str] = (),
    multiplier: float = FENCE_MULTIPLIER,
    **row_checks: Column,
) -> DataFrame:
    """Report ``order_value`` quartiles and fences, ``outlier_count``, ``row_count`` and ``outlier_pct`` per group.

    Each condition in ``row_checks`` adds a column counting the matching rows. The export is scanned once and
    aggregated to one row per distinct value; both the fences and the counts come from that much smaller table.
    """
    value_counts = materialize(
        export.groupBy(*by, as_numeric(export, "order_value").alias("value")).agg(
            count("*").alias("weight"),
            *[count_if(check).alias(name) for name, check in row_checks.items()],
        )
    )
    counts_with_fences = lookup(
        value_counts, fences_from_counts(value_counts, by, multiplier), by
    )
    report = counts_with_fences.groupBy(*by).agg(
        *[first(name).alias(name) for name in ("q1", "q3", *FENCES)],
        weighted_count_if(is_outside_fences(col("value"))).alias("outlier_count"),
        weighted_count_if(lit(True)).alias("row_count"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in row_checks],
    )
    outlier_pct = ratio_half_even(col("outlier_count") * 100, col("row_count"), 2)
    return report.withColumn("outlier_pct", outlier_pct.cast("double"))


def validation_report(
    export: DataFrame, by: Sequence[str] = (), multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Compute ``row_count``, ``null_ok``, ``format_ok``, the fences and ``outlier_count`` in a single pass."""
    report = build_outlier_report(
        require_columns(export),
        by,
        multiplier,
        incomplete=has_missing_field(),
        misformatted=fails_format(),
    )
    null_ok = col("incomplete") == 0
    format_ok = col("misformatted") == 0
    return report.select(
        *by,
        "row_count",
        null_ok.alias("null_ok"),
        format_ok.alias("format_ok"),
        *FENCES,
        "outlier_count",
    )


def summarize_findings(
    export: DataFrame,
    report: DataFrame,
    by: Sequence[str] = (),
    has_column: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Report ``bad_rows`` and ``bad_pct`` per ``finding``, ``column_name`` and status ``spelling``.

    A row can count towards several findings. An export with no data quality issues returns no rows.

    Args:
        report: The ``row_count`` and ``outlier_count`` of each group.
        has_column: Given a required column's name, whether the row's source has it. If not, its checks are skipped.
    """
    checks = format_checks()
    finding_checks = [
        ("missing", name, fields.is_missing(name)) for name in REQUIRED_COLUMNS
    ] + [
        ("bad_date", "order_date", checks["bad_date"]),
        ("negative_value", "order_value", checks["negative_value"]),
        ("invalid_status", "order_status", checks["invalid_status"]),
    ]

    def build_finding(finding: str, column: str, condition: Column) -> Column:
        raw_status = (
            fields.null_if_missing(column)
            if finding == "invalid_status"
            else lit(None).cast("string")
        )
        labels = (
            lit(finding).alias("finding"),
            lit(column).alias("column_name"),
            raw_status.alias("spelling"),
        )
        return when(
            condition & has_column(column) if has_column else condition, struct(*labels)
        )

    group_cols = [*by, "finding", "column_name", "spelling"]
    findings = export.select(
        *by, inline(array(*(build_finding(*check) for check in finding_checks)))
    ).dropna(subset="finding")
    finding_counts = lookup(
        findings.groupBy(*group_cols).agg(count("*").alias("bad_rows")),
        report.select(*by, "row_count"),
        by,
    )
    outliers = report.filter(col("outlier_count") > 0).withColumns(
        {
            "finding": lit("outlier"),
            "column_name": lit("order_value"),
            "bad_rows": col("outlier_count"),
        }
    )
    pct_exprs = [
        ratio_half_even(col("bad_rows") * 100, col("row_count"), scale).cast("double")
        for scale in (1, 2)
    ]
    return (
        finding_counts.withColumn("bad_pct", pct_exprs[0])
        .unionByName(
            outliers.withColumn("bad_pct", pct_exprs[1]), allowMissingColumns=True
        )
        .select(*group_cols, "bad_rows", "bad_pct")
    )


def raise_if_invalid(report: DataFrame) -> None:
    """Raise ``ValidationError`` if the validation report contains a failed null or format check."""
    results = report.agg(
        bool_and("null_ok").alias("null"), bool_and("format_ok").alias("format")
    ).first()
    failed = [check for check, passed in results.asDict().items() if passed is False]
    if failed:
        raise ValidationError(f"failed checks: {', '.join(failed)}")


def validation_summary(export: DataFrame, strict: bool = False) -> DataFrame:
    """Return a one-row validation summary of the export. With ``strict``, a failed check raises ``ValidationError``."""
    report = validation_report(export).drop(*FENCES)
    if strict:
        raise_if_invalid(report)
    return report


def failed_columns() -> Column:
    """Return a comma-separated list of the required columns with a missing, malformed, negative or disallowed value."""
    parsed_fields = fields.parse_required_fields()
    validity_checks = {name: value.isNotNull() for name, value in parsed_fields.items()}
    validity_checks["order_value"] = parsed_fields["order_value"] >= 0
    validity_checks["order_status"] = is_allowed_status(col("order_status"))
    return concat_ws(
        ",",
        *[
            when(is_valid, None).otherwise(name)
            for name, is_valid in validity_checks.items()
        ],
    )


def repair_dates(export: DataFrame) -> DataFrame:
    """Return rows with a malformed date, adding ``date_format`` and ``order_day`` where a fallback format matches."""
    parse_attempts = []
    for date_format in fields.OTHER_DATE_FORMATS:
        day = fields.parse_other_date("order_date", date_format)
        parse_attempts.append(
            when(
                day.isNotNull(),
                struct(lit(date_format).alias("format"), day.alias("day")),
            )
        )
    first_match = coalesce(*parse_attempts)
    malformed = export.filter(is_malformed("order_date"))
    return malformed.withColumns(
        {"date_format": first_match["format"], "order_day": first_match["day"]}
    )

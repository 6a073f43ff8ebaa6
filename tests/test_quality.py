"""Test validation and outlier detection against hand-calculated expected values."""

import pytest

from patronage.operators import outliers, quality
from patronage.sources.schemas import REQUIRED_COLUMNS, MissingColumnsError
from tests.building import (
    DIRTY_ORDERS,
    RAW_ORDERS_SCHEMA,
    TINY_ORDERS,
    create_df,
    create_df_from_csv,
)
from tests.comparing import assert_rows


@pytest.fixture
def dirty(spark):
    return create_df_from_csv(spark, DIRTY_ORDERS, RAW_ORDERS_SCHEMA)


def test_null_profile(spark, dirty):
    assert_rows(
        quality.null_profile(dirty), [(column, 1, 8.3) for column in REQUIRED_COLUMNS]
    )
    assert_rows(quality.null_profile(create_df_from_csv(spark, TINY_ORDERS)), [])


@pytest.mark.parametrize("check", [quality.null_profile, quality.validation_summary])
def test_error_lists_missing_columns(dirty, check):
    with pytest.raises(MissingColumnsError, match="order_id, order_status"):
        check(dirty.drop("order_id", "order_status"))


def test_build_format_report(dirty):
    failed_checks = [
        ("bad_date", 1),
        ("negative_value", 1),
        ("invalid_status", 2),
        ("overall", 4),
    ]
    assert_rows(
        quality.format_report(dirty),
        [(*row, False) for row in failed_checks] + [("non_numeric_value", 1, True)],
    )


def test_format_checks_skip_missing_columns(dirty):
    report = quality.format_report(dirty.drop("order_value", "order_status"))
    assert_rows(report, [("bad_date", 1, False), ("overall", 1, False)])
    assert_rows(quality.format_report(dirty.select("order_id")), [("overall", 0, True)])


def test_count_invalid_statuses(dirty):
    assert_rows(quality.count_invalid_statuses(dirty), [("pending", 1), (None, 1)])


def test_build_outlier_report(dirty):
    assert_rows(
        quality.build_outlier_report(dirty), [(22.5, 67.5, -112.5, 202.5, 1, 12, 8.33)]
    )


def test_failed_checks_raise_only_in_strict_mode(spark, dirty):
    assert_rows(quality.validation_summary(dirty), [(12, False, False, 1)])
    with pytest.raises(quality.ValidationError, match="null, format"):
        quality.validation_summary(dirty, strict=True)
    assert_rows(
        quality.validation_summary(create_df_from_csv(spark, TINY_ORDERS), strict=True),
        [(15, True, True, 1)],
    )


def test_empty_export_passes_validation(dirty):
    assert_rows(
        quality.validation_summary(dirty.limit(0), strict=True), [(0, True, True, 0)]
    )
    assert_rows(
        quality.build_outlier_report(dirty.limit(0)),
        [(None, None, None, None, 0, 0, None)],
    )


def test_flag_outliers_on_custom_column_with_inclusive_bounds(spark):
    # The quartiles are 10 and 20, so an IQR multiplier of 1.5 gives bounds of -5 and 35.
    weights = [-5.5, -5.0, 10.0, 12.0, 15.0, 18.0, 20.0, 35.0, 35.5, None, float("nan")]
    flagged = outliers.flag_outliers(
        create_df(spark, enumerate(weights), "id int, weight double"), "weight", 1.5
    )
    assert_rows(
        flagged.select("id", "is_outlier"),
        [(row_id, row_id in (0, 8)) for row_id in range(len(weights))],
    )
    assert outliers.drop_flagged(flagged).columns == ["id", "weight"]

"""Tests for CLI subcommands not covered by the job tests, using a few synthetic orders."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from patronage.sources import schemas
from patronage.streaming import totals
from tests.building import (
    AS_OF,
    DIRTY_ORDERS,
    HEADER,
    TINY_ORDERS,
    create_df,
    create_df_from_csv,
    run_command,
)
from tests.comparing import assert_rows

CENTRES_SCHEMA = "centre_id long, set_name string, recency_coord double, frequency_coord double, monetary_coord double"


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    """Create an input directory with the same orders as a CSV file, a table, a text export and a change feed."""
    input_dir = tmp_path_factory.mktemp("given")
    (input_dir / "orders.csv").write_text(HEADER + TINY_ORDERS)
    constants = {"channel": "web", "note": None, "batch_id": 1, "is_deleted": False}
    source_columns = {"change_id": "order_id"} | dict.fromkeys(
        ("loaded_at", "changed_at", "arrived_at"), "order_date"
    )
    orders_df = (
        create_df_from_csv(spark, TINY_ORDERS)
        .coalesce(1)
        .withColumns({name: lit(value) for name, value in constants.items()})
    )
    orders_df = orders_df.withColumns(
        {name: col(source) for name, source in source_columns.items()}
    )
    table_schemas = {
        "orders": schemas.LOADED_ORDERS,
        "export": schemas.EXPORTED_ORDERS,
        "feed": schemas.ORDER_CHANGES,
    }
    for name, schema in table_schemas.items():
        schemas.conform_to_schema(orders_df, schema).write.parquet(
            str(input_dir / name)
        )
    centres = [(1, "current", 0.0, 1.0, 1.0), (2, "current", 0.0, -1.0, -1.0)]
    create_df(spark, centres, CENTRES_SCHEMA).write.parquet(str(input_dir / "centres"))
    return input_dir


@pytest.fixture
def command(spark, given, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda line: run_command(
        spark, *line.format(given=given, out=tmp_path, day=f"--as-of {AS_OF}").split()
    )


@pytest.mark.parametrize(
    "line, rows",
    [
        ("score-file {given}/orders.csv {out} {day} --single-line", 4),
        ("load-strict {given}/orders.csv {out}/good {out}/bad --single-line", 0),
        ("winback {given}/orders {out} {day}", 1),
        ("backfill {given}/orders {out} {day} --months 2", 2),
        ("history {given}/orders {out} {day}", 1),
        ("refresh {given}/orders {out} {day} --changes {given}/feed", 5),
        ("stream-validation {given}/export {out}", 1),
        ("stream-scores {given}/export {out} {day}", 4),
        ("stream-metrics {given}/orders {out} {day}", 7),
        ("stream-revenue {given}/orders {out}", 13),
        ("stream-spells {given}/orders {out} {day}", 7),
        ("stream-dedup {given}/orders {out}", 15),
        ("stream-merge {given}/orders {given}/feed {out}", 15),
        ("stream-totals {given}/feed {out}", 7),
        ("stream-alerts {given}/orders {given}/feed {out}", 1),
    ],
)
def test_command_returns_expected_row_count(command, line, rows):
    assert len(command(line).collect()) == rows


def test_stream_segments_resumes_on_next_day(command, monkeypatch):
    def run_on_date(run_date: date):
        monkeypatch.setattr(totals, "date", SimpleNamespace(today=lambda: run_date))
        return command(
            "stream-segments {given}/orders {given}/centres {given}/orders {out} --frozen-at 2024-07-01"
        )

    assert_rows(run_on_date(AS_OF).collect(), run_on_date(AS_OF + timedelta(1)))


def test_clean_writes_validation_findings(spark, command, tmp_path):
    (tmp_path / "dirty.csv").write_text(HEADER + DIRTY_ORDERS)
    command("clean {out}/dirty.csv {out}/clean")
    findings_df = spark.read.csv(str(tmp_path / "clean_reports/findings"), header=True)
    expected = [("missing", name, None) for name in schemas.REQUIRED_COLUMNS]
    expected += [
        ("bad_date", "order_date", None),
        ("negative_value", "order_value", None),
    ]
    expected += [
        ("invalid_status", "order_status", status) for status in ("pending", None)
    ]
    assert_rows(
        findings_df,
        [
            *((*finding, "1", "8.3") for finding in expected),
            ("outlier", "order_value", None, "1", "8.33"),
        ],
    )


def test_check_files_validates_each_file_independently(command, tmp_path):
    (tmp_path / "sent").mkdir()
    files = {
        "good.csv": f"{HEADER}\n1,2,2025-01-02,3,shipped",
        "no bytes.csv": "",
        "latin.csv": f"{HEADER}\n1,2,,3,é",
    }
    for name, content in files.items():
        (tmp_path / "sent" / name).write_text(content, encoding="latin-1")
    findings = command("check-files {out}/sent {out}/report").collect()
    expected = [("no%20bytes.csv", "absent_column")] * 5 + [
        ("latin.csv", "missing"),
        ("latin.csv", "invalid_status"),
    ]
    assert_rows(
        [(row.file_name.rpartition("/")[2], row.finding) for row in findings], expected
    )


def test_load_uploads_reports_rejected_files(spark, command, tmp_path):
    files = [(1, "good.csv", HEADER + TINY_ORDERS), (2, "bad.csv", "")]
    create_df(
        spark, files, "file_id long, file_name string, content string"
    ).write.parquet(str(tmp_path / "files"))
    assert_rows(
        command("load-uploads {out}/files {out}/store"), [(2, "bad.csv", "empty file")]
    )

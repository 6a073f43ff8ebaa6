"""Tests for batch jobs and the CLI: outputs, idempotent reruns and recovery after failure."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from patronage.operators.quality import ValidationError
from patronage.operators.scoring import score_orders
from patronage.operators.snapshots import snapshot_scores, build_tier_periods
from patronage.plans import backfill, full_run
from patronage.plans.cleaning import clean_export, load_with_quarantine
from patronage.plans.history import TierHistory
from patronage.plans.refresh import ScoreStore
from patronage.plans.scoring import score_export
from patronage.plans.segmentation import segment_scores
from patronage.sources import schemas
from patronage.sources.keyed_table import KeyedTable
from tests.building import (
    AS_OF,
    DIRTY_ORDERS,
    HEADER,
    RAW_ORDERS_SCHEMA,
    TINY_ORDERS,
    create_df_from_csv,
    run_command,
    inject_failure,
)
from tests.comparing import assert_rows

SNAPSHOT_DATES = [date(2024, 2, 1), date(2024, 6, 15), AS_OF]
CHANGES_SCHEMA = f"change_id long, {schemas.ORDERS}, is_deleted boolean"


@pytest.fixture
def export(tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER + TINY_ORDERS)
    return str(tmp_path / "orders.csv")


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_cleaning_removes_only_outliers_and_strict_mode_writes_nothing(spark, tmp_path):
    input_path = tmp_path / "dirty.csv"
    output_path = str(tmp_path / "clean")
    input_path.write_text(HEADER + DIRTY_ORDERS)
    with pytest.raises(ValidationError):
        clean_export(spark, str(input_path), output_path, strict=True)
    assert not Path(output_path).exists()

    clean_export(spark, str(input_path), output_path, multiplier=1000)
    cleaned = clean_export(spark, str(input_path), output_path)
    assert_rows(cleaned.report, [(12, False, False, -112.5, 202.5, 1)])
    assert_rows(
        cleaned.orders,
        create_df_from_csv(
            spark, DIRTY_ORDERS.replace("N/A", ""), RAW_ORDERS_SCHEMA
        ).limit(11),
    )


def test_job_refuses_to_overwrite_input(spark, export, tmp_path):
    with pytest.raises(ValueError, match="would overwrite the input"):
        clean_export(spark, export, str(tmp_path))
    assert Path(export).exists()


def test_strict_load_quarantines_raw_values_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    paths = str(tmp_path / "orders"), str(tmp_path / "quarantine")
    load_with_quarantine(
        create_df_from_csv(spark, TINY_ORDERS + "x,,,,", RAW_ORDERS_SCHEMA), *paths
    )
    result = load_with_quarantine(
        create_df_from_csv(spark, DIRTY_ORDERS, RAW_ORDERS_SCHEMA), *paths
    )
    assert_rows(
        result.orders.select("order_id", "order_value"), [(1, 10), (9, 60), (12, 9000)]
    )
    assert result.quarantine.count() == 9
    invalid_values = result.quarantine.filter("failed_columns = 'order_value'").select(
        "order_value"
    )
    assert_rows(invalid_values, [("-5.00",), ("abc",), ("N/A",)])


def test_score_file_to_segments_with_diagnostics(spark, export, tmp_path):
    scores_path, segments_path, diagnostics_path = (
        str(tmp_path / name) for name in ("scores", "segments", "diagnostics")
    )
    scored = score_export(spark, export, scores_path, AS_OF)
    assert scored.valid_orders == 13
    with pytest.raises(ValueError, match="number of segment names"):
        segment_scores(spark, scores_path, segments_path, k=6)

    result = segment_scores(spark, scores_path, segments_path, diagnostics_path, k=3)
    assert_rows(result.segments.drop("cluster", "segment"), scored.scores)
    segments_by_spend = [
        row.segment for row in result.profile.orderBy(desc("avg_monetary")).collect()
    ]
    assert segments_by_spend == ["Champions", "Loyal Customers", "Potential Loyalists"]
    sweep = spark.read.csv(f"{diagnostics_path}/k_sweep", header=True)
    assert sweep.columns == ["k", "inertia", "silhouette"] and sweep.count() == 9
    assert (
        spark.read.csv(f"{diagnostics_path}/projection", header=True).dropna().count()
        == 7
    )


def test_failed_run_resumes_at_incomplete_stage_with_same_as_of_date(
    spark, export, tmp_path, monkeypatch
):
    baseline = run_command(
        spark, "run", export, tmp_path / "unbroken", "--as-of", AS_OF
    )
    run_dir = str(tmp_path / "stopped")
    inject_failure(monkeypatch, full_run, "score_export", after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        full_run.run_segmentation_pipeline(spark, export, run_dir, AS_OF)
    clean_files = list_part_files(f"{run_dir}/clean_orders")
    incomplete_stage_files = list_part_files(f"{run_dir}/scores")

    with pytest.raises(ValueError, match="belongs to a run"):
        full_run.run_segmentation_pipeline(spark, export, run_dir, date(2024, 7, 2))
    assert_rows(full_run.run_segmentation_pipeline(spark, export, run_dir), baseline)
    assert list_part_files(f"{run_dir}/clean_orders") == clean_files
    assert list_part_files(f"{run_dir}/scores") != incomplete_stage_files
    assert (
        spark.read.csv(f"{run_dir}/validation", header=True).first().outlier_count
        == "1"
    )


def test_resumed_run_reports_match_uninterrupted_run(
    spark, export, tmp_path, monkeypatch
):
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "stopped")
    run_command(spark, "run", export, baseline_dir, "--as-of", AS_OF, "--reports")
    inject_failure(monkeypatch, full_run, "tier_summary")
    with pytest.raises(RuntimeError, match="stopped"):
        full_run.run_segmentation_pipeline(
            spark, export, resumed_dir, AS_OF, reports=True
        )
    projection_files = list_part_files(f"{resumed_dir}/projection")
    full_run.run_segmentation_pipeline(spark, export, resumed_dir, reports=True)
    assert list_part_files(
        f"{resumed_dir}/projection"
    ) == projection_files and list_part_files(f"{resumed_dir}/segment_profile")
    assert_rows(
        *(
            full_run.read_reports(spark, run_dir).drop("centres")
            for run_dir in (resumed_dir, baseline_dir)
        )
    )


def test_cli_supports_text_ids_and_custom_segment_names(spark, tmp_path):
    input_path = tmp_path / "orders.csv"
    run_dir = tmp_path / "run"
    input_path.write_text(HEADER + TINY_ORDERS.rstrip().replace("\n", "\nC-"))
    run_command(
        spark,
        "run",
        input_path,
        run_dir,
        "--as-of",
        AS_OF,
        "--text-ids",
        "--single-line",
    )
    saved_segments = spark.read.csv(str(run_dir / "segments"), header=True)
    assert_rows(
        saved_segments.select("customer_id"), [(f"C-{i}",) for i in range(1, 8)]
    )

    options = ["--text-ids", "--k", 6, "--names", *"abcdef"]
    profile = run_command(
        spark, "segment", run_dir / "scores", tmp_path / "six", *options
    )
    assert_rows(profile.select("segment"), zip("abcdef"))


def test_cli_publish_overwrites_score_and_kpi_tables(spark, tmp_path):
    orders = create_df_from_csv(spark, TINY_ORDERS).withColumnRenamed(
        "customer_id", "buyer"
    )
    options = [
        "--bind",
        "customer_id=buyer",
        "--scores-table",
        "cli_scores",
        "--kpis-table",
        "cli_kpis",
    ]
    for max_buyer_id in (7, 3):
        orders.filter(col("buyer") <= max_buyer_id).createOrReplaceTempView(
            "cli_orders"
        )
        kpis = run_command(
            spark, "score-table", "cli_orders", tmp_path, "--as-of", AS_OF, *options
        )
        assert (
            sum(row.customer_count for row in kpis.collect())
            == spark.table("cli_scores").count()
            == max_buyer_id
        )


def test_cli_runs_query(spark, data_dir, tmp_path):
    assert (
        run_command(
            spark, "query", "format_report", data_dir, "--output", tmp_path / "report"
        ).count()
        == 5
    )
    assert list_part_files(tmp_path / "report")


def test_backfill_writes_missing_snapshots_and_overwrites_only_target_partitions(
    spark, tmp_path, monkeypatch
):
    orders = create_df_from_csv(spark, TINY_ORDERS)
    path = str(tmp_path)
    inject_failure(monkeypatch, backfill, "overwrite_partitions", call=2, after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.backfill_scores(orders, SNAPSHOT_DATES, path, per_pass=2)
    assert_rows(
        backfill.read_snapshots(spark, path).select("snapshot_date").distinct(),
        zip(SNAPSHOT_DATES[:2]),
    )

    assert backfill.backfill_scores(orders, SNAPSHOT_DATES, path) == [AS_OF]
    assert backfill.backfill_scores(orders, SNAPSHOT_DATES, path) == []
    latest_partition_files = list_part_files(f"{path}/snapshot_date={AS_OF}")

    # Customer 1 first ordered in June, so the February snapshot becomes empty.
    backfill.write_snapshots(orders.filter("customer_id = 1"), SNAPSHOT_DATES[:2], path)
    assert_rows(
        backfill.read_snapshots(spark, path).groupBy("snapshot_date").count(),
        [(SNAPSHOT_DATES[1], 1), (AS_OF, 7)],
    )
    assert list_part_files(f"{path}/snapshot_date={AS_OF}") == latest_partition_files


def test_incremental_snapshot_merge_matches_full_build(spark, tmp_path):
    orders = create_df_from_csv(spark, TINY_ORDERS + ",901,2024-01-20,700.00,completed")
    history = TierHistory(spark, str(tmp_path))
    for snapshot_date in (*SNAPSHOT_DATES, AS_OF):
        history.merge(orders, snapshot_date)
    assert_rows(
        history.read(), build_tier_periods(snapshot_scores(orders, SNAPSHOT_DATES))
    )


def test_refresh_reaggregates_only_affected_customers_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    orders = create_df_from_csv(spark, TINY_ORDERS)
    refresh_date = date(2024, 8, 1)
    changes = create_df_from_csv(
        spark,
        """
        1,,501,,,,true
        3,9,104,2024-06-30,400.00,completed,false
        2,2,104,2024-06-30,1.00,completed,false
        4,6,601,2024-06-21,60.00,returned,false
        5,7,,2024-07-21,60.00,completed,false
        """,
        CHANGES_SCHEMA,
    )
    store = ScoreStore(spark, str(tmp_path))
    store.build(orders, AS_OF)
    inject_failure(monkeypatch, KeyedTable, "upsert", after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        store.refresh(changes, refresh_date)
    for _ in range(2):
        store.refresh(changes, refresh_date)

    upserted_totals = store.totals.upserted(store.totals.version()).select(
        "customer_id", "frequency"
    )
    assert_rows(upserted_totals, [(1, 3), (9, 1), (5, None), (6, None)])
    updated_orders = create_df_from_csv(
        spark, TINY_ORDERS.replace("1,104", "9,104")
    ).filter("customer_id not in (5, 6)")
    scores = store.scores.read()
    assert_rows(
        scores.drop("previous_tier"),
        schemas.conform_to_schema(
            score_orders(updated_orders, refresh_date), schemas.TIERED_METRICS
        ),
    )
    previous_tiers = dict(scores.select("customer_id", "previous_tier").collect())
    assert (previous_tiers[1], previous_tiers[4], previous_tiers[9]) == (
        "Champions",
        "At-Risk",
        None,
    )


def test_same_day_and_later_refreshes_match_full_rescore(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    orders_csv = TINY_ORDERS
    store.build(create_df_from_csv(spark, orders_csv), AS_OF)
    for change_id, refresh_date in ((5, AS_OF), (6, AS_OF), (7, date(2024, 8, 1))):
        order = f"5,90{change_id},2024-06-30,1000.00,completed"
        orders_csv += f"{order}\n"
        store.refresh(
            create_df_from_csv(spark, f"{change_id},{order},false", CHANGES_SCHEMA),
            refresh_date,
        )
        rescored = schemas.conform_to_schema(
            score_orders(create_df_from_csv(spark, orders_csv), refresh_date),
            schemas.TIERED_METRICS,
        )
        assert_rows(store.scores.read().drop("previous_tier"), rescored)

    files_before_replay = list_part_files(tmp_path)
    store.refresh(
        create_df_from_csv(spark, f"4,,905,,,,true \n 7,{order},false", CHANGES_SCHEMA),
        refresh_date,
    )
    assert list_part_files(tmp_path) == files_before_replay

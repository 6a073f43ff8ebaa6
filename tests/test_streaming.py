"""Test that each streaming job matches its batch result regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from patronage.queries import inputs, streams
from patronage.sources import keyed_table, schemas
from patronage.sources.keyed_table import KeyedTable
from patronage.streaming import alerts, changes, ingest, spells, totals
from patronage.streaming.deliveries import for_each_batch, read_stream
from tests.building import create_df_from_csv, inject_failure
from tests.comparing import assert_matches_sql, assert_rows

AS_OF = inputs.SNAPSHOT_DAY


@pytest.fixture
def in_pieces(spark, awkward_dir, tmp_path, monkeypatch, configure):
    """Run a job on an unordered table in two micro-batches, failing once between an upsert and its checkpoint commit."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run_with_restart(table_name, schema, job, fail_at_upsert=1):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        source_dir = tmp_path / "source"
        source_dir.mkdir()
        for index, batch in enumerate(
            (arrow_table[: len(arrow_table) // 2], arrow_table[len(arrow_table) // 2 :])
        ):
            pq.write_table(batch, source_dir / f"{index}.parquet")
        stream_df = read_stream(spark, str(source_dir), schema, files_per_delivery=1)
        folder = str(tmp_path / "job")
        inject_failure(monkeypatch, KeyedTable, "upsert", fail_at_upsert, after=True)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(stream_df, folder)
        return job(stream_df, folder)

    return run_with_restart


def test_customer_metrics(in_pieces, awkward_dir):
    result_df = in_pieces(
        "shop_orders",
        schemas.LOADED_ORDERS,
        lambda *args: totals.maintain_customer_metrics(*args, AS_OF),
    )
    assert_matches_sql(result_df, streams.LIVE_METRICS_SQL, awkward_dir)


def test_daily_revenue(in_pieces, awkward_dir):
    result_df = in_pieces(
        "shop_orders",
        schemas.LOADED_ORDERS,
        totals.keep_daily_revenue,
        fail_at_upsert=2,
    )
    assert_matches_sql(result_df, streams.DAILY_REVENUE_SQL, awkward_dir)


def test_activity_spells(in_pieces, awkward_dir):
    result_df = in_pieces(
        "shop_orders",
        schemas.LOADED_ORDERS,
        lambda *args: spells.maintain_activity_spells(*args, AS_OF),
        2,
    )
    assert_matches_sql(result_df, streams.ACTIVITY_SPELLS_SQL, awkward_dir)


def test_segments_reuse_initial_model_after_restart(spark, in_pieces, awkward_dir):
    history_df = inputs.member_orders(spark, awkward_dir)
    centroids = inputs.load_active_centres(spark, awkward_dir)
    history_dfs = iter([history_df, history_df.limit(5)])

    def run_job(stream_df, folder):
        model = totals.load_or_create_model(
            next(history_dfs), inputs.HALF_YEAR_BEFORE, centroids, folder
        )
        return totals.maintain_segments(stream_df, model, folder, AS_OF)

    assert_matches_sql(
        in_pieces("member_orders", schemas.ORDERS_BY_DAY, run_job),
        streams.LIVE_SEGMENTS_SQL,
        awkward_dir,
    )


def test_alerts_reuse_initial_outlier_fences_after_restart(
    spark, in_pieces, awkward_dir
):
    history_df = inputs.shop_orders(spark, awkward_dir)
    history_dfs = iter([history_df, history_df.limit(5)])

    def run_job(stream_df, folder):
        return alerts.upsert_alerts(
            stream_df, alerts.get_or_create_fences(next(history_dfs), folder), folder
        )

    assert_matches_sql(
        in_pieces("order_changes", schemas.ORDER_CHANGES, run_job),
        streams.OUTLIER_ALERTS_SQL,
        awkward_dir,
    )


def test_latest_loads(in_pieces, awkward_dir):
    table = in_pieces("shop_orders", schemas.LOADED_ORDERS, changes.keep_latest_loads)
    assert_matches_sql(table.orders, streams.LATEST_LOADS_SQL, awkward_dir)
    assert_matches_sql(
        table.set_aside, "FROM shop_orders WHERE order_id IS NULL", awkward_dir
    )


def test_merge_changes_is_idempotent_on_replay(spark, in_pieces, awkward_dir, tmp_path):
    orders_df = inputs.shop_orders(spark, awkward_dir)
    table = in_pieces(
        "order_changes",
        schemas.ORDER_CHANGES,
        lambda *args: changes.merge_changes(orders_df, *args),
    )
    assert_matches_sql(table.orders, streams.MERGED_ORDERS_SQL, awkward_dir)
    assert_matches_sql(
        table.set_aside, "FROM order_changes WHERE order_id IS NULL", awkward_dir
    )

    pq.write_table(
        pq.read_table(tmp_path / "source/0.parquet"), tmp_path / "source/again.parquet"
    )
    feed = read_stream(spark, str(tmp_path / "source"), schemas.ORDER_CHANGES)
    replayed_table = changes.merge_changes(orders_df, feed, str(tmp_path / "job"))
    assert_matches_sql(replayed_table.orders, streams.MERGED_ORDERS_SQL, awkward_dir)


def test_live_totals(in_pieces, awkward_dir):
    result_df = in_pieces(
        "order_changes",
        schemas.ORDER_CHANGES,
        changes.keep_live_totals,
        fail_at_upsert=3,
    )
    assert_matches_sql(result_df, streams.LIVE_TOTALS_SQL, awkward_dir)


def test_validates_cycles_spanning_micro_batches(in_pieces, awkward_dir):
    store = in_pieces(
        "raw_orders", schemas.EXPORTED_ORDERS, ingest.validate_cycles, fail_at_upsert=2
    )
    reports_df = store.reports.read()
    assert_matches_sql(reports_df, streams.CYCLE_REPORTS_SQL, awkward_dir)
    assert_rows(
        store.clean_rows().groupBy("batch_id").count(),
        reports_df.select("batch_id", "clean_rows"),
    )


def test_rescores_after_each_micro_batch(in_pieces, awkward_dir):
    result_df = in_pieces(
        "raw_orders",
        schemas.EXPORTED_ORDERS,
        lambda *args: ingest.clean_and_rescore_stream(*args, AS_OF),
    )
    assert_matches_sql(result_df, streams.CYCLE_CLEANED_SCORES_SQL, awkward_dir)


def generate_orders(spark, batch_id, num_rows, schema):
    """Generate synthetic orders for new customers, all with the given batch ID."""
    id_cols = dict.fromkeys(
        ("change_id", "customer_id", "order_id", "order_value"),
        col("id") + 10_000 * batch_id,
    )
    date_cols = dict.fromkeys(
        ("order_date", "loaded_at", "changed_at", "arrived_at"), lit(AS_OF)
    )
    string_cols = dict.fromkeys(("order_status", "channel", "note"), lit("shipped"))
    metadata_cols = {"batch_id": lit(batch_id), "is_deleted": lit(False)}
    return schemas.conform_to_schema(
        spark.range(num_rows, numPartitions=1).withColumns(
            id_cols | date_cols | string_cols | metadata_cols
        ),
        schema,
    )


def merge_into_one_order(feed, folder):
    return changes.merge_changes(
        generate_orders(feed.sparkSession, 0, 1, schemas.LOADED_ORDERS), feed, folder
    )


JOBS = {
    "validation": (schemas.EXPORTED_ORDERS, ingest.validate_cycles),
    "live totals": (schemas.ORDER_CHANGES, changes.keep_live_totals),
    "spells": (
        schemas.ORDERS,
        lambda *args: spells.maintain_activity_spells(*args, AS_OF),
    ),
    "merge": (schemas.ORDER_CHANGES, merge_into_one_order),
}


@pytest.mark.parametrize("name", JOBS)
def test_small_micro_batch_avoids_full_history_scan(
    spark, tmp_path, monkeypatch, configure, events, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(keyed_table, "PART_ROWS", 100)
    (schema, job), source_dir = JOBS[name], str(tmp_path / "source")
    for batch_id, num_rows in enumerate([3_000] + [1] * 9, start=1):
        generate_orders(spark, batch_id, num_rows, schema).write.mode("append").parquet(
            source_dir
        )
    job(
        read_stream(spark, source_dir, schema, files_per_delivery=1),
        str(tmp_path / "job"),
    )
    rows_scanned = events.scanned_rows_by_delivery()
    assert (
        len(rows_scanned) == 10
        and max(rows_scanned[batch] for batch in range(1, 10)) < 500
    )


def test_restart_fails_when_checkpoint_is_missing(spark, awkward_dir, tmp_path):
    stream_df = read_stream(
        spark, f"{awkward_dir}/shop_orders.parquet", schemas.LOADED_ORDERS
    )
    for_each_batch(stream_df, str(tmp_path / "job"), lambda batch_df, version: None)
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "partial-copy",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(RuntimeError, match="lost its progress"):
        for_each_batch(
            stream_df, str(tmp_path / "partial-copy"), lambda batch_df, version: None
        )


def test_late_arriving_order_merges_two_activity_spells(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    folder = str(tmp_path / "job")

    def append_and_process(csv_text):
        create_df_from_csv(spark, csv_text).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        return spells.maintain_activity_spells(
            read_stream(spark, source_dir, schemas.ORDERS), folder, date(2025, 6, 29)
        )

    start_date = date(2025, 1, 1)
    ninety_days_later = date(2025, 4, 1)
    separate_spells = [
        (1, start_date, start_date, 1, 5, False, True),
        (1, ninety_days_later, ninety_days_later, 1, 0, True, False),
    ]
    assert_rows(
        append_and_process("1,1,2025-01-01,5,shipped \n 1,2,2025-04-01,,shipped"),
        separate_spells,
    )
    assert_rows(
        append_and_process("1,3,2025-01-02,2,shipped"),
        [(1, start_date, ninety_days_later, 3, 7, False, False)],
    )

"""Scalability tests: skew handling, single-pass scans with column pruning, and deterministic results after stage retries."""

import threading
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, floor, lit, when

from patronage.operators import (
    activity,
    audits,
    changes,
    gaps,
    ordering,
    outliers,
    quality,
    scoring,
    snapshots,
    spells,
)
from patronage.operators.lookup import lookup
from patronage.queries import inputs, reports, scores
from patronage.sources import schemas
from patronage.sources.tables import save_parquet
from tests.comparing import assert_matches_sql
from tests.event_log import walk_plan_nodes

ROW_COUNT = 60_000
AS_OF = date(2025, 7, 1)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return skewed orders: a third are duplicates of one order, a third belong to one customer, and the rest tie on frequency."""
    order_id = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    order_date = date_sub(lit(AS_OF), (order_id % 400).cast("int"))
    orders = spark.range(ROW_COUNT).withColumns(
        {
            "customer_id": when(order_id % 3 == 1, 7).otherwise(order_id),
            "order_id": order_id,
            "order_date": order_date,
            "order_value": order_id % 997,
            "order_status": lit("completed"),
            "channel": lit("web"),
            "loaded_at": order_date,
        }
    )
    return save_parquet(
        schemas.conform_to_schema(orders, schemas.LOADED_ORDERS),
        str(tmp_path_factory.mktemp("skewed")),
    )


def materialize(df):
    df.write.format("noop").mode("overwrite").save()


OPERATORS = {
    "score table": lambda orders: scoring.score_table(orders, AS_OF),
    "scores of one large channel": lambda orders: scoring.score_orders(
        orders, AS_OF, by=["channel"]
    ),
    "order gaps": gaps.order_gaps,
    "trailing metrics": gaps.trailing_metrics,
    "overdue customers": lambda orders: gaps.find_overdue_customers(orders, AS_OF),
    "spells": lambda orders: spells.merge_spells(spells.build_daily_spells(orders)),
    "cohorts": activity.cohort_retention,
    "fences of one large channel": lambda orders: outliers.iqr_fences(
        orders, "order_id", by=["channel"]
    ),
    "repeated order ids": audits.repeated_order_ids,
    "latest loads": changes.latest_loads,
}


@pytest.fixture
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 1000)


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_keys_do_not_skew_partitions(skewed, small_tasks, events, name):
    materialize(OPERATORS[name](skewed))
    assert (
        0
        < max(
            count
            for task_counts in events.shuffled_rows().values()
            for count in task_counts
        )
        < ROW_COUNT / 6
    )


def test_narrow_value_range_does_not_skew_partitions(spark, small_tasks, events):
    amounts = spark.range(400_000).select(
        (5_000_000 + col("id").cast("decimal(9,0)") / 100).alias("order_value")
    )
    fences = outliers.iqr_fences(amounts).first()
    assert (fences.q1, fences.q3) == (Decimal("5000999.9975"), Decimal("5002999.9925"))
    assert (
        max(
            count
            for task_counts in events.shuffled_rows().values()
            for count in task_counts
        )
        < 400_000 / 6
    )


def test_ranking_with_many_ties_does_not_skew_partitions(spark, small_tasks, events):
    customers = spark.range(ROW_COUNT).withColumn(
        "spend", when(col("id") % 2 == 0, 1000).otherwise(col("id"))
    )
    ranked = ordering.with_descending_rank(customers, "spend")
    higher_spend_count = floor((ROW_COUNT - col("spend")) / 2) + when(
        col("spend") < 1000, ROW_COUNT // 2
    ).otherwise(0)
    assert ranked.filter(col("rank") == higher_spend_count + 1).count() == ROW_COUNT
    assert (
        max(
            count
            for task_counts in events.shuffled_rows().values()
            for count in task_counts
        )
        < ROW_COUNT / 6
    )


def test_null_join_keys_do_not_skew_lookup(spark, as_if_large, events):
    df = spark.range(ROW_COUNT).withColumn("key", when(col("id") % 2 == 0, col("id")))
    joined = lookup(df, spark.range(10).selectExpr("id AS key", "1 AS fact"), ["key"])
    assert tuple(joined.agg(F.count("*"), F.sum("fact")).first()) == (ROW_COUNT, 5)
    assert (
        max(
            count
            for task_counts in events.shuffled_rows().values()
            for count in task_counts
        )
        < ROW_COUNT / 6
    )


@pytest.mark.parametrize(
    "join",
    [
        gaps.trailing_metrics,
        lambda orders: lookup(orders, orders.groupBy("order_id").count(), ["order_id"]),
    ],
)
def test_order_joins_support_aqe_skew_optimization(
    skewed, as_if_large, configure, events, join
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    materialize(join(skewed))
    assert any(
        "skew=true" in node["nodeName"] for node in walk_plan_nodes(*events.replanned())
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda orders: scoring.score_table(orders, AS_OF),
        lambda orders: snapshots.snapshot_scores(orders, inputs.MONTHLY_SNAPSHOT_DAYS),
        outliers.iqr_fences,
        quality.validation_report,
        gaps.order_gaps,
        gaps.trailing_metrics,
    ],
    ids=[
        "score table",
        "a year of snapshots",
        "fences",
        "validation",
        "order gaps",
        "trailing metrics",
    ],
)
def test_orders_are_scanned_once_with_column_pruning(skewed, events, job):
    materialize(job(skewed))
    assert events.scanned_rows() == ROW_COUNT
    read_schemas = [
        node["metadata"]["ReadSchema"]
        for node in walk_plan_nodes(*events.plans())
        if "ReadSchema" in node["metadata"]
    ]
    assert read_schemas and not any(
        "loaded_at" in schema or "channel" in schema for schema in read_schemas
    )


@contextmanager
def losing_shuffle_output(spark, times=20):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def unregister_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(0.2):
                spark_env.mapOutputTracker().removeOutputsOnHost(
                    spark_env.blockManager().blockManagerId().host()
                )

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query, statement",
    [
        (scores.decile_scores, scores.DECILE_SCORES_SQL),
        (reports.tier_revenue_cube, reports.REVENUE_CUBE_SQL),
    ],
    ids=["positions", "scores and cube"],
)
def test_recomputed_stages_are_deterministic(
    spark, awkward_dir, as_if_large, events, query, statement
):
    for _ in range(10):
        with losing_shuffle_output(spark):
            assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
        if events.failed_fetches():
            return
    pytest.fail("no loss hit a running job")

"""Tests that change sets too large to broadcast do not shuffle or rewrite unchanged rows. All orders are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from patronage.operators import key_filter
from patronage.operators.changes import recompute_customer_totals
from patronage.operators.lookup import sparse_lookup
from patronage.operators.scoring import score_orders
from patronage.plans.refresh import ScoreStore
from patronage.sources import keyed_table, schemas
from patronage.sources.keyed_table import KeyedTable
from patronage.streaming.changes import merge_changes
from patronage.streaming.deliveries import read_stream
from tests.building import AS_OF, create_df
from tests.comparing import assert_rows

ORDERS, CHANGES, CUSTOMERS = 20_000, 100, 200


@pytest.fixture
def large_tables(as_if_large, monkeypatch, configure):
    monkeypatch.setattr(keyed_table, "PART_ROWS", ORDERS // 4)
    configure({"spark.sql.shuffle.partitions": "2"})


def orders(spark, start, stop, order_value, schema=schemas.LOADED_ORDERS):
    id_columns = {
        "change_id": col("id"),
        "order_id": col("id"),
        "customer_id": col("id") % CUSTOMERS,
    }
    date_columns = dict.fromkeys(
        ("order_date", "loaded_at", "changed_at", "arrived_at"), lit(AS_OF)
    )
    constants = {
        "order_value": order_value,
        "order_status": "shipped",
        "channel": "web",
        "is_deleted": False,
    }
    columns = (
        id_columns
        | date_columns
        | {name: lit(constant) for name, constant in constants.items()}
    )
    return schemas.conform_to_schema(
        spark.range(start, stop, numPartitions=2).withColumns(columns), schema
    )


def count_shuffled_rows(events):
    return sum(map(sum, events.shuffled_rows().values()))


@pytest.mark.parametrize("max_blocks", [1, key_filter.MAX_BLOCKS])
def test_sparse_lookup_is_exact_regardless_of_filter_saturation(
    spark, large_tables, monkeypatch, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    keys = [
        (first, second)
        for first in (None, *range(-1000, 1000))
        for second in (None, "a")
    ]
    facts_by_key = {key: i for i, key in enumerate(keys) if i % 3 == 0}
    input_df = create_df(spark, keys * 2, "first int, second string")
    lookup_df = create_df(
        spark,
        [(*key, fact) for key, fact in facts_by_key.items()],
        "first long, second string, fact int",
    )
    assert_rows(
        sparse_lookup(input_df, lookup_df, ["first", "second"]),
        [(*key, facts_by_key.get(key)) for key in keys * 2],
    )


def test_merge_does_not_shuffle_or_rewrite_unchanged_orders(
    spark, tmp_path, large_tables, events
):
    orders(spark, 0, CHANGES, 2, schemas.ORDER_CHANGES).write.parquet(
        str(tmp_path / "feed")
    )
    change_feed = read_stream(spark, str(tmp_path / "feed"), schemas.ORDER_CHANGES)
    merged = merge_changes(
        orders(spark, 0, ORDERS, 1), change_feed, str(tmp_path / "job")
    )
    assert_rows(
        merged.orders,
        orders(spark, 0, CHANGES, 2).union(orders(spark, CHANGES, ORDERS, 1)),
    )
    assert count_shuffled_rows(events) < ORDERS / 10
    assert events.written_rows() == ORDERS + 2 * CHANGES


def test_replaced_table_is_partitioned_on_first_compaction(
    spark, tmp_path, large_tables
):
    table = KeyedTable(
        spark, str(tmp_path), schemas.LOADED_ORDERS, ["order_id"], compact_after=2
    )
    table.replace(orders(spark, 0, ORDERS, 1), 0)
    table.upsert(orders(spark, 0, 2, 2), 1)
    assert not table.superseded_folders()
    table.upsert(orders(spark, 0, 1, 3), 2)
    assert len(list(tmp_path.glob("*2-full/_part=*"))) == 4
    assert_rows(
        table.read().groupBy("order_value").count(), [(1, ORDERS - 2), (2, 1), (3, 1)]
    )


def test_refresh_does_not_shuffle_or_rewrite_unchanged_orders(
    spark, tmp_path, large_tables, request
):
    # Half of the orders belong to affected customers. Use enough orders to outweigh the rows shuffled by scoring.
    store = ScoreStore(spark, str(tmp_path))
    order_count = 5 * ORDERS
    store.build(orders(spark, 0, order_count, 1), AS_OF)
    events = request.getfixturevalue("events")
    store.refresh(orders(spark, 0, CHANGES, 2, schemas.ORDER_CHANGES), AS_OF)
    assert count_shuffled_rows(events) < order_count / 10
    assert events.written_rows() < order_count / 100
    rescored_df = score_orders(
        orders(spark, 0, CHANGES, 2).union(orders(spark, CHANGES, order_count, 1)),
        AS_OF,
    )
    assert_rows(
        store.scores.read().drop("previous_tier"),
        schemas.conform_to_schema(rescored_df, schemas.TIERED_METRICS),
    )


def test_saturated_filter_false_positives_are_not_matched_or_recomputed(
    spark, tmp_path, large_tables, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", 1)
    table = KeyedTable(
        spark, str(tmp_path), schemas.ORDERS, ["customer_id", "order_id"]
    )
    table.replace(
        orders(spark, 0, 2 * CUSTOMERS, 1).withColumn(
            "customer_id", nullif("customer_id", lit(0))
        ),
        0,
    )
    existing_ids = [None, 7]
    missing_ids = range(-2000, 0)
    keys_df = create_df(
        spark,
        [
            (customer_id,)
            for customer_id in (*existing_ids, *existing_ids, *missing_ids)
        ],
        "customer_id long",
    )
    assert_rows(
        table.matching(keys_df).select("order_id"),
        [(0,), (7,), (CUSTOMERS,), (CUSTOMERS + 7,)],
    )
    sales_df = table.matching(keys_df, exact=False)
    assert sales_df.count() > 4
    totals_df = recompute_customer_totals(sales_df, keys_df).select(
        "customer_id", "frequency"
    )
    assert_rows(
        totals_df,
        [(customer_id, 2) for customer_id in existing_ids]
        + [(customer_id, None) for customer_id in missing_ids],
    )

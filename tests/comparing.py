"""Assertions for query results, compared as multisets of rows, and for physical plans."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.event_log import EventLog, walk_plan_nodes

Rows = DataFrame | Iterable[Sequence[object]]

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: Sequence[object]) -> tuple[list[str], list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    normalized = [
        str(Decimal(v).normalize() if isinstance(v, int | Decimal) else v)
        for v in non_floats
    ]
    return normalized, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, counting duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``query`` run in DuckDB."""
    with connect(data_dir) as connection:
        columns = connection.execute(f"DESCRIBE {query}").fetchall()
        assert result.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in columns
        ]
        assert_rows(result, connection.execute(query).fetchall())


def assert_scalable_plans(events: EventLog) -> None:
    """Assert that no plan uses a Cartesian product, a broadcast nested loop join or a row-at-a-time Python UDF.

    Also fail if a file scan is shuffled into a single partition without being aggregated first.
    """
    for node in walk_plan_nodes(*events.plans()):
        assert node["nodeName"] not in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if node["simpleString"].startswith("Exchange SinglePartition"):
            subtree_names = [child["nodeName"] for child in walk_plan_nodes(node)]
            reads_files = any(
                name.startswith(("Scan parquet", "Scan csv")) for name in subtree_names
            )
            assert not reads_files or any(
                name.endswith("Aggregate") for name in subtree_names
            ), subtree_names

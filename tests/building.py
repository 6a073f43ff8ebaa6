"""Small handwritten test inputs and helpers. All orders are synthetic, and the dirty ones are malformed on purpose."""

import csv
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage import cli
from patronage.sources import schemas

AS_OF = date(2024, 7, 1)

# Seven scored customers covering all five tiers, same-day orders and ties. Customer 8 has no valid order.
TINY_ORDERS = """
1,101,2024-06-01,200.00,completed
1,102,2024-06-11,300.00,completed
1,103,2024-06-11,100.00,shipped
1,104,2024-06-30,400.00,processing
2,201,2024-01-01,250.00,completed
2,202,2024-01-31,250.00,completed
2,203,2024-03-02,300.00,completed
3,301,2024-06-26,40.50,shipped
3,302,2024-06-29,900.00,cancelled
4,401,2024-01-12,150.00,completed
4,402,2024-02-01,150.25,completed
5,501,2023-12-01,20.00,completed
6,601,2024-06-21,60.00,completed
7,701,2024-06-01,60.00,completed
8,801,2024-05-05,5000.00,returned
"""

# One missing field per column, one bad date, one negative and one non-numeric value, unusual statuses, one outlier.
DIRTY_ORDERS = """
1,1,2024-01-01,10.00,completed
,2,2024-01-02,20.00,completed
2,,2024-01-03,30.00,shipped
2,4,,40.00,shipped
3,5,2024-02-30,50.00,processing
3,6,2024-01-06,-5.00,completed
4,7,2024-01-07,abc,completed
4,8,2024-01-08,N/A,completed
5,9,2024-01-09,60.00,Cancelled
5,10,2024-01-10,70.00,pending
6,11,2024-01-11,80.00,
6,12,2024-01-12,9000.00,completed
"""

HEADER = ",".join(schemas.REQUIRED_COLUMNS)
RAW_ORDERS_SCHEMA = ", ".join(f"{name} string" for name in schemas.REQUIRED_COLUMNS)


def create_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from Python tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def create_df_from_csv(spark, csv_text: str, schema: str = schemas.ORDERS) -> DataFrame:
    """Create a DataFrame from CSV text, treating empty fields as null."""
    rows = [
        [field or None for field in row]
        for row in csv.reader(map(str.strip, csv_text.strip().splitlines()))
    ]
    string_schema = ", ".join(
        f"{name} string" for name in StructType.fromDDL(schema).names
    )
    return schemas.conform_to_schema(create_df(spark, rows, string_schema), schema)


def evaluate_column_function(spark, function, rows, schema: str) -> list:
    """Apply a column function to each row and return the results in input order."""
    df = create_df(spark, rows, schema)
    return [
        row[0]
        for row in df.select(function(*[df[name] for name in df.columns])).collect()
    ]


def run_command(spark, *argv) -> DataFrame:
    """Run a CLI subcommand and return its result."""
    args = cli.build_parser().parse_args([str(argument) for argument in argv])
    return args.job(spark, args)


def inject_failure(
    monkeypatch, target, name: str, call: int = 1, after: bool = False
) -> None:
    """Simulate a job crash by patching a function to raise on the given call, before or after the original runs."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(target, name, failing_wrapper)

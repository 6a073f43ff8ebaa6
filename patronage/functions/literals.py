"""Literals of nested types, which ``lit`` cannot express."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructType


def row_literal(df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct literal with the same schema; null if the DataFrame is empty."""
    options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    (row_json,) = df.select(to_json(struct("*"), options)).first() or [None]
    return from_json(
        lit(row_json).cast("string"), df.schema, {**options, "mode": "FAILFAST"}
    )


def json_literal(value: object, data_type: str) -> Column:
    """Build one literal from nested lists and dicts of numbers and strings, avoiding an expression node per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings. Unlike ``createDataFrame``, it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.tvf.inline(json_literal(records, ArrayType(row_type).simpleString()))

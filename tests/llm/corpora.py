"""Helpers for building synthetic text and test DataFrames."""

import random
import string

import pyarrow.parquet as pq


def generate_sentence(seed, num_words):
    """Generate a sentence of ``num_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(num_words)
        )
        + "."
    )


def replace_words(text, *positions, word="changed"):
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*names, "dotted.name"))
    )


def read_table_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_no_shuffle_or_python_udf(df):
    """Assert that the physical plan contains no exchanges or Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Exchange", "EvalPython", "InArrow", "InPandas")
    )

"""Deterministic uniform sampling that depends only on the seed and customer ids, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from patronage.operators.lookup import lookup


def sample_customers(
    customers: DataFrame, sample_size: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``sample_size`` customers per group and add the exact ``group_size``.

    Selects the customers with the lowest seeded id hashes. Each task emits at most ``sample_size`` rows per group.
    ``customers`` is read twice.
    """
    id_hash = xxhash64(lit(seed).cast("long"), "customer_id")
    if by:
        hash_rank = row_number().over(
            Window.partitionBy(*by).orderBy(id_hash, "customer_id")
        )
        sample_df = (
            customers.withColumn("_draw", hash_rank)
            .filter(col("_draw") <= sample_size)
            .drop("_draw")
        )
    else:
        sample_df = customers.orderBy(id_hash, "customer_id").limit(sample_size)
    return lookup(
        sample_df, customers.groupBy(*by).agg(count("*").alias("group_size")), by
    )

"""Cluster count selection: compute the data for the elbow and silhouette charts and choose ``k`` from it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    try_divide,
)

from patronage.clustering.kmeans import SEED, KMeansFit
from patronage.clustering.silhouette import sampled_silhouettes
from patronage.functions.literals import create_literal_df

CANDIDATE_COUNTS = range(2, 11)


def build_sweep_table(
    customers: DataFrame, fits: Mapping[int, KMeansFit], seed: int = SEED
) -> DataFrame:
    """Return one row per ``k`` with ``inertia`` over all customers, sampled mean ``silhouette`` and ``centres``."""
    sample_df = sampled_silhouettes(
        customers, [fit.centres() for fit in fits.values()], seed=seed
    )
    mean_scores = sample_df.agg(
        *[avg(col("silhouettes")[i]) for i in range(len(fits))]
    ).first()
    rows = [
        (k, fit.inertia, score, fit.points.tolist())
        for (k, fit), score in zip(fits.items(), mean_scores)
    ]
    schema = "k int, inertia double, silhouette double, centres array<array<double>>"
    return create_literal_df(customers.sparkSession, rows, schema)


def choose_cluster_count(sweep_df: DataFrame) -> DataFrame:
    """Score each ``k`` in a sweep and flag the best as ``chosen``.

    ``elbow`` is the distance of the inertia curve below the line joining its endpoints, with both axes min-max scaled
    (Kneedle; Satopaa et al., 2011). The silhouette alone nearly always favours two clusters and the elbow alone ignores
    cluster separation, so ``merit`` is their product. Ties are broken by higher silhouette, then by smaller ``k``.
    """
    global_window = Window.partitionBy()

    def min_max_scale(name: str) -> Column:
        min_value = F.min(name).over(global_window)
        max_value = F.max(name).over(global_window)
        return try_divide(col(name) - min_value, max_value - min_value)

    rank_window = Window.orderBy(
        desc_nulls_last("merit"), desc_nulls_last("silhouette"), "k"
    )
    return (
        sweep_df.select("k", "inertia", "silhouette")
        .withColumn(
            "elbow",
            greatest(1 - min_max_scale("k") - min_max_scale("inertia"), lit(0.0)),
        )
        .withColumn("merit", col("elbow") * col("silhouette"))
        .withColumn("chosen", row_number().over(rank_window) == 1)
        .orderBy("k")
    )

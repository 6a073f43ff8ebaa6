"""Principal component analysis (PCA) for plotting customers in two dimensions.

Spark computes the covariance matrix in a single aggregation. Only that 3 x 3 matrix is decomposed on the driver,
and the projection uses native column arithmetic.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    lit,
    row_number,
    try_divide,
)

from patronage.clustering.scaling import FEATURES
from patronage.functions.literals import create_literal_df
from patronage.sources.storage import materialize

LOADINGS = ("recency_loading", "frequency_loading", "monetary_loading")


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """Unit eigenvectors of the feature covariance matrix as rows of ``loadings``, by descending ``variances``."""

    loadings: np.ndarray
    variances: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``component`` (1-based) with its loadings, variance and explained variance ratio."""
        rows = zip(
            range(1, len(self.variances) + 1),
            *self.loadings.T.tolist(),
            self.variances.tolist(),
        )
        schema = ", ".join(
            ["component int", *[f"{name} double" for name in (*LOADINGS, "variance")]]
        )
        variance_share = try_divide("variance", lit(float(self.variances.sum())))
        return create_literal_df(spark, rows, schema).withColumn(
            "variance_share", variance_share
        )


def principal_components(customers: DataFrame) -> PrincipalComponents:
    """Compute the principal components, each signed so its largest-magnitude loading (first on ties) is positive."""
    covar_exprs = [
        coalesce(covar_pop(row, column), lit(0.0))
        for row in FEATURES
        for column in FEATURES
    ]
    covariance = np.reshape(
        customers.agg(array(*covar_exprs)).first()[0], (len(FEATURES), len(FEATURES))
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    loadings = eigenvectors.T[::-1]
    magnitudes = np.abs(loadings)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12, axis=1
    )
    signs = np.sign(loadings[np.arange(len(loadings)), max_indices])
    return PrincipalComponents(
        loadings * signs[:, None], np.maximum(variances[::-1], 0)
    )


def with_pca_projection(customers: DataFrame) -> DataFrame:
    """Add ``pc1`` and ``pc2``, the z-scores projected onto the first two components. ``customers`` is read twice."""
    loadings = principal_components(customers).loadings.tolist()
    return customers.withColumns(
        {
            name: sum(
                (col(feature) * weight for feature, weight in zip(FEATURES, component)),
                lit(0.0),
            )
            for name, component in zip(("pc1", "pc2"), loadings)
        }
    )


def build_legend(segments: DataFrame) -> DataFrame:
    """Return the distinct segment names with a 1-based alphabetical ``legend_position``."""
    segment_names = segments.select("segment").distinct()
    return segment_names.withColumn(
        "legend_position", row_number().over(Window.orderBy("segment"))
    )


def build_scatter_grid(projected_df: DataFrame, cells_per_unit: int = 4) -> DataFrame:
    """Count customers per segment and square grid cell of the projection, giving a result small enough to plot."""
    cell_counts = materialize(
        projected_df.groupBy(
            "segment",
            floor(col("pc1") * cells_per_unit).alias("cell_x"),
            floor(col("pc2") * cells_per_unit).alias("cell_y"),
        ).agg(count("*").alias("customers"))
    )
    # The legend has only one row per segment, so it is safe to broadcast.
    return cell_counts.join(broadcast(build_legend(cell_counts)), "segment")

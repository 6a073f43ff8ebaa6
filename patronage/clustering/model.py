"""A persistable segmentation model, so that new customers are scored with the same scaler and centres."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from patronage.clustering.centres import Centres, assign_segments
from patronage.clustering.kmeans import (
    CLUSTER_COUNT,
    FitSettings,
    fit_kmeans,
    validate_segment_names,
)
from patronage.clustering.scaling import FEATURES, apply_scaler, fit_scaler
from patronage.functions.literals import json_literal, create_literal_df
from patronage.functions.scores import TIER_NAMES
from patronage.sources.storage import is_complete, materialize, write_with_marker


@dataclass(frozen=True)
class SegmentModel:
    """Scaler statistics (means and standard deviations) and named cluster centres in the scaled feature space."""

    scaler: dict[str, float | None]
    centres: Centres

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        k: int = CLUSTER_COUNT,
        settings: FitSettings = FitSettings(),
    ) -> "SegmentModel":
        """Fit the scaler and cluster centres on a DataFrame of customer metrics."""
        validate_segment_names(k, TIER_NAMES)
        customers = materialize(customers)
        scaler = fit_scaler(customers).first().asDict()
        points = fit_kmeans(
            _scale_features(customers, scaler), k, settings=settings
        ).points
        return cls(scaler, Centres.named_by_spend(range(len(points)), points))

    @classmethod
    def around(cls, centres: Centres, customers: DataFrame) -> "SegmentModel":
        """Build a model from existing centres, fitting only the scaler."""
        return cls(fit_scaler(customers).first().asDict(), centres)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add features, ``cluster``, ``segment`` and ``distance`` to batch or streaming customer metrics."""
        return assign_segments(_scale_features(customers, self.scaler), self.centres)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with the model as a single Parquet row, which keeps the scaler and centres in sync."""
        centre_columns = {
            "clusters": json_literal(self.centres.ids, "array<bigint>"),
            "points": json_literal(
                self.centres.points.tolist(), "array<array<double>>"
            ),
            "segments": json_literal(self.centres.segments, "array<string>"),
        }
        model_df = (
            _create_scaler_df(spark, self.scaler)
            .select(struct("*").alias("scaler"))
            .withColumns(centre_columns)
        )
        write_with_marker(model_df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a saved model from ``path``."""
        if not is_complete(spark, path):
            raise FileNotFoundError(f"no complete model at {path}")
        row = spark.read.parquet(path).first()
        points = np.array(row.points, float).reshape(-1, len(FEATURES))
        return cls(
            row.scaler.asDict(),
            Centres(tuple(row.clusters), points, tuple(row.segments)),
        )


def _create_scaler_df(
    spark: SparkSession, scaler: dict[str, float | None]
) -> DataFrame:
    return create_literal_df(
        spark, [list(scaler.values())], ", ".join(f"{name} double" for name in scaler)
    )


def _scale_features(customers: DataFrame, scaler: dict[str, float | None]) -> DataFrame:
    return apply_scaler(customers, _create_scaler_df(customers.sparkSession, scaler))

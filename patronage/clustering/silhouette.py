"""Silhouette scores (Rousseeuw, 1987): how much closer a customer is to their own cluster than to the next nearest.

MLlib's evaluator uses squared distances, which inflates the scores. Using Euclidean distances is quadratic in the
number of customers, so scores are computed on a fixed-size sample. Each task multiplies a block of the distance
matrix by the cluster membership matrix, so customer pairs are never materialized as rows.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnan, pandas_udf, struct, transform, when

from patronage.clustering.arrays import silhouettes
from patronage.clustering.centres import Centres
from patronage.clustering.kmeans import SEED
from patronage.clustering.sampling import sample_customers
from patronage.clustering.scaling import FEATURES
from patronage.sources.storage import materialize

SAMPLE_SIZE = 5_000

_ROWS_PER_TASK = 500


def sampled_silhouettes(
    customers: DataFrame,
    models: Sequence[Centres],
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``sample_size`` customers and add a ``silhouettes`` array with one score per model.

    The score is 0 for a customer in a singleton cluster, and null if the sample contains only one cluster.
    """
    sample_df = materialize(
        sample_customers(customers.select("customer_id", *FEATURES), sample_size, seed)
    )
    sample_points = np.array(sample_df.select(*FEATURES).take(sample_size))
    centres = [model.points for model in models]

    @pandas_udf("array<double>")
    def compute_silhouettes(features: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list(silhouettes(centres, features.to_numpy(float), sample_points))
        )

    scores = transform(
        compute_silhouettes(struct(*FEATURES)), lambda score: when(~isnan(score), score)
    )
    return sample_df.repartition(sample_size // _ROWS_PER_TASK + 1).select(
        "customer_id", *FEATURES, scores.alias("silhouettes")
    )

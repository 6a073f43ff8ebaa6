"""Stability of customer segment assignments across models."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    col,
    get,
    pandas_udf,
    size,
    struct,
    transform,
    zip_with,
)

from patronage.clustering.arrays import find_nearest_centre_per_model
from patronage.clustering.centres import Centres
from patronage.clustering.scaling import FEATURES
from patronage.functions.literals import json_literal


def segment_agreement(customers: DataFrame, models: Sequence[Centres]) -> DataFrame:
    """Return each customer's ``segments`` across models, their mode (ties broken alphabetically) and its count."""
    centres = [model.points for model in models]

    # Use a UDF: native expressions for the distances to all centres generate a method too large for the JVM to compile.
    @pandas_udf("array<int>")
    def find_nearest_centres(features: pd.DataFrame) -> pd.Series:
        return pd.Series(
            find_nearest_centre_per_model(centres, features.to_numpy(float)).tolist()
        )

    def count_disagreements(segment: Column) -> Column:
        return struct(
            size(array_remove("segments", segment)).alias("dissent"),
            segment.alias("name"),
        )

    names_by_model = json_literal(
        [model.segments for model in models], "array<array<string>>"
    )
    segments = zip_with(
        names_by_model,
        find_nearest_centres(struct(*FEATURES)),
        lambda names, i: get(names, i),
    )
    mode = col("_winner")
    return (
        customers.select("customer_id", segments.alias("segments"))
        .withColumn(
            "_winner",
            array_min(transform(array_distinct("segments"), count_disagreements)),
        )
        .withColumns(
            {"modal_segment": mode["name"], "agreement": len(models) - mode["dissent"]}
        )
        .drop("_winner")
    )

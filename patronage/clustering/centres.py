"""Named cluster centres, and assigning customers to the nearest."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    sqrt,
)

from patronage.clustering.scaling import FEATURES
from patronage.functions.literals import json_literal
from patronage.functions.scores import TIER_NAMES

COORDINATES = ("recency_coord", "frequency_coord", "monetary_coord")

# Centres become constants of a query, so a table with more than this is refused.
MAX_CENTRES = 10_000


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres by ascending id, each with a segment name and one row of ``points``."""

    ids: tuple[int, ...]
    points: np.ndarray
    segments: tuple[str, ...]

    @classmethod
    def named_by_spend(
        cls,
        ids: Sequence[int],
        points: np.ndarray,
        spend: Sequence[float] | None = None,
        names: Sequence[str] = TIER_NAMES,
    ) -> "Centres":
        """Hand out ``names`` by descending spend, the last coordinate unless given. Ties go to the lower id.

        Centres beyond the number of names all get the last name.
        """
        spend = points[:, -1] if spend is None else np.asarray(spend)
        places = np.argsort(np.argsort(-spend, kind="stable"))
        return cls(
            tuple(ids),
            points,
            tuple(names[min(place, len(names) - 1)] for place in places),
        )

    def flat_points(self) -> Column:
        """All coordinates as one constant array, centre after centre."""
        return json_literal(self.points.ravel().tolist(), "array<double>")


def centre_sets(table: DataFrame) -> dict[str, Centres]:
    """The centres of each ``set_name`` in a table of ``centre_id`` and z-score coordinates, named by spend."""
    rows = table.select("centre_id", "set_name", *COORDINATES).take(MAX_CENTRES + 1)
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} centres")
    sets = defaultdict(dict)
    for centre_id, name, *point in sorted(rows):
        sets[name][centre_id] = point
    return {
        name: Centres.named_by_spend(list(own), np.array(list(own.values()), float))
        for name, own in sets.items()
    }


def centre_set(table: DataFrame, name: str) -> Centres:
    """One set of ``centre_sets``."""
    sets = centre_sets(table.filter(col("set_name") == name))
    if not sets:
        raise ValueError(f"there is no centre set named {name!r}")
    return sets[name]


def with_nearest_centre(
    rows: DataFrame, points: Column, most: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``nearest``, the index of the closest centre, and its ``squared_distance``. Ties go to the lower index.

    Args:
        points: The centres as one flat array, which may differ from row to row.
        most: The largest number of centres in any such array.
    """
    width = len(features)
    # Spelled out rather than mapped with a lambda, because Spark generates no code for higher-order functions.
    distances = ", ".join(
        " + ".join(
            f"pow(`{name}` - get(_points, {centre * width + axis}), 2)"
            for axis, name in enumerate(features)
        )
        for centre in range(max(most, 1))
    )
    return (
        rows.withColumn("_points", points)
        .withColumn("_distances", expr(f"array({distances})"))
        .withColumn("squared_distance", array_min("_distances"))
        .withColumn(
            "nearest",
            (array_position("_distances", col("squared_distance")) - 1).cast("int"),
        )
        .drop("_points", "_distances")
    )


def assign_segments(
    customers: DataFrame, centres: Centres, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the ``cluster`` id and ``segment`` name of the nearest centre, and the Euclidean ``distance`` to it."""
    labels = {
        "cluster": get(json_literal(centres.ids, "array<bigint>"), "nearest"),
        "segment": get(json_literal(centres.segments, "array<string>"), "nearest"),
        "distance": sqrt("squared_distance"),
    }
    nearest = with_nearest_centre(
        customers, centres.flat_points(), len(centres.ids), features
    )
    return nearest.withColumns(labels).drop("nearest", "squared_distance")


def compare_centre_sets(customers: DataFrame, sets: Mapping[str, Centres]) -> DataFrame:
    """Inertia and use of each candidate set of centres, all from one pass over the customers."""
    candidates = json_literal(
        [
            {"set_name": name, "k": len(c.ids), "_set": c.points.ravel().tolist()}
            for name, c in sets.items()
        ],
        "array<struct<set_name: string, k: int, _set: array<double>>>",
    )
    # A row without features joins no centre, and gives every set its line even if there are no customers.
    nobody = customers.sparkSession.range(1).select()
    tried = (
        customers.select(*FEATURES)
        .unionByName(nobody, allowMissingColumns=True)
        .select("*", inline(candidates))
    )
    clusters = (
        with_nearest_centre(
            tried,
            col("_set"),
            max((len(centres.ids) for centres in sets.values()), default=0),
        )
        .groupBy("set_name", "k", "nearest")
        .agg(
            count("nearest").alias("customers"),
            F.sum("squared_distance").alias("inertia"),
        )
    )
    return clusters.groupBy("set_name", "k").agg(
        count("nearest").cast("int").alias("used_centres"),
        F.max("customers").alias("largest_cluster"),
        coalesce(F.sum("inertia"), lit(0.0)).alias("inertia"),
    )

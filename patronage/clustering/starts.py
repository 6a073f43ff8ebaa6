"""Greedy k-means++ initialization (Arthur and Vassilvitskii, 2007) on all customers, with one pass per centre.

Sampling weighted by squared distance is a min aggregation: each customer gets an exponential key from their id hash,
divided by their weight, and the smallest key is selected. Minima are aggregated map-side and do not depend on row
order. Each pass evaluates the previous pass's candidates and samples the next candidates for each of them.
All initializations and groups are processed in the same passes.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from patronage.clustering.arrays import (
    select_weighted_samples,
    split_by_group,
    squared_distances,
    draw_exponential_keys,
)

CANDIDATES_PER_CENTRE = 3


@dataclass(eq=False)
class InitializationState:
    """The centres selected so far for one group and seed."""

    group: int
    seed: int
    points: np.ndarray


def _sample_candidate_centres(
    points: DataFrame,
    features: Sequence[str],
    starts: Sequence[InitializationState],
    candidates: Sequence[list[np.ndarray]],
) -> list[Row]:
    """Return the ``cost`` of each candidate centre set (``option``) per ``start``, and a ``location`` per ``draw``."""
    starts_by_group = defaultdict(list)
    for start_idx, (start, centre_sets) in enumerate(zip(starts, candidates)):
        starts_by_group[start.group].append((start_idx, start.seed, centre_sets))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, id_hashes, vectors in split_by_group(batches, features):
            rows = []
            for start_idx, seed, centre_sets in starts_by_group[group]:
                keys = draw_exponential_keys(
                    id_hashes, seed, len(centre_sets[0]), CANDIDATES_PER_CENTRE
                )
                for option_idx, centres in enumerate(centre_sets):
                    weights = (
                        squared_distances(centres, vectors).min(axis=0)
                        if len(centres)
                        else np.ones(len(id_hashes))
                    )
                    for draw_idx, (point_idx, key) in enumerate(
                        zip(*select_weighted_samples(keys, weights))
                    ):
                        rows.append(
                            (
                                start_idx,
                                option_idx,
                                draw_idx,
                                weights.sum(),
                                key,
                                vectors[point_idx],
                            )
                        )
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), names=column_names)

    column_names = ["start", "option", "draw", "cost", "time", "location"]
    schema = "start long, option long, draw long, cost double, time double, location array<double>"
    min_key_location = F.min(struct("time", "location"))["location"].alias("location")
    grouped_samples = points.mapInArrow(sample_partition, schema).groupBy(
        "start", "option", "draw"
    )
    return sorted(
        grouped_samples.agg(F.sum("cost").alias("cost"), min_key_location).collect()
    )


def draw_centres(
    points: DataFrame,
    features: Sequence[str],
    starts: Sequence[InitializationState],
    k: int,
) -> None:
    """Add centres to each initialization in place until it has ``k``, or one per distinct point in its group.

    Earlier centres do not depend on ``k``, so an initialization can be reused for any smaller cluster count.
    """
    candidates = {start: [start.points] for start in starts}
    while candidates:
        rows_by_start = defaultdict(list)
        for row in _sample_candidate_centres(
            points, features, list(candidates), list(candidates.values())
        ):
            rows_by_start[row.start].append(row)
        previous_candidates = list(candidates.items())
        candidates = {}
        for start_idx, rows in rows_by_start.items():
            start, centre_sets = previous_candidates[start_idx]
            # Floating-point sums vary slightly between runs, so use a tolerance to break ties deterministically.
            min_cost = min(row.cost for row in rows)
            best_idx = next(
                row.option for row in rows if row.cost <= min_cost * (1 + 1e-9)
            )
            start.points = centre_sets[best_idx]
            if len(start.points) < k and min_cost > 0:
                candidates[start] = [
                    np.vstack([start.points, row.location])
                    for row in rows
                    if row.option == best_idx
                ]

"""The NumPy arithmetic that runs inside tasks, always on one batch of rows at a time."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get these functions with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are taken for this many points at a time, which keeps them in the processor's cache.
_POINTS_PER_BLOCK = 32


def split_by_group(
    batches: Iterable[pa.RecordBatch], features: Sequence[str]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each ``group`` of each batch: its number, and the ``lot`` and the location of each of its rows."""
    for batch in batches:
        groups = batch["group"].to_numpy()
        lots = batch["lot"].to_numpy()
        coordinates = np.array([batch[name].to_numpy() for name in features])
        order = np.argsort(groups, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            yield int(groups[rows[0]]), lots[rows], coordinates.take(rows, axis=1).T


def squared_distances(centres: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """The squared distance from each centre, in rows, to each location, in columns."""
    return sum(
        (locations[:, axis] - centres[:, axis, None]) ** 2
        for axis in range(locations.shape[1])
    )


def find_nearest_centre(centres: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """The index of each location's closest centre, the lower one on a tie."""
    # A location's own squared length is the same for all centres, which leaves one matrix product.
    scores = locations @ (-2 * centres.T)
    scores += (centres**2).sum(axis=1)
    return scores.argmin(axis=1)


def find_nearest_centre_per_model(
    models: Sequence[np.ndarray], locations: np.ndarray
) -> np.ndarray:
    """``nearest`` with a column for each model."""
    return np.column_stack(
        [find_nearest_centre(centres, locations) for centres in models]
    )


def _sum_by_label(
    labels: np.ndarray, count: int, quantities: Iterable[np.ndarray | None]
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, quantity, count) for quantity in quantities]
    )


def compute_cluster_totals(centres: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """A row for each centre: the number of its locations, their summed squared distance, and their coordinate sums."""
    labels = find_nearest_centre(centres, locations)
    costs = sum(
        (axis - own.take(labels)) ** 2 for axis, own in zip(locations.T, centres.T)
    )
    return _sum_by_label(labels, len(centres), [None, costs, *locations.T])


def draw_exponential_keys(
    lots: np.ndarray, seed: int, step: int, draws: int
) -> np.ndarray:
    """A row for each draw with an exponential waiting time for each lot, fixed by the lot, the seed and the step."""
    salts = np.random.SeedSequence([seed % 2**64, step]).generate_state(
        draws, np.uint64
    )
    mixed = lots.view(np.uint64) + salts[:, None]
    # The multipliers of SplitMix64's finalizer.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(multiplier)
    return -np.log(((mixed >> 12) + 0.5) / 2**52)


def select_weighted_samples(
    times: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each draw, whose waiting time is shortest once divided by their rate, and that time. Rate 0 never arrives."""
    with np.errstate(divide="ignore", over="ignore"):
        arrivals = times / rates
    return arrivals.argmin(axis=1), arrivals.min(axis=1)


def silhouettes(
    models: Sequence[np.ndarray], locations: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """The silhouettes of some locations within a sample that includes them, with a column for each model.

    A value is 0 for a location alone in its cluster, and NaN if the sample holds only one cluster.
    """
    one_hot = np.eye(max(map(len, models)))
    membership = one_hot[find_nearest_centre_per_model(models, sample)]
    sizes = membership.sum(axis=0)
    blocks = np.array_split(locations, len(locations) // _POINTS_PER_BLOCK + 1)
    summed = np.concatenate(
        [
            np.tensordot(np.sqrt(squared_distances(part, sample)), membership, 1)
            for part in blocks
        ]
    )

    own = one_hot[find_nearest_centre_per_model(models, locations)] > 0
    companions = (sizes * own).sum(axis=2) - 1
    within = (summed * own).sum(axis=2) / np.maximum(companions, 1)
    between = np.where(own | (sizes == 0), np.inf, summed / np.maximum(sizes, 1)).min(
        axis=2
    )
    widest = np.maximum(within, between)
    defined = (companions > 0) & (widest > 0) & np.isfinite(between)
    values = np.divide(
        between - within, widest, out=np.zeros_like(widest), where=defined
    )
    return np.where(np.isfinite(between), values, np.nan)

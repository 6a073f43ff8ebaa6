"""Euclidean K-Means that fits all initializations, cluster counts and groups in shared passes over the data.

MLlib fits one initialization of one model at a time and does not accept initial centres, so ten initializations for
each of nine cluster counts would scan the data thousands of times. Here one aggregation advances every active fit by
one Lloyd iteration. Every pass covers all customers, and only per-centre aggregates leave the executors.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, xxhash64

from patronage.clustering.arrays import compute_cluster_totals, split_by_group
from patronage.clustering.centres import (
    COORDINATES,
    Centres,
    assign_segments,
    with_nearest_centre,
)
from patronage.clustering.scaling import FEATURES
from patronage.clustering.starts import InitializationState, draw_centres
from patronage.functions.literals import create_literal_df
from patronage.functions.scores import TIER_NAMES
from patronage.operators.lookup import lookup
from patronage.operators.ordering import with_position
from patronage.sources.storage import materialize, ensure_min_partitions

CLUSTER_COUNT = 5
SEED = 42

# Limits how many centres are held in memory and sent to executors at once when fitting one model per group.
GROUPS_PER_FIT = 1_000

# Above this many partial totals, aggregate them on the cluster. Below it, the shuffle would dominate each pass.
MAX_PARTIAL_TOTALS = 20_000


@dataclass(frozen=True)
class FitSettings:
    """K-Means initialization and convergence settings.

    Attributes:
        seed: Seed of the first initialization, incremented by one for each subsequent initialization.
        starts: Number of independent initializations per model.
        max_iterations: Maximum number of iterations per initialization.
        tolerance: A fit has converged when the sum of squared distances from its centres to their cluster means is
            at most this value. With 0, it runs until cluster assignments stop changing.
        overshoot: Over-relaxation factor for the step of a centre that keeps moving in the same direction. Any value
            below 2 still lowers the inertia, and the default saves about a third of the passes. 1 is standard Lloyd.
    """

    seed: int = SEED
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    overshoot: float = 1.9


@dataclass(eq=False)
class KMeansFit:
    """State of a single K-Means run. ``sizes``, ``means`` and ``costs`` hold the per-cluster statistics."""

    points: np.ndarray
    k: int
    seed: int = SEED
    group: int = 0
    iterations: int = 0
    sizes: np.ndarray | None = None
    means: np.ndarray | None = None
    costs: np.ndarray | None = None

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all customers to their nearest centre."""
        return float(self.costs.sum())

    def centres(self, names: Sequence[str] = TIER_NAMES) -> Centres:
        """Return the centres, numbered from 0 and named by their customers' mean spend."""
        return Centres.named_by_spend(
            range(len(self.points)), self.points, self.means[:, -1], names
        )


@contextmanager
def _cached_points(
    customers: DataFrame, features: Sequence[str], group: Column | int = 0
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame of group id, customer id hash and features, and unpersist it on exit."""
    key_cols = lit(group).cast("int").alias("group"), xxhash64("customer_id").alias(
        "lot"
    )
    points = ensure_min_partitions(
        customers.select(*key_cols, *[col(name).cast("double") for name in features])
    ).persist()
    try:
        yield points
    finally:
        points.unpersist()


def _aggregate_cluster_totals(
    points: DataFrame, fits: Sequence[KMeansFit], features: Sequence[str]
) -> DataFrame:
    """Compute the point count, sum of squared distances and feature sums per partition, ``fit`` and ``centre``.

    With many fits at once, NumPy on Arrow batches is several times faster than column expressions.
    """
    centres_by_group = defaultdict(dict)
    for fit_index, fit in enumerate(fits):
        centres_by_group[fit.group][fit_index] = fit.points
    total_cols = ["size", "cost", *features]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals_by_fit = defaultdict(float)
        for group, _, group_points in split_by_group(batches, features):
            for fit_index, centres in centres_by_group[group].items():
                totals_by_fit[fit_index] += compute_cluster_totals(
                    centres, group_points
                )
        if totals_by_fit:
            keys = np.array(
                [
                    (fit_index, centre)
                    for fit_index, totals in totals_by_fit.items()
                    for centre in range(len(totals))
                ]
            )
            yield pa.record_batch(
                [*keys.T, *np.vstack(list(totals_by_fit.values())).T],
                names=["fit", "centre", *total_cols],
            )

    schema = "fit long, centre long, " + ", ".join(
        f"`{name}` double" for name in total_cols
    )
    return points.mapInArrow(aggregate_partition, schema)


def _update_fit_stats(
    points: DataFrame, fits: Sequence[KMeansFit], features: Sequence[str]
) -> None:
    """Update the sizes, means and costs of all ``fits`` in a single pass over the points."""
    totals_by_fit = [np.zeros((len(fit.points), 2 + len(features))) for fit in fits]
    totals_df = _aggregate_cluster_totals(points, fits, features)
    if (
        points.rdd.getNumPartitions() * sum(map(len, totals_by_fit))
        > MAX_PARTIAL_TOTALS
    ):
        totals_df = totals_df.groupBy("fit", "centre").sum("size", "cost", *features)
    for fit_index, centre, *values in totals_df.collect():
        totals_by_fit[fit_index][centre] += values
    for fit, totals in zip(fits, totals_by_fit):
        fit.sizes, fit.costs = totals[:, 0].astype(np.int64), totals[:, 1]
        fit.means = np.divide(
            totals[:, 2:], totals[:, :1], out=fit.points.copy(), where=totals[:, :1] > 0
        )


def _run_lloyd_iterations(
    points: DataFrame,
    fits: Sequence[KMeansFit],
    features: Sequence[str],
    settings: FitSettings,
) -> None:
    """Run Lloyd's algorithm on all points. Centres of empty clusters are left unchanged."""
    # Floating-point sums vary slightly between passes even when no assignment changes.
    tolerance = max(settings.tolerance, 1e-26)
    previous_steps = {}
    while fits:
        _update_fit_stats(points, fits, features)
        fits = [
            fit
            for fit in fits
            if fit.iterations < settings.max_iterations
            and np.sum((fit.means - fit.points) ** 2) > tolerance
        ]
        for fit in fits:
            step = fit.means - fit.points
            same_direction = (step * previous_steps.get(fit, 0)).sum(
                axis=1, keepdims=True
            ) > 1e-12
            fit.points, previous_steps[fit] = (
                fit.means + same_direction * (settings.overshoot - 1) * step,
                step,
            )
            fit.iterations += 1


def _fit_groups(
    points: DataFrame,
    num_groups: int,
    k_values: Sequence[int],
    features: Sequence[str],
    settings: FitSettings,
) -> list[KMeansFit]:
    if settings.starts < 1 or min(k_values) < 1:
        raise ValueError("a fit needs at least one start and one cluster")
    seeds = range(settings.seed, settings.seed + settings.starts)
    init_states = [
        InitializationState(group, seed, np.empty((0, len(features))))
        for group in range(num_groups)
        for seed in seeds
    ]
    draw_centres(points, features, init_states, max(k_values))
    fits = [
        KMeansFit(state.points[:k], k, state.seed, state.group)
        for state in init_states
        if len(state.points)
        for k in k_values
    ]
    _run_lloyd_iterations(points, fits, features, settings)
    _reinitialize_empty_clusters(points, fits, features, settings)
    return sorted(fits, key=lambda fit: (fit.group, fit.k, fit.seed))


def _reinitialize_empty_clusters(
    points: DataFrame,
    fits: Sequence[KMeansFit],
    features: Sequence[str],
    settings: FitSettings,
) -> None:
    """Sample new centres for any clusters that became empty, then resume fitting."""
    for fit in fits:
        while not fit.sizes.all() and fit.iterations < settings.max_iterations:
            init_state = InitializationState(
                fit.group, fit.seed, fit.points[fit.sizes > 0]
            )
            draw_centres(points, features, [init_state], fit.k)
            fit.points, fit.iterations = init_state.points, fit.iterations + 1
            _run_lloyd_iterations(points, [fit], features, settings)


def _select_best_fit(fits: Sequence[KMeansFit]) -> KMeansFit:
    """Return the first fit with the lowest inertia, allowing for rounding error between equivalent clusterings."""
    min_inertia = min(fit.inertia for fit in fits)
    return next(fit for fit in fits if fit.inertia <= min_inertia * (1 + 1e-9) + 1e-18)


def _empty_fit(k: int, num_features: int) -> KMeansFit:
    empty_centres = np.empty((0, num_features))
    return KMeansFit(
        empty_centres,
        k,
        sizes=np.empty(0, np.int64),
        means=empty_centres,
        costs=np.empty(0),
    )


def fit_all_initializations(
    customers: DataFrame,
    k_values: Sequence[int] = (CLUSTER_COUNT,),
    features: Sequence[str] = FEATURES,
    settings: FitSettings = FitSettings(),
) -> list[KMeansFit]:
    """Return a fit for every initialization and cluster count, sorted by ``k`` and seed. Features must not be null.

    Each fit depends only on the customers' ids and features, its ``k`` and its seed, not on row order or on other
    fits computed alongside it.
    """
    with _cached_points(customers, features) as points:
        return _fit_groups(points, 1, k_values, features, settings)


def fit_models(
    customers: DataFrame,
    k_values: Sequence[int],
    features: Sequence[str] = FEATURES,
    settings: FitSettings = FitSettings(),
) -> dict[int, KMeansFit]:
    """Return the best fit for each cluster count. With fewer than ``k`` distinct points, each becomes a centre."""
    fits = fit_all_initializations(customers, k_values, features, settings)
    return {
        k: _select_best_fit(
            [fit for fit in fits if fit.k == k] or [_empty_fit(k, len(features))]
        )
        for k in k_values
    }


def fit_kmeans(
    customers: DataFrame,
    k: int = CLUSTER_COUNT,
    features: Sequence[str] = FEATURES,
    settings: FitSettings = FitSettings(),
) -> KMeansFit:
    """Return the best fit for a single cluster count."""
    return fit_models(customers, [k], features, settings)[k]


def refit(
    customers: DataFrame,
    start: Centres,
    settings: FitSettings = FitSettings(tolerance=0, overshoot=1),
) -> KMeansFit:
    """Warm-start from the given centres until assignments converge. Centre order is preserved, so ids carry over."""
    fit = KMeansFit(start.points, len(start.ids))
    with _cached_points(customers, FEATURES) as points:
        _run_lloyd_iterations(points, [fit], FEATURES, settings)
    return fit


def summarize_clusters(
    spark: SparkSession, fit: KMeansFit, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per centre: ``cluster``, ``segment`` (by spend coordinate), coordinates, size and inertia."""
    centres = Centres.named_by_spend(
        range(len(fit.points)) if ids is None else ids, fit.points
    )
    rows = zip(
        centres.ids,
        centres.segments,
        *fit.points.T.tolist(),
        fit.sizes.tolist(),
        fit.costs.tolist(),
    )
    coord_fields = ", ".join(f"{name} double" for name in COORDINATES)
    return create_literal_df(
        spark,
        rows,
        f"cluster bigint, segment string, {coord_fields}, customers bigint, inertia double",
    )


def validate_segment_names(k: int, names: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``k`` is between 1 and the number of segment names."""
    if not 1 <= k <= len(names):
        raise ValueError(
            f"k must be between 1 and the number of segment names, {len(names)}, but is {k}"
        )


def with_fitted_segments(
    customers: DataFrame, centres: Centres, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the zero-based ``cluster`` and its ``segment`` using fitted centres."""
    assigned_df = assign_segments(customers, centres, features)
    return assigned_df.withColumn("cluster", col("cluster").cast("int")).drop(
        "distance"
    )


def segment(
    customers: DataFrame,
    k: int = CLUSTER_COUNT,
    features: Sequence[str] = FEATURES,
    settings: FitSettings = FitSettings(),
    names: Sequence[str] = TIER_NAMES,
) -> DataFrame:
    """Fit a model and add ``cluster`` and ``segment``. Names are assigned by descending mean of the last feature."""
    validate_segment_names(k, names)
    return with_fitted_segments(
        customers, fit_kmeans(customers, k, features, settings).centres(names), features
    )


def segment_by_group(
    customers: DataFrame,
    by: Sequence[str],
    k: int = CLUSTER_COUNT,
    settings: FitSettings = FitSettings(),
    names: Sequence[str] = TIER_NAMES,
) -> DataFrame:
    """Fit a separate model for each group and add ``segment``.

    Groups stay distributed across tasks, so they can be any size. Up to ``GROUPS_PER_FIT`` groups share each pass.
    """
    validate_segment_names(k, names)
    groups_df = materialize(
        with_position(customers.select(*by).distinct(), by, name="_number")
    )
    numbered_df = lookup(customers, groups_df, by)
    num_groups = max(groups_df.count(), 1)

    def fit_group_batch(first_group: int) -> DataFrame:
        group = col("_number") - first_group
        with _cached_points(
            numbered_df.filter(group.between(0, GROUPS_PER_FIT - 1)), FEATURES, group
        ) as points:
            fits = _fit_groups(
                points,
                min(GROUPS_PER_FIT, num_groups - first_group + 1),
                [k],
                FEATURES,
                settings,
            )
        best_fits = [
            _select_best_fit(list(group_fits))
            for _, group_fits in groupby(fits, key=lambda fit: fit.group)
        ]
        rows = [
            (
                first_group + fit.group,
                fit.points.ravel().tolist(),
                fit.centres(names).segments,
            )
            for fit in best_fits
        ]
        schema = "_number bigint, _centres array<double>, _segments array<string>"
        return materialize(create_literal_df(customers.sparkSession, rows, schema))

    models_df = reduce(
        DataFrame.unionByName,
        map(fit_group_batch, range(1, num_groups + 1, GROUPS_PER_FIT)),
    )
    assigned_df = with_nearest_centre(
        lookup(numbered_df, models_df, ["_number"]), col("_centres"), k
    )
    return assigned_df.select(
        *customers.columns, get("_segments", "nearest").alias("segment")
    )

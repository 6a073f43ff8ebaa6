"""Tests for feature scaling, K-Means and clustering diagnostics on small synthetic inputs with known results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from patronage.clustering import kmeans, projection, starts
from patronage.clustering.centres import Centres, assign_segments
from patronage.clustering.model import SegmentModel
from patronage.clustering.sampling import sample_customers
from patronage.clustering.scaling import FEATURES, standardize
from patronage.clustering.selection import choose_cluster_count, build_sweep_table
from patronage.clustering.silhouette import sampled_silhouettes
from patronage.clustering.stability import segment_agreement
from patronage.functions.scores import TIER_NAMES
from patronage.operators.summaries import segment_profile
from tests import brute_force
from tests.building import create_df
from tests.comparing import assert_rows

METRICS_SCHEMA = "customer_id long, recency_days int, frequency long, monetary double"


@pytest.fixture
def five_groups(spark):
    """Create five well-separated clusters of four customers each, in descending order of spend."""
    centres = [
        (5, 20, 5000.0),
        (30, 14, 3000.0),
        (10, 4, 900.0),
        (200, 8, 600.0),
        (360, 1, 50.0),
    ]
    metrics = [
        (r + r_offset, f, m + m_offset)
        for r, f, m in centres
        for r_offset in (-1, 1)
        for m_offset in (-10, 10)
    ]
    return create_df(
        spark,
        [(customer_id, *row) for customer_id, row in enumerate(metrics)],
        METRICS_SCHEMA,
    )


def create_points_df(spark, points):
    schema = "customer_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    return create_df(
        spark,
        [(customer_id, *map(float, point)) for customer_id, point in enumerate(points)],
        schema,
    )


def make_spend_points(*amounts):
    return np.array([[0, 0, amount] for amount in amounts], float).reshape(-1, 3)


def make_spend_centres(*amounts):
    return Centres.named_by_spend(range(len(amounts)), make_spend_points(*amounts))


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    customers_df = create_df(spark, [(i, i, 7, 0.1) for i in (1, 2, 3)], METRICS_SCHEMA)
    assert_rows(
        standardize(customers_df).select(*FEATURES),
        [(z * 1.5**0.5, 0.0, 0.0) for z in (-1, 0, 1)],
    )


def test_separated_clusters_are_recovered_and_named_by_spend(five_groups, either_size):
    segments_df = kmeans.segment(standardize(five_groups))
    assert_rows(
        segments_df.select("customer_id", "segment"),
        [(i, TIER_NAMES[i // 4]) for i in range(20)],
    )
    assert [row.revenue_pct for row in segment_profile(segments_df).collect()] == [
        52.4,
        31.4,
        9.4,
        6.3,
        0.5,
    ]


def test_fewer_distinct_points_than_clusters_use_first_segment_names(spark):
    segments_df = kmeans.segment(create_points_df(spark, make_spend_points(1, 9, 1, 1)))
    assert_rows(
        segments_df.select("monetary_z", "segment").distinct(),
        [(9.0, "Champions"), (1.0, "Loyal Customers")],
    )


def test_empty_input_produces_no_centres(spark):
    empty_df = create_points_df(spark, [])
    fit = kmeans.fit_kmeans(empty_df)
    assert kmeans.summarize_clusters(spark, fit).isEmpty()
    assert_rows(build_sweep_table(empty_df, {5: fit}), [(5, 0.0, None, [])])


def test_fit_uses_all_points_and_is_distributed_and_order_independent(spark, events):
    points = brute_force.z_scores(np.random.default_rng(5).lognormal(size=(4000, 3)))
    customers_df = create_points_df(spark, points).coalesce(1)

    fit = kmeans.fit_kmeans(customers_df)
    assert fit.sizes.sum() == len(points)
    assert (
        max(
            row_count
            for task_counts in events.shuffled_rows().values()
            for row_count in task_counts
        )
        <= len(points) / 2
    )
    labels = brute_force.assign_nearest_centres(points, fit.points)
    assert fit.inertia == pytest.approx(brute_force.inertia(points, fit.points))
    assert fit.inertia <= 1.02 * brute_force.best_inertia(points, 5)
    assert (
        np.abs(
            fit.points - [points[labels == label].mean(axis=0) for label in range(5)]
        ).max()
        <= 0.01
    )
    reordered_df = customers_df.repartition(3).sortWithinPartitions(desc("customer_id"))
    assert kmeans.fit_kmeans(reordered_df).points == pytest.approx(fit.points, abs=1e-9)


def test_all_initializations_are_stable_under_floating_point_noise(spark):
    points = np.random.default_rng(2).normal(size=(1500, 3))
    exact_fits, noisy_fits = (
        kmeans.fit_all_initializations(create_points_df(spark, points * factor))
        for factor in (1, 1 + 1e-14)
    )
    assert np.array([fit.points for fit in noisy_fits]) == pytest.approx(
        np.array([fit.points for fit in exact_fits]), abs=1e-9
    )


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    def draw_distant_centre_once(points, features, runs, k):
        runs[0].points = make_spend_points(2, 99)
        monkeypatch.setattr(kmeans, "draw_centres", starts.draw_centres)

    monkeypatch.setattr(kmeans, "draw_centres", draw_distant_centre_once)
    fit = kmeans.fit_kmeans(
        create_points_df(spark, make_spend_points(0, 1, 10)),
        k=2,
        settings=kmeans.FitSettings(starts=1),
    )
    assert sorted(fit.points[:, -1]) == [0.5, 10]


def test_refit_preserves_cluster_ids_and_unused_centres(spark):
    initial_centres = Centres.named_by_spend([3, 8, 9], make_spend_points(0, 1, -50))
    fit = kmeans.refit(
        create_points_df(spark, make_spend_points(0, 1, 4, 5)), initial_centres
    )
    expected = [
        (3, TIER_NAMES[1], 0.5, 2, 0.5),
        (8, TIER_NAMES[0], 4.5, 2, 0.5),
        (9, TIER_NAMES[2], -50.0, 0, 0.0),
    ]
    assert_rows(
        kmeans.summarize_clusters(spark, fit, initial_centres.ids).drop(
            "recency_coord", "frequency_coord"
        ),
        expected,
    )


def test_ties_resolve_to_lowest_id_and_extra_centres_are_labelled_lost(spark):
    centres = make_spend_centres(2, 2, 0, -1, -2, -3)
    assert centres.segments == (*TIER_NAMES, "Lost")
    assigned_df = assign_segments(
        create_points_df(spark, make_spend_points(1, -9)), centres
    ).select("cluster", "segment", "distance")
    assert_rows(assigned_df, [(0, "Champions", 1.0), (5, "Lost", 6.0)])


def test_fits_one_model_per_group_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "GROUPS_PER_FIT", 2)
    shop_col = lit(["a", "a", "a", None, None, "c"])[col("customer_id").cast("int")]
    customers_df = create_points_df(
        spark, make_spend_points(0, 1, 9, 20, 30, -5)
    ).withColumn("shop", shop_col)
    segments_df = kmeans.segment_by_group(
        customers_df, ["shop"], k=2, names=["high", "low"]
    )
    assert_rows(
        segments_df.select("customer_id", "segment"),
        enumerate(["low", "low", "high", "low", "high", "high"]),
    )


def test_silhouettes_use_euclidean_distance(spark):
    two_pairs = make_spend_centres(0.5, 4.5)
    with_singleton = make_spend_centres(-1, 2)
    one_cluster = make_spend_centres(2, 99)
    sample_df = sampled_silhouettes(
        create_points_df(spark, make_spend_points(0, 1, 4, 5)),
        [two_pairs, with_singleton, one_cluster],
    )
    pair_scores, singleton_scores, one_cluster_scores = zip(
        *(row.silhouettes for row in sample_df.orderBy("customer_id").collect())
    )
    assert np.mean(pair_scores) == pytest.approx(0.746032)
    assert singleton_scores == pytest.approx((0, -5 / 7, 0.5, 0.5))
    assert one_cluster_scores == (None,) * 4


def test_selects_correct_k_for_well_separated_clusters(spark):
    corners = np.array([[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]])
    customers_df = create_points_df(
        spark,
        np.repeat(corners, 30, axis=0)
        + np.random.default_rng(1).normal(0, 0.2, (120, 3)),
    )
    sweep_df = choose_cluster_count(
        build_sweep_table(customers_df, kmeans.fit_models(customers_df, range(2, 11)))
    )
    assert_rows(sweep_df.filter("chosen").select("k"), [(4,)])


def test_segment_vote_ties_are_broken_alphabetically(spark):
    votes_df = segment_agreement(
        create_points_df(spark, make_spend_points(4, 0)),
        [make_spend_centres(0, 9), make_spend_centres(0, 5)],
    )
    champions, loyal = TIER_NAMES[:2]
    assert_rows(
        votes_df, [(0, [loyal, champions], champions, 1), (1, [loyal, loyal], loyal, 2)]
    )


def test_samples_are_exact_in_size_uniform_and_independent_of_row_order(spark):
    customers_df = spark.range(20_003).selectExpr(
        "id AS customer_id", "if(id > 2, 'many', NULL) AS kind"
    )

    def collect_sample(df, seed):
        return sorted(sample_customers(df, 400, seed, ["kind"]).collect())

    sample = collect_sample(customers_df, 1)
    assert Counter((row.kind, row.group_size) for row in sample) == {
        (None, 3): 3,
        ("many", 20_000): 400,
    }
    assert all(
        60 <= count <= 140
        for count in Counter(row.customer_id // 5001 for row in sample).values()
    )
    assert (
        sample
        == collect_sample(customers_df.repartition(3), 1)
        != collect_sample(customers_df, 2)
    )


def test_first_loading_determines_component_sign_on_ties(spark):
    components = projection.principal_components(
        create_points_df(spark, [(-1, 1, 0), (1, -1, 0)])
    )
    assert components.loadings[0] == pytest.approx([0.5**0.5, -(0.5**0.5), 0])
    assert components.variances == pytest.approx([2, 0, 0])
    zero_variance_components = projection.principal_components(
        create_points_df(spark, make_spend_points(0))
    )
    assert_rows(
        zero_variance_components.to_frame(spark).select("variance", "variance_share"),
        [(0.0, None)] * 3,
    )


def test_model_save_load_round_trip(spark, five_groups, tmp_path):
    with pytest.raises(FileNotFoundError):
        SegmentModel.load(spark, str(tmp_path))
    model = SegmentModel.fit(five_groups)
    model.save(spark, str(tmp_path))
    loaded = SegmentModel.load(spark, str(tmp_path))
    assert loaded.scaler == model.scaler and np.array_equal(
        loaded.centres.points, model.centres.points
    )
    new_customer_df = create_df(spark, [(99, 190, 9, 650.0)], METRICS_SCHEMA)
    assert loaded.assign(new_customer_df).first().segment == "At-Risk"

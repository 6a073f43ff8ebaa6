"""Test model and projection queries against NumPy reference implementations, using features computed in SQL."""

from collections import Counter

import numpy as np
import pytest

from patronage.clustering.centres import COORDINATES
from patronage.clustering.projection import LOADINGS
from patronage.clustering.scaling import FEATURES
from patronage.functions.scores import TIER_NAMES
from patronage.operators.forecast import forecast_value
from patronage.operators.metrics import METRICS
from patronage.operators.scoring import SCORES
from patronage.operators.snapshots import dated_before
from patronage.queries import customers, inputs, models, reports, scores, segments
from patronage.queries import shared_sql as sql
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_scalable_plans,
    connect,
)


@pytest.fixture(autouse=True)
def scalable_plans(events):
    yield
    assert_scalable_plans(events)


def fetch_pandas_df(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).df()


@pytest.fixture(scope="module")
def members(awkward_dir):
    return fetch_pandas_df(
        awkward_dir, f"FROM {sql.MEMBER_SEGMENTS} ORDER BY customer_id"
    )


def to_matrix(pdf, columns):
    return pdf[list(columns)].to_numpy(float)


def collect_sorted_by_customer(df):
    return df.toPandas().sort_values("customer_id")


def segment_means(points, labels):
    return np.array([points[labels == name].mean(axis=0) for name in TIER_NAMES])


def assert_converged(points, labels):
    """Assert that segments are named by descending mean spend and at least 99% of points are nearest their own centroid."""
    means = segment_means(points, labels)
    assert list(means[:, -1]) == sorted(means[:, -1], reverse=True)
    assert (
        np.mean(
            np.array(TIER_NAMES)[brute_force.assign_nearest_centres(points, means)]
            == labels
        )
        >= 0.99
    )


def assert_well_clustered(points, labels):
    assert_converged(points, labels)
    assert brute_force.inertia(
        points, segment_means(points, labels)
    ) <= 1.05 * brute_force.best_inertia(points, 5)


def test_kmeans_fit_on_large_dataset(spark, large_data_dir):
    points = to_matrix(fetch_pandas_df(large_data_dir, segments.FEATURES_SQL), FEATURES)
    fitted = (
        models.kmeans_fit(spark, large_data_dir)
        .toPandas()
        .sort_values("monetary_coord", ascending=False)
    )
    centres = to_matrix(fitted, COORDINATES)
    labels = brute_force.assign_nearest_centres(points, centres)
    assert tuple(fitted.segment) == TIER_NAMES and sorted(fitted.cluster) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert list(fitted.customers) == list(np.bincount(labels))
    assert fitted.inertia.sum() == pytest.approx(brute_force.inertia(points, centres))
    assert centres == pytest.approx(
        segment_means(points, np.array(TIER_NAMES)[labels]), abs=0.01
    )
    assert_well_clustered(points, np.array(TIER_NAMES)[labels])


def test_warm_start(spark, awkward_dir, members):
    points = to_matrix(members, FEATURES)
    initial_centres = inputs.load_active_centres(spark, awkward_dir)
    expected = brute_force.run_lloyd_kmeans(points, initial_centres.points)
    refitted = (
        models.kmeans_warm_start(spark, awkward_dir).toPandas().sort_values("cluster")
    )
    assert tuple(refitted.cluster) == initial_centres.ids
    assert to_matrix(refitted, COORDINATES) == pytest.approx(expected, abs=1e-9)
    assert list(refitted.customers) == list(
        np.bincount(brute_force.assign_nearest_centres(points, expected))
    )


def test_k_sweep_and_cluster_count_selection(spark, awkward_dir, members):
    points = to_matrix(members, FEATURES)
    sweep = models.k_sweep(spark, awkward_dir).collect()
    assert [(row.k, len(row.centres)) for row in sweep] == [
        (k, k) for k in range(2, 11)
    ]
    for row in sweep:
        centres = np.array(row.centres)
        assert row.inertia == pytest.approx(brute_force.inertia(points, centres))
        assert row.inertia <= 1.1 * brute_force.best_inertia(points, row.k)
        labels = brute_force.assign_nearest_centres(points, centres)
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean()
        )

    candidates = models.choose_cluster_count(spark, awkward_dir).collect()
    assert_rows([row[:3] for row in candidates], [row[:3] for row in sweep])
    assert [row.k for row in candidates if row.chosen] == [
        max(candidates, key=lambda row: row.merit).k
    ]


def test_segment_stability(spark, awkward_dir, members):
    stability = collect_sorted_by_customer(models.segment_stability(spark, awkward_dir))
    assert list(stability.customer_id) == list(members.customer_id)
    labels_by_fit = np.stack(stability.segments).T
    assert len(labels_by_fit) == 10
    for labels in labels_by_fit:
        assert_converged(to_matrix(members, FEATURES), labels)
    expected_modes = [
        min(Counter(assignments).items(), key=lambda item: (-item[1], item[0]))
        for assignments in stability.segments
    ]
    assert list(zip(stability.modal_segment, stability.agreement)) == expected_modes


def test_segments_on_scores(spark, awkward_dir):
    result = models.segment_on_scores(spark, awkward_dir)
    expected = f"SELECT customer_id, r_score, f_score, m_score FROM {sql.file_scores('member_orders')}"
    assert_matches_sql(result.drop("cluster", "segment"), expected, awkward_dir)
    actual = result.toPandas()
    assert_well_clustered(to_matrix(actual, SCORES), actual.segment)


def test_segments_on_log_features(spark, awkward_dir):
    metrics = fetch_pandas_df(
        awkward_dir, f"FROM {sql.file_metrics('shop_orders')} ORDER BY customer_id"
    )
    points = brute_force.z_scores(np.log1p(to_matrix(metrics, METRICS).clip(0)))
    actual = collect_sorted_by_customer(
        models.segment_on_log_features(spark, awkward_dir)
    )
    assert to_matrix(actual, FEATURES) == pytest.approx(points)
    assert_well_clustered(points, actual.segment)


def test_segments_per_channel(spark, awkward_dir):
    result = models.kmeans_per_channel(spark, awkward_dir)
    expected = f"SELECT channel, customer_id, {', '.join(METRICS)} FROM {sql.file_metrics('shop_orders', by='channel')}"
    assert_matches_sql(result.drop("segment"), expected, awkward_dir)
    for _, channel_rows in result.toPandas().groupby("channel", dropna=False):
        points = brute_force.z_scores(
            np.log1p(to_matrix(channel_rows, METRICS).clip(0))
        )
        assert set(channel_rows.segment) == set(
            TIER_NAMES[: len(np.unique(points, axis=0))]
        )
        if len(channel_rows) >= 50:
            assert_well_clustered(points, channel_rows.segment)


def test_saved_model_fitted_on_first_snapshot_scores_both_snapshots(spark, awkward_dir):
    result = models.saved_model_scoring(spark, awkward_dir)
    orders_sql = sql.expand_by_snapshot(
        "member_orders", [inputs.HALF_YEAR_BEFORE, inputs.SNAPSHOT_DAY]
    )
    metrics_sql = sql.file_metrics(orders_sql, "snapshot_date", "snapshot_date")
    scaled_sql = sql.with_z_scores(
        metrics_sql, f"(FROM {metrics_sql} WHERE snapshot_date < {sql.SNAPSHOT})"
    )
    expected = (
        f"SELECT snapshot_date, customer_id, {', '.join(FEATURES)} FROM {scaled_sql}"
    )
    assert_matches_sql(result.drop("segment"), expected, awkward_dir)

    (_, training), (_, current) = result.toPandas().groupby("snapshot_date")
    assert_well_clustered(to_matrix(training, FEATURES), training.segment)
    nearest = brute_force.assign_nearest_centres(
        to_matrix(current, FEATURES),
        segment_means(to_matrix(training, FEATURES), training.segment),
    )
    assert list(current.segment) == [TIER_NAMES[index] for index in nearest]


def test_score_file_segments_match_full_run_profile(spark, awkward_dir):
    result = models.segment_scored_customers(spark, awkward_dir)
    assert_matches_sql(
        result.drop("cluster", "segment"), scores.SCORE_FILE_SQL, awkward_dir
    )
    segmented = result.toPandas()
    assert_well_clustered(
        brute_force.z_scores(to_matrix(segmented, METRICS)), segmented.segment
    )

    profile = models.export_to_segments_run(spark, awkward_dir).collect()
    assert [row.position for row in profile] == [1, 2, 3, 4, 5]
    for row in profile:
        segment_rows = segmented[segmented.segment == row.segment]
        revenue_share = 100 * segment_rows.monetary.sum() / segmented.monetary.sum()
        unrounded = (
            len(segment_rows),
            *to_matrix(segment_rows, METRICS).mean(axis=0),
            segment_rows.monetary.sum(),
            revenue_share,
        )
        assert row[1:-1] == pytest.approx(unrounded, abs=0.051)


def test_principal_components_projection_and_scatter(spark, awkward_dir, members):
    points = to_matrix(members, FEATURES)
    axes, variances = brute_force.principal_axes(points)
    components = (
        segments.pca_components(spark, awkward_dir).toPandas().sort_values("component")
    )
    assert to_matrix(components, LOADINGS) == pytest.approx(axes)
    assert list(components.variance) == pytest.approx(variances)
    assert list(components.variance_share) == pytest.approx(variances / 3)

    projected = points @ axes[:2].T
    assert to_matrix(
        collect_sorted_by_customer(segments.pca_projection(spark, awkward_dir)),
        ["pc1", "pc2"],
    ) == pytest.approx(projected)

    legend = sorted(set(members.segment))
    cell_counts = Counter(
        zip(members.segment, *np.floor(4 * projected).astype(int).T.tolist())
    )
    expected = [
        (*cell, count, legend.index(cell[0]) + 1) for cell, count in cell_counts.items()
    ]
    assert_rows(segments.segment_scatter_grid(spark, awkward_dir), expected)


def test_sampled_silhouette(spark, large_data_dir):
    sample = segments.sampled_silhouette(spark, large_data_dir).toPandas()
    sampled_members = (
        fetch_pandas_df(large_data_dir, f"FROM {sql.MEMBER_SEGMENTS}")
        .set_index("customer_id")
        .loc[sample.customer_id]
    )
    assert len(sample) == sample.customer_id.nunique() == 5000
    assert list(sample.cluster) == list(sampled_members.cluster)
    expected = brute_force.silhouettes(
        to_matrix(sampled_members, FEATURES), sampled_members.cluster.to_numpy()
    )
    assert sample.silhouette.to_numpy() == pytest.approx(expected)


def test_stratified_sample_by_segment(spark, data_dir):
    sample = segments.segment_sample(spark, data_dir).toPandas()
    for name, population in fetch_pandas_df(
        data_dir, f"FROM {sql.MEMBER_SEGMENTS}"
    ).groupby("segment"):
        sampled_members = sample[sample.segment == name]
        spend = population.monetary.astype(float)
        assert (
            len(set(sampled_members.customer_id) & set(population.customer_id))
            == len(sampled_members)
            == min(200, len(population))
        )
        assert set(sampled_members.segment_size) == {len(population)}
        assert sampled_members.monetary.astype(float).mean() == pytest.approx(
            spend.mean(), abs=4 * spend.std() / 200**0.5
        )


def test_dashboard_measures(spark, awkward_dir):
    measures = reports.dashboard_measures(spark, awkward_dir)
    expected = f"""
        SELECT if(rfm_tier IS NULL, 'all', 'tier') AS slice_by, coalesce(rfm_tier, 'All') AS slice,
            count(*) AS customers, sum(frequency)::BIGINT AS orders, sum(monetary)::DECIMAL(28, 2) AS revenue,
            revenue::DOUBLE / orders AS avg_order_value, avg(recency_days) AS avg_recency_days,
            avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
            avg((r_score + f_score + m_score) / 3) AS avg_rfm_score,
            100 * count(*) FILTER (frequency > 1) / customers AS repeat_customer_pct,
            100 * count(*) FILTER (recency_days >= 90) / customers AS lapsed_customer_pct,
            100 * customers / sum(customers) OVER (PARTITION BY slice_by) AS customer_share_pct,
            100 * revenue::DOUBLE / sum(revenue::DOUBLE) OVER (PARTITION BY slice_by) AS revenue_share_pct
        FROM {sql.SHOP_SCORES} GROUP BY ROLLUP (rfm_tier)
    """
    assert_matches_sql(measures.where("slice_by <> 'segment'"), expected, awkward_dir)
    slices = measures.toPandas().groupby("slice_by")
    assert set(slices.get_group("segment")["slice"]) == {*TIER_NAMES, "Unscored"}
    assert len(slices[["customers", "orders", "revenue"]].sum().drop_duplicates()) == 1


def test_segment_rules_partition_members_and_match_greedy_tree_accuracy(
    spark, awkward_dir, members
):
    rules = segments.segment_rules(spark, awkward_dir).collect()
    points = to_matrix(members, METRICS)
    labels = members.segment.to_numpy()
    coverage_counts = 0
    for rule in rules:
        lower_bounds, upper_bounds = np.array(rule[1:7], float).reshape(3, 2).T
        covered = ~((points <= lower_bounds) | (points > upper_bounds)).any(axis=1)
        assert (covered.sum(), Counter(labels[covered])[rule.segment]) == (
            rule.customers,
            rule.matching,
        )
        coverage_counts += covered
    assert len(rules) <= 16 and (coverage_counts == 1).all()
    assert sum(
        rule.matching for rule in rules
    ) >= brute_force.count_correct_tree_predictions(points, labels, 4) - 0.01 * len(
        labels
    )


def test_forecast_outperforms_prior_year_baseline_without_data_leakage(spark, data_dir):
    forecast = collect_sorted_by_customer(
        customers.customer_value_forecast(spark, data_dir)
    )
    pre_cutoff_sales = inputs.shop_sales(spark, data_dir).where(
        dated_before(inputs.YEAR_BEFORE)
    )
    pre_cutoff_forecast = collect_sorted_by_customer(
        forecast_value(pre_cutoff_sales, inputs.YEAR_BEFORE)
    )
    assert pre_cutoff_forecast.expected_revenue.tolist() == pytest.approx(
        forecast.expected_revenue.tolist()
    )

    prior_year_sql = f"""
        SELECT customer_id, count(*) AS orders, sum(order_value) AS revenue
        FROM {sql.ATTRIBUTED_SALES} WHERE DATE '{inputs.YEAR_BEFORE}' - day BETWEEN 1 AND 365 GROUP BY ALL
    """
    joined = (
        forecast.merge(fetch_pandas_df(data_dir, prior_year_sql), how="left")
        .astype(float)
        .fillna(0)
    )
    joined = joined[joined.orders <= 0.05 * joined.orders.sum()]
    actual_orders = joined.actual_orders
    actual_revenue = joined.actual_revenue
    assert ((joined.expected_orders - actual_orders) ** 2).mean() <= 0.85 * (
        (joined.orders - actual_orders) ** 2
    ).mean()
    assert (joined.expected_revenue - actual_revenue).abs().mean() < (
        joined.revenue - actual_revenue
    ).abs().mean()
    assert joined.expected_orders.sum() == pytest.approx(actual_orders.sum(), rel=0.2)
    assert joined.expected_revenue.sum() == pytest.approx(actual_revenue.sum(), rel=0.3)


def test_full_run_reports(spark, awkward_dir):
    result = models.full_run_reports(spark, awkward_dir)
    tiers = result.where("report = 'tier_summary'").selectExpr(
        "item AS rfm_tier", *result.columns[2:6]
    )
    assert_matches_sql(
        tiers,
        f"SELECT * EXCLUDE position FROM ({scores.EXPORT_TIER_SUMMARY_SQL})",
        awkward_dir,
    )
    scored = fetch_pandas_df(awkward_dir, scores.SCORE_FILE_SQL)
    points = brute_force.z_scores(to_matrix(scored, METRICS))
    rows = result.collect()
    sweep = {row.item: row for row in rows if row.report == "sweep"}
    assert {item: len(row.centres) for item, row in sweep.items()} == {
        str(k): k for k in range(2, 11)
    }
    assert sweep["5"].inertia == pytest.approx(
        brute_force.inertia(points, np.array(sweep["5"].centres))
    )
    assert sorted(
        int(row.item) for row in rows if row.segment and row.pc1 is not None
    ) == sorted(scored.customer_id)

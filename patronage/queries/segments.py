"""Member features and segment assignments based on manually defined cluster centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.clustering import centres, explanation, projection
from patronage.clustering.kmeans import SEED
from patronage.clustering.sampling import sample_customers
from patronage.clustering.scaling import standardize
from patronage.clustering.silhouette import sampled_silhouettes
from patronage.functions.days import month_starts
from patronage.operators import drift, snapshots, summaries
from patronage.operators.scoring import score_customers
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.rules import FILE_RULES
from patronage.sources.tables import read_table

SAMPLE_PER_SEGMENT = 200

# Twelve month-to-month transitions require thirteen snapshots.
_MIGRATION_SNAPSHOTS = month_starts(inputs.SNAPSHOT_DAY, 13)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's RFM metrics and the z-scores used for clustering."""
    return inputs.member_features(spark, data_dir).withColumn(
        "monetary", col("monetary").cast("double")
    )


FEATURES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary, recency_z, frequency_z, monetary_z
FROM {sql.MEMBER_FEATURES}
"""


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to the nearest centre, returning the cluster ID, segment name and distance."""
    return inputs.member_segments(spark, data_dir).select(
        "customer_id", "cluster", "segment", "distance"
    )


ASSIGNED_SEGMENTS_SQL = (
    f"SELECT customer_id, cluster, segment, distance FROM {sql.MEMBER_SEGMENTS}"
)


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty segments in alphabetical order, for a chart legend."""
    return projection.build_legend(inputs.member_segments(spark, data_dir))


SEGMENT_LEGEND_SQL = f"""
SELECT segment, row_number() OVER (ORDER BY segment)::INT AS legend_position FROM {sql.MEMBER_SEGMENTS} GROUP BY segment
"""


def centre_set_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate centre sets by inertia and cluster balance on the member features."""
    candidates = centres.centre_sets(read_table(spark, data_dir, "centre_sets"))
    return centres.compare_centre_sets(
        inputs.member_features(spark, data_dir), candidates
    )


CENTRE_SET_INERTIA_SQL = f"""
WITH nearest AS (
    SELECT centre_id, {sql.SQUARED_DISTANCE} AS cost FROM {sql.MEMBER_FEATURES} LEFT JOIN centre_sets ON true
    QUALIFY row_number() OVER (PARTITION BY customer_id, set_name ORDER BY cost, centre_id) = 1)
SELECT set_name, count(*)::INT AS k, count(n)::INT AS used_centres, coalesce(max(n), 0) AS largest_cluster,
    coalesce(sum(cost), 0) AS inertia
FROM centre_sets
LEFT JOIN (SELECT centre_id, count(*) AS n, sum(cost) AS cost FROM nearest GROUP BY ALL) USING (centre_id)
GROUP BY set_name
"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean recency, mean spend, revenue and revenue share per segment."""
    return summaries.segment_profile(inputs.member_segments(spark, data_dir)).drop(
        "avg_frequency"
    )


SEGMENT_PROFILE_SQL = f"FROM {sql.profile(sql.MEMBER_SEGMENTS, 'segment')}"


def tier_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the members' rule-based tiers against their cluster segments."""
    return summaries.tier_segment_crosstab(
        score_customers(inputs.member_segments(spark, data_dir), FILE_RULES)
    )


TIER_SEGMENT_CROSSTAB_SQL = f"""
SELECT rfm_tier, segment, count(*) AS customers, sum(tiers.monetary)::DECIMAL(28, 2) AS revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY rfm_tier) AS tier_pct
FROM {sql.file_scores("member_orders")} tiers JOIN {sql.MEMBER_SEGMENTS} USING (customer_id) GROUP BY rfm_tier, segment
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members' monthly segment transitions over the last year, standardizing each snapshot independently."""
    monthly_metrics = snapshots.snapshot_metrics(
        inputs.member_orders(spark, data_dir), _MIGRATION_SNAPSHOTS, FILE_RULES
    )
    segments = centres.assign_segments(
        standardize(monthly_metrics, ["snapshot_date"]),
        inputs.load_active_centres(spark, data_dir),
    )
    transitions = snapshots.count_transitions(
        segments, "segment", _MIGRATION_SNAPSHOTS[0]
    ).drop("added_revenue", "share_pct")
    return transitions.withColumnsRenamed(
        {"from_label": "from_segment", "to_label": "to_segment"}
    )


SEGMENT_MIGRATION_SQL = f"""
WITH seen AS {sql.expand_by_snapshot("member_orders", _MIGRATION_SNAPSHOTS)},
monthly AS {sql.file_metrics("seen", as_of="snapshot_date", by="snapshot_date")},
segments AS {sql.assign_nearest_centre(sql.with_z_scores("monthly", by="snapshot_date"), "customer_id, snapshot_date")}
SELECT later.snapshot_date, coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment,
    count(*) AS customers
FROM segments later LEFT JOIN segments earlier
    ON earlier.customer_id = later.customer_id AND earlier.snapshot_date + INTERVAL 1 MONTH = later.snapshot_date
WHERE later.snapshot_date > DATE '{_MIGRATION_SNAPSHOTS[0]}' GROUP BY ALL
"""


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratio of each principal component."""
    return projection.principal_components(
        inputs.member_features(spark, data_dir)
    ).to_frame(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each member's features onto the first two principal components."""
    return projection.with_pca_projection(
        inputs.member_features(spark, data_dir)
    ).select("customer_id", "pc1", "pc2")


def segment_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the 2D PCA projection into a grid and count members per segment and cell."""
    return projection.build_scatter_grid(
        projection.with_pca_projection(inputs.member_segments(spark, data_dir))
    )


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores on a reproducible sample of 5,000 members to measure segment separation."""
    active_centres = inputs.load_active_centres(spark, data_dir)
    sample = centres.assign_segments(
        sampled_silhouettes(inputs.member_features(spark, data_dir), [active_centres]),
        active_centres,
    )
    return sample.select(
        "customer_id", "cluster", col("silhouettes")[0].alias("silhouette")
    )


def segment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 200 members per segment, for plots and campaign control groups."""
    sample = sample_customers(
        inputs.member_segments(spark, data_dir), SAMPLE_PER_SEGMENT, SEED, ["segment"]
    )
    return sample.select(
        "customer_id", "segment", "monetary", col("group_size").alias("segment_size")
    )


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive up to 16 decision rules on recency, frequency and spend that approximate the members' segments."""
    active_centres = inputs.load_active_centres(spark, data_dir)
    members = centres.assign_segments(
        inputs.member_features(spark, data_dir), active_centres
    )
    return explanation.explain_segments(members, active_centres.segments)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in member metrics relative to the saved model's training snapshot."""
    snapshot_dates = month_starts(inputs.SNAPSHOT_DAY, 7)
    members = snapshots.snapshot_metrics(
        inputs.member_orders(spark, data_dir), snapshot_dates, FILE_RULES
    )
    return drift.compute_metric_drift(members, inputs.HALF_YEAR_BEFORE)


METRIC_DRIFT_SQL = f"""
WITH metrics AS (
    SELECT day::DATE AS snapshot_date, (day::DATE - max(order_date))::DECIMAL(28, 2) AS recency_days,
        count(order_id)::DECIMAL(28, 2) AS frequency, coalesce(sum(order_value), 0)::DECIMAL(28, 2) AS monetary
    FROM member_orders, generate_series(DATE '{inputs.HALF_YEAR_BEFORE}', {sql.SNAPSHOT}, INTERVAL 1 MONTH) days(day)
    WHERE customer_id NOTNULL AND {sql.FILE_RULE} AND order_date < day GROUP BY day, customer_id
), amounts AS (
    UNPIVOT metrics ON recency_days, frequency, monetary INTO NAME feature VALUE amount
), baseline AS (
    SELECT feature, list(amount ORDER BY amount) AS ascending, avg(amount) AS mean_then,
        if(min(amount) = max(amount), 1, stddev_pop(amount)) AS deviation
    FROM amounts WHERE snapshot_date = DATE '{inputs.HALF_YEAR_BEFORE}' GROUP BY feature
), cuts AS (
    SELECT feature, [ascending[(j * len(ascending) + 9) // 10] FOR j IN range(1, 10)] AS cuts FROM baseline
), binned AS (
    SELECT snapshot_date, feature, amount, len([cut FOR cut IN cuts IF cut < amount]) AS own_bin
    FROM amounts JOIN cuts USING (feature)
), shares AS (
    SELECT snapshot_date, feature, bin, count(*) AS customers, avg(amount) AS mean_now,
        greatest(count(*) FILTER (own_bin = bin) / count(*), 0.0001) AS part
    FROM binned, range(10) bins(bin) GROUP BY ALL
)
SELECT a.snapshot_date, feature, a.customers, any_value((a.mean_now - mean_then) / deviation) AS mean_shift,
    sum((a.part - b.part) * ln(a.part / b.part)) AS psi
FROM shares a JOIN shares b USING (feature, bin) JOIN baseline USING (feature)
WHERE b.snapshot_date = DATE '{inputs.HALF_YEAR_BEFORE}' AND a.snapshot_date > b.snapshot_date GROUP BY ALL
"""

"""K-Means segmentation queries: 10 initializations from seed 42, with at most 300 iterations each."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.clustering import kmeans, selection
from patronage.clustering.centres import COORDINATES
from patronage.clustering.model import SegmentModel
from patronage.clustering.scaling import FEATURES, log_scale, standardize
from patronage.clustering.stability import segment_agreement
from patronage.operators.scoring import SCORES, score_orders
from patronage.operators.snapshots import snapshot_metrics
from patronage.plans.full_run import run_segmentation_pipeline, read_reports
from patronage.plans.segmentation import segment_scores
from patronage.queries import inputs
from patronage.rules import FILE_RULES
from patronage.sources.storage import materialize, new_run_folder


def segment_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the export's score file into five named segments and save them with the k sweep and PCA projection."""
    run_dir = new_run_folder(spark, "segment-scores")
    inputs.write_score_file(spark, data_dir, run_dir)
    scores_path, segments_path, diagnostics_path = (
        posixpath.join(run_dir, name) for name in ("scores", "segments", "diagnostics")
    )
    return segment_scores(spark, scores_path, segments_path, diagnostics_path).segments


def export_to_segments_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and cluster the CSV export in one restartable run, and return the segment profile."""
    run_dir = new_run_folder(spark, "full-run")
    return run_segmentation_pipeline(
        spark,
        inputs.write_raw_export(spark, data_dir, run_dir),
        run_dir,
        inputs.SNAPSHOT_DAY,
    )


def full_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and cluster the CSV export, and return the run's tier summary, k sweep and PCA projection."""
    run_dir = new_run_folder(spark, "full-run")
    run_segmentation_pipeline(
        spark,
        inputs.write_raw_export(spark, data_dir, run_dir),
        run_dir,
        inputs.SNAPSHOT_DAY,
        reports=True,
    )
    return read_reports(spark, run_dir)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit K-Means on the members and return the best fit's five named centres with customer counts and inertia."""
    centres = kmeans.summarize_clusters(
        spark, kmeans.fit_kmeans(inputs.member_features(spark, data_dir))
    )
    return centres.select(
        "segment", col("cluster").cast("int"), *COORDINATES, "customers", "inertia"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit K-Means on the current members, warm-starting from the active centres and preserving their IDs."""
    active_centres = inputs.load_active_centres(spark, data_dir)
    return kmeans.summarize_clusters(
        spark,
        kmeans.refit(inputs.member_features(spark, data_dir), active_centres),
        active_centres.ids,
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia, silhouette score and centres of the best fit on the members for each k from 2 to 10."""
    members = inputs.member_features(spark, data_dir)
    return selection.build_sweep_table(
        members, kmeans.fit_models(members, selection.CANDIDATE_COUNTS)
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each k from 2 to 10 by the elbow method and silhouette score, and flag the best one."""
    return selection.choose_cluster_count(k_sweep(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's segment across ten independent fits to measure sensitivity to initialization."""
    members = inputs.member_features(spark, data_dir)
    return segment_agreement(
        members, [fit.centres() for fit in kmeans.fit_all_initializations(members)]
    )


def segment_on_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members on their RFM scores (1 to 5) instead of the underlying metrics."""
    scores = score_orders(
        inputs.member_orders(spark, data_dir), inputs.SNAPSHOT_DAY, FILE_RULES
    )
    return kmeans.segment(scores.select("customer_id", *SCORES), features=SCORES)


def segment_on_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the main shop's customers on log-scaled metrics so that the guest account does not dominate."""
    customers = standardize(
        inputs.file_rule_metrics(inputs.shop_orders(spark, data_dir)),
        transform=log_scale,
    )
    return kmeans.segment(customers.select("customer_id", *FEATURES))


def kmeans_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers with a separate five-cluster model per sales channel, fitted on its log-scaled metrics."""
    metrics = inputs.file_rule_metrics(inputs.shop_orders(spark, data_dir), "channel")
    return kmeans.segment_by_group(
        standardize(metrics, ["channel"], log_scale), ["channel"]
    ).drop(*FEATURES)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the snapshot from six months ago, then reload it to segment members at both dates."""
    snapshot_dates = [inputs.HALF_YEAR_BEFORE, inputs.SNAPSHOT_DAY]
    members = materialize(
        snapshot_metrics(
            inputs.member_orders(spark, data_dir), snapshot_dates, FILE_RULES
        )
    )
    model_path = new_run_folder(spark, "segment-model")
    SegmentModel.fit(members.filter(col("snapshot_date") == snapshot_dates[0])).save(
        spark, model_path
    )
    return (
        SegmentModel.load(spark, model_path)
        .assign(members)
        .select("snapshot_date", "customer_id", *FEATURES, "segment")
    )

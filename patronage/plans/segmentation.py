"""Cluster scored customers into named segments."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from patronage.clustering import kmeans
from patronage.clustering.projection import with_pca_projection
from patronage.clustering.scaling import log_scale, standardize
from patronage.clustering.selection import CANDIDATE_COUNTS, build_sweep_table
from patronage.functions.scores import TIER_NAMES
from patronage.operators.summaries import segment_profile
from patronage.sources import schemas
from patronage.sources.csv_files import read_csv, save_csv, write_csv
from patronage.sources.storage import materialize, require_no_path_overlap

log = logging.getLogger(__name__)

# Segment label for customers with no dated orders, and therefore no recency to cluster on.
UNSCORED = "Unscored"


@dataclass(frozen=True)
class SegmentedScores:
    """The segment file read back from storage, and its profile sorted by descending revenue."""

    segments: DataFrame
    profile: DataFrame


def segment_scores(
    spark: SparkSession,
    scores_path: str,
    segments_path: str,
    diagnostics_folder: str | None = None,
    k: int = kmeans.CLUSTER_COUNT,
    seed: int = kmeans.SEED,
    names: Sequence[str] = TIER_NAMES,
    text_ids: bool = False,
) -> SegmentedScores:
    """Cluster the customers in a score file on their z-scored metrics and overwrite the segment CSV folder.

    If ``diagnostics_folder`` is set, chart data is written there: inertia and silhouette for 2 to 10 clusters in
    ``k_sweep``, their centres in ``k_sweep_centres``, and each customer's first two principal components in
    ``projection``. The sweep and the final fit share the same passes over the data. ``text_ids`` must match the value
    used for scoring.
    """
    kmeans.validate_segment_names(k, names)
    require_no_path_overlap(spark, scores_path, segments_path)
    customers = standardize(
        read_csv(spark, scores_path, schemas.score_file_schema(text_ids))
    )
    cluster_counts = sorted({k, *CANDIDATE_COUNTS}) if diagnostics_folder else [k]
    models = kmeans.fit_models(
        customers, cluster_counts, settings=kmeans.FitSettings(seed=seed)
    )
    segmented = kmeans.with_fitted_segments(customers, models[k].centres(names))

    if diagnostics_folder:
        sweep = build_sweep_table(
            customers, {count: models[count] for count in CANDIDATE_COUNTS}, seed
        )
        write_csv(sweep.drop("centres"), posixpath.join(diagnostics_folder, "k_sweep"))
        centres = sweep.select("k", to_json("centres").alias("centres"))
        write_csv(centres, posixpath.join(diagnostics_folder, "k_sweep_centres"))
        projection = with_pca_projection(segmented).select(
            "customer_id", "segment", "pc1", "pc2"
        )
        write_csv(projection, posixpath.join(diagnostics_folder, "projection"))

    profile = materialize(segment_profile(segmented))
    log.info(
        "segments of %s: %s", scores_path, [row.asDict() for row in profile.take(k)]
    )
    return SegmentedScores(
        save_csv(
            schemas.conform_to_schema(segmented, schemas.segment_file_schema(text_ids)),
            segments_path,
        ),
        profile,
    )


def with_log_segments(scores: DataFrame, k: int = kmeans.CLUSTER_COUNT) -> DataFrame:
    """Add a ``segment`` fitted on log-scaled metrics. Customers with null recency skip the fit and get ``UNSCORED``."""
    has_recency = col("recency_days").isNotNull()
    clustered = kmeans.segment(
        standardize(scores.filter(has_recency), transform=log_scale), k
    )
    unscored = scores.filter(~has_recency).withColumn("segment", lit(UNSCORED))
    return clustered.select(*unscored.columns).unionByName(unscored)

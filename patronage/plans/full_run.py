"""Resumable end-to-end pipeline for cleaning, scoring and clustering."""

import logging
import posixpath
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from patronage.clustering.kmeans import SEED
from patronage.operators.summaries import segment_profile, tier_summary
from patronage.plans.cleaning import clean_export
from patronage.plans.scoring import score_export
from patronage.plans.segmentation import segment_scores
from patronage.sources import schemas
from patronage.sources.csv_files import read_csv, write_csv
from patronage.sources.storage import (
    is_complete,
    mark_complete,
    pin_arguments,
    read_pinned_arguments,
    qualified_path,
)

log = logging.getLogger(__name__)

REPORTS_SCHEMA = (
    "report string, item string, customers bigint, avg_monetary double, total_revenue double, pct double, "
    "inertia double, silhouette double, centres array<array<double>>, segment string, pc1 double, pc2 double"
)


def run_segmentation_pipeline(
    spark: SparkSession,
    input_path: str,
    folder: str,
    as_of: date | None = None,
    seed: int = SEED,
    text_ids: bool = False,
    line_breaks: bool = True,
    reports: bool = False,
) -> DataFrame:
    """Build named customer segments from a raw CSV export and return the segment profile.

    ``folder`` must be dedicated to a single run, which writes ``validation``, ``findings``, ``clean_orders``,
    ``scores`` and ``segments`` to it as CSV. Each stage reads the previous stage's output only after it is marked
    complete. Rerunning with the same folder resumes from the first incomplete stage.

    Args:
        as_of: The snapshot date. Defaults to the date the run first started, even after a restart.
        text_ids: Keep ids as strings instead of parsing them as numbers.
        line_breaks: Whether the export may contain multiline fields. If false, Spark can split a large file.
        reports: Also write ``tier_summary``, ``segment_profile``, the cluster-count sweep and the ``projection``.
    """
    as_of = as_of or read_pinned_arguments(spark, folder).get("as_of", date.today())
    source_path = qualified_path(spark, input_path)
    pin_arguments(
        spark, folder, input_path=source_path, as_of=as_of, seed=seed, text_ids=text_ids
    )
    path_for = partial(posixpath.join, folder)
    clean_path, scores_path, segments_path = map(
        path_for, ("clean_orders", "scores", "segments")
    )

    def compute_profile() -> DataFrame:
        return segment_profile(
            read_csv(spark, segments_path, schemas.segment_file_schema(text_ids))
        )

    def write_summaries() -> None:
        write_csv(
            tier_summary(
                read_csv(spark, scores_path, schemas.score_file_schema(text_ids))
            ),
            path_for("tier_summary"),
        )
        write_csv(compute_profile(), path_for("segment_profile"))

    run_clustering = partial(
        segment_scores, spark, scores_path, segments_path, seed=seed, text_ids=text_ids
    )
    stages = [
        (
            [clean_path],
            partial(
                clean_export,
                spark,
                input_path,
                clean_path,
                line_breaks=line_breaks,
                report_folder=folder,
            ),
        ),
        (
            [scores_path],
            partial(
                score_export,
                spark,
                clean_path,
                scores_path,
                as_of,
                text_ids,
                line_breaks,
            ),
        ),
    ]
    if reports:
        stages += [
            ([segments_path, path_for("projection")], partial(run_clustering, folder)),
            ([path_for("tier_summary")], write_summaries),
        ]
    else:
        stages += [([segments_path], run_clustering)]
    can_skip = True
    for output_paths, run_stage in stages:
        can_skip = can_skip and all(is_complete(spark, path) for path in output_paths)
        if can_skip:
            log.info("keeping %s from an earlier attempt", ", ".join(output_paths))
        else:
            run_stage()
            for path in output_paths:
                mark_complete(spark, path)
    return compute_profile()


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Union a completed run's tier summary, sweep and projection, with one row per ``report`` and ``item``."""

    def read_report(name: str, schema: str) -> DataFrame:
        df = read_csv(spark, posixpath.join(folder, name), schema)
        return df.withColumnRenamed(df.columns[0], "item")

    tier_schema = "rfm_tier string, customers bigint, avg_monetary double, total_revenue double, pct double, position int"
    centres = read_report("k_sweep_centres", "k string, centres string")
    sweep = read_report("k_sweep", "k string, inertia double, silhouette double").join(
        centres, "item"
    )
    reports = {
        "tier_summary": read_report("tier_summary", tier_schema),
        "sweep": sweep.withColumn(
            "centres", from_json("centres", "array<array<double>>")
        ),
        "projection": read_report(
            "projection", "customer_id string, segment string, pc1 double, pc2 double"
        ),
    }
    labelled = (df.withColumn("report", lit(name)) for name, df in reports.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    return schemas.conform_to_schema(combined, REPORTS_SCHEMA)

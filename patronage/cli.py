"""Command-line interface with one subcommand per job. Each job returns a DataFrame whose first rows are printed."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.clustering.centres import centre_set
from patronage.clustering.kmeans import CLUSTER_COUNT, SEED
from patronage.functions.days import month_starts
from patronage.functions.scores import TIER_NAMES
from patronage.operators.outliers import FENCE_MULTIPLIER
from patronage.operators.summaries import summarize_customers_by, tier_summary
from patronage.plans.backfill import backfill_scores, read_snapshots, write_snapshots
from patronage.plans.cleaning import clean_export, load_with_quarantine
from patronage.plans.full_run import run_segmentation_pipeline
from patronage.plans.history import TierHistory
from patronage.plans.refresh import ScoreStore
from patronage.plans.scoring import (
    KPIS_TABLE,
    SCORES_TABLE,
    export_winback_list,
    publish_scores,
    score_export,
)
from patronage.plans.segmentation import segment_scores
from patronage.plans.uploads import UploadStore, report_findings
from patronage.queries.catalog import all_queries
from patronage.session import build_session
from patronage.sources import schemas
from patronage.sources.csv_files import read_export
from patronage.sources.storage import require_no_path_overlap
from patronage.sources.tables import map_order_columns, read_database, read_source
from patronage.streaming import alerts, changes, ingest, spells, totals
from patronage.streaming.deliveries import read_stream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame]
Argument = tuple[str, dict]

_COMMANDS: dict[Job, Sequence[Argument]] = {}


def _command(*arguments: Argument) -> Callable[[Job], Job]:
    """Register a function as a subcommand. Its name and docstring become the command's name and help text."""

    def register(job: Job) -> Job:
        _COMMANDS[job] = arguments
        return job

    return register


def _argument(name: str, description: str, **options: object) -> Argument:
    return name, {"help": description, **options}


def _binding(text: str) -> tuple[str, str]:
    required_col, separator, source_col = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            "expected REQUIRED=SOURCE, such as customer_id=buyer"
        )
    return required_col, source_col


_CSV_ARG = _argument("input", "headed CSV file or folder")
_ARRIVALS_ARG = _argument("arrivals", "folder in which Parquet files arrive")
_OUTPUT_ARG = _argument("output", "folder to write to")
_ORDERS_ARGS = (
    _argument("orders", "order table, as a Parquet path or a table name"),
    _argument("--jdbc-url", "read the order table from this database"),
    _argument(
        "--bind",
        "REQUIRED=SOURCE for a column with another name",
        type=_binding,
        action="append",
        default=[],
    ),
)
_AS_OF_ARG = _argument(
    "--as-of",
    "snapshot day (default: today)",
    type=date.fromisoformat,
    default=date.today(),
)
_PINNED_AS_OF_ARG = _argument(
    "--as-of",
    "snapshot day (default: the day of the first start)",
    type=date.fromisoformat,
)
_SEED_ARG = _argument(
    "--seed", "seed of the first K-Means start", type=int, default=SEED
)
_TEXT_IDS_ARG = _argument(
    "--text-ids", "take ids as spelled rather than as numbers", action="store_true"
)
_SINGLE_LINE_ARG = _argument(
    "--single-line",
    "no field holds a line break, so files may be split",
    action="store_true",
)


def _read_order_source(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.jdbc_url:
        return read_database(
            spark,
            args.jdbc_url,
            args.orders,
            dict(args.bind).get("order_id", "order_id"),
        )
    return read_source(spark, args.orders)


def _orders(spark: SparkSession, args: Arguments) -> DataFrame:
    return map_order_columns(_read_order_source(spark, args), dict(args.bind))


@_command(
    _CSV_ARG,
    _OUTPUT_ARG,
    _PINNED_AS_OF_ARG,
    _SEED_ARG,
    _TEXT_IDS_ARG,
    _SINGLE_LINE_ARG,
    _argument(
        "--reports",
        "also save tier summary, segment profile, sweep and projection",
        action="store_true",
    ),
)
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean, score and cluster a CSV export, or resume an interrupted run."""
    options = {
        "text_ids": args.text_ids,
        "line_breaks": not args.single_line,
        "reports": args.reports,
    }
    return run_segmentation_pipeline(
        spark, args.input, args.output, args.as_of, args.seed, **options
    )


@_command(
    _CSV_ARG,
    _OUTPUT_ARG,
    _argument(
        "--multiplier",
        "fence distance in interquartile ranges",
        type=float,
        default=FENCE_MULTIPLIER,
    ),
    _argument(
        "--strict", "stop if the null or format check fails", action="store_true"
    ),
    _SINGLE_LINE_ARG,
    _argument(
        "--reports",
        "folder for the validation report and the findings (default: OUTPUT_reports)",
    ),
)
def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a CSV export, save the findings, and write the export with value outliers removed."""
    reports_dir = args.reports or f"{args.output.rstrip('/')}_reports"
    multiline = not args.single_line
    return clean_export(
        spark,
        args.input,
        args.output,
        args.multiplier,
        args.strict,
        multiline,
        reports_dir,
    ).report


@_command(
    _argument(
        "input",
        "CSV file, folder of CSV files with any headers, or Parquet table of uploads",
    ),
    _OUTPUT_ARG,
)
def check_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate each CSV file separately and save the issues its sender needs to fix."""
    return report_findings(spark, args.input, args.output).drop("file_id")


@_command(_CSV_ARG, _OUTPUT_ARG, _AS_OF_ARG, _TEXT_IDS_ARG, _SINGLE_LINE_ARG)
def score_file(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the customers in a cleaned CSV export and write a score file."""
    result = score_export(
        spark, args.input, args.output, args.as_of, args.text_ids, not args.single_line
    )
    return tier_summary(result.scores)


@_command(
    _CSV_ARG,
    _OUTPUT_ARG,
    _argument("--k", "number of segments", type=int, default=CLUSTER_COUNT),
    _argument(
        "--names",
        "at least k segment names, from the highest spend down",
        nargs="+",
        default=TIER_NAMES,
    ),
    _SEED_ARG,
    _TEXT_IDS_ARG,
    _argument("--diagnostics", "folder for the cluster-count sweep and the projection"),
)
def segment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster a score file into named segments."""
    options = {
        "k": args.k,
        "seed": args.seed,
        "names": args.names,
        "text_ids": args.text_ids,
    }
    return segment_scores(
        spark, args.input, args.output, args.diagnostics, **options
    ).profile


@_command(
    _CSV_ARG,
    _OUTPUT_ARG,
    _argument("quarantine", "folder for the rows that fail"),
    _SINGLE_LINE_ARG,
)
def load_strict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the valid rows of a CSV export as typed orders and quarantine the rest."""
    for output_path in (args.output, args.quarantine):
        require_no_path_overlap(spark, args.input, output_path)
    result = load_with_quarantine(
        read_export(spark, args.input, not args.single_line),
        args.output,
        args.quarantine,
    )
    return result.quarantine.groupBy("failed_columns").count()


@_command(_argument("files", "table of file_id, file_name and content"), _OUTPUT_ARG)
def load_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new CSV uploads into a typed order table and list the rejected files."""
    store = UploadStore(spark, args.output)
    store.load(read_source(spark, args.files))
    return store.rejected_files()


@_command(
    *_ORDERS_ARGS,
    _OUTPUT_ARG,
    _AS_OF_ARG,
    _argument("--scores-table", "name of the score table", default=SCORES_TABLE),
    _argument("--kpis-table", "name of the table of tier cards", default=KPIS_TABLE),
)
def score_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score an order table and publish the scores and tier KPIs as named tables."""
    publish_scores(
        _orders(spark, args),
        args.as_of,
        args.output,
        args.scores_table,
        args.kpis_table,
    )
    return spark.table(args.kpis_table).orderBy("position")


@_command(*_ORDERS_ARGS, _OUTPUT_ARG, _AS_OF_ARG)
def winback(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a win-back list of inactive At-Risk customers."""
    return export_winback_list(_orders(spark, args), args.as_of, args.output).orderBy(
        "priority"
    )


@_command(
    *_ORDERS_ARGS,
    _OUTPUT_ARG,
    _AS_OF_ARG,
    _argument(
        "--months",
        "number of month starts up to the snapshot day",
        type=int,
        default=12,
    ),
    _argument(
        "--redo",
        "replace these snapshots even if they are complete",
        action="store_true",
    ),
)
def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missing or incomplete monthly score snapshots."""
    write_fn = write_snapshots if args.redo else backfill_scores
    write_fn(_orders(spark, args), month_starts(args.as_of, args.months), args.output)
    return (
        read_snapshots(spark, args.output)
        .groupBy("snapshot_date")
        .count()
        .orderBy("snapshot_date")
    )


@_command(*_ORDERS_ARGS, _OUTPUT_ARG, _AS_OF_ARG)
def history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the tiers for a snapshot date into the tier history."""
    tier_history = TierHistory(spark, args.output)
    tier_history.merge(_orders(spark, args), args.as_of)
    return (
        tier_history.read()
        .groupBy("valid_from")
        .count()
        .orderBy("valid_from", ascending=False)
    )


@_command(
    *_ORDERS_ARGS,
    _OUTPUT_ARG,
    _AS_OF_ARG,
    _argument("--changes", "table of order changes; leave out to start over"),
)
def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the stored totals and scores, or update them incrementally from order changes."""
    store = ScoreStore(spark, args.output)
    if not args.changes or not store.is_built():
        store.build(_orders(spark, args), args.as_of)
    if args.changes:
        store.refresh(read_source(spark, args.changes), args.as_of)
    return tier_summary(store.scores.read())


@_command(_ARRIVALS_ARG, _OUTPUT_ARG)
def stream_validation(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and clean new ingestion batches."""
    store = ingest.validate_cycles(
        read_stream(spark, args.arrivals, schemas.EXPORTED_ORDERS), args.output
    )
    return store.reports.read().orderBy("batch_id", ascending=False)


@_command(_ARRIVALS_ARG, _OUTPUT_ARG, _AS_OF_ARG)
def stream_scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean new ingestion batches and rescore all customers."""
    export_stream = read_stream(spark, args.arrivals, schemas.EXPORTED_ORDERS)
    return tier_summary(
        ingest.clean_and_rescore_stream(export_stream, args.output, args.as_of)
    )


@_command(_ARRIVALS_ARG, _OUTPUT_ARG, _AS_OF_ARG)
def stream_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update each customer's metrics with new orders."""
    return totals.maintain_customer_metrics(
        read_stream(spark, args.arrivals, schemas.ORDERS), args.output, args.as_of
    )


@_command(_ARRIVALS_ARG, _OUTPUT_ARG)
def stream_revenue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update daily revenue per channel with new orders."""
    return totals.keep_daily_revenue(
        read_stream(spark, args.arrivals, schemas.LOADED_ORDERS), args.output
    )


@_command(_ARRIVALS_ARG, _OUTPUT_ARG, _AS_OF_ARG)
def stream_spells(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update each customer's activity spells (sessions) with new orders."""
    return spells.maintain_activity_spells(
        read_stream(spark, args.arrivals, schemas.ORDERS), args.output, args.as_of
    )


@_command(
    *_ORDERS_ARGS,
    _argument("centres", "table of centre sets"),
    _ARRIVALS_ARG,
    _OUTPUT_ARG,
    _PINNED_AS_OF_ARG,
    _argument(
        "--frozen-at",
        "day whose customers set the scale",
        type=date.fromisoformat,
        required=True,
    ),
    _argument("--centre-set", "name of the set of centres", default="current"),
)
def stream_segments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the segments of customers with new orders. Incoming files must match the order table's schema."""
    centres = centre_set(read_source(spark, args.centres), args.centre_set)
    model = totals.load_or_create_model(
        _orders(spark, args), args.frozen_at, centres, args.output
    )
    order_stream = read_stream(
        spark, args.arrivals, _read_order_source(spark, args).schema
    )
    segments_df = totals.maintain_segments(
        map_order_columns(order_stream, dict(args.bind)), model, args.output, args.as_of
    )
    return summarize_customers_by(segments_df, ["segment"])


@_command(_ARRIVALS_ARG, _OUTPUT_ARG)
def stream_dedup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate incoming orders, keeping the latest load of each."""
    return changes.keep_latest_loads(
        read_stream(spark, args.arrivals, schemas.LOADED_ORDERS), args.output
    ).orders


@_command(*_ORDERS_ARGS, _ARRIVALS_ARG, _OUTPUT_ARG)
def stream_merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge incoming changes into a copy of the order table."""
    change_stream = read_stream(spark, args.arrivals, schemas.ORDER_CHANGES)
    return changes.merge_changes(
        _orders(spark, args), change_stream, args.output
    ).orders


@_command(_ARRIVALS_ARG, _OUTPUT_ARG)
def stream_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply incoming changes to each customer's live totals."""
    return changes.keep_live_totals(
        read_stream(spark, args.arrivals, schemas.ORDER_CHANGES), args.output
    )


@_command(*_ORDERS_ARGS, _ARRIVALS_ARG, _OUTPUT_ARG)
def stream_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Raise alerts for incoming changes whose value is outside the order table's outlier fences."""
    fences = alerts.get_or_create_fences(_orders(spark, args), args.output)
    return alerts.upsert_alerts(
        read_stream(spark, args.arrivals, schemas.ORDER_CHANGES), fences, args.output
    )


@_command(
    _argument("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME"),
    _argument("data_dir", "folder that holds the tables"),
    _argument("--output", "new Parquet folder for the whole result"),
)
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a folder of Parquet tables."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        "patronage", description="Validate orders, score customers and segment them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, options in arguments:
            subparser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    args.job(build_session(), args).show(truncate=False)

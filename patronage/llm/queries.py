"""Queries that run the text operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, octet_length, sha2, size, transform

from patronage.llm.columns import coalesce_empty, array_sum
from patronage.llm.decontamination import detect_contamination
from patronage.llm.jaccard import near_duplicate_groups
from patronage.llm.line_dedup import remove_duplicate_lines
from patronage.llm.mixing import cyclic_weights, plan_mix
from patronage.llm.quality import clean_lines
from patronage.llm.repeats import RepeatSettings, remove_repeated_substrings
from patronage.llm.secret_scan import PATTERN_KINDS, find_secrets
from patronage.llm.spans import span_report
from patronage.sources.tables import read_table

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
PASSAGE_WORDS = 51


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and line removal statistics."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    removal_cols = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )
    cleaned_df = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *removal_cols
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    return span_report(
        find_secrets(read_table(spark, data_dir, "documents")), PATTERN_KINDS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination status and matching benchmark items."""
    contamination_df = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select("doc_id", "contaminated", "similarity", "item_ids")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder.

    Fifty words are often shorter than 400 bytes, so passages of over 50 words shared with other documents are also
    counted, whether or not they are removed.
    """
    n_bytes = octet_length(coalesce_empty("text")).cast("long")
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"),
        RepeatSettings(passage_words=PASSAGE_WORDS),
    )
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("shared_passages").cast("long").alias("n_shared_passages"),
        array_sum(
            transform("shared_passages", lambda span: span.end - span.start)
        ).alias("n_shared_bytes"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing the blocks of lines that it shares with earlier documents."""
    deduped_df = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_deleted_lines", "copied_from", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix 1.5 times the size of the corpus."""
    plan_df = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHT_CYCLE)
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")

"""Build a training mix from raw documents: clean, deduplicate lines and documents, decontaminate, and mix sources.

Each stage consumes the previous stage's output, and all but the last return the same schema. Null, empty and
duplicate rows are handled as documented by each operator, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from patronage.llm.columns import WORD_PATTERN
from patronage.llm.decontamination import detect_contamination
from patronage.llm.jaccard import drop_near_duplicates
from patronage.llm.line_dedup import remove_duplicate_lines
from patronage.llm.mixing import cyclic_weights, mix_sources
from patronage.llm.quality import clean_lines
from patronage.llm.queries import SOURCE_WEIGHT_CYCLE
from patronage.llm.staging import staging, write_table
from patronage.sources.storage import new_run_folder
from patronage.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _replace_text(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {"text": col(column), "n_chars": length(column).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with cleaned text. Null and empty texts are dropped."""
    return _replace_text(clean_lines(docs).filter("kept"), "clean_text")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks duplicated from earlier documents, dropping any document this leaves without words."""
    has_words_left = (col("n_deleted_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return _replace_text(remove_duplicate_lines(docs).filter(has_words_left), "text")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = detect_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and ``epoch`` in which it is sampled, with its ``size`` in words."""
    mixed_df = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), cyclic_weights(SOURCE_WEIGHT_CYCLE)
    )
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    docs, (*filter_stages, (_, final_transform)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with staging(spark, "corpus-stages") as stage:
        for name, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir), name)
        return write_table(
            final_transform(spark, docs, sf_dir), new_run_folder(spark, "corpus")
        )

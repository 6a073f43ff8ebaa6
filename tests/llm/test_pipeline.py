"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import corpus_pipeline
from patronage.sources.tables import read_table
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    generate_sentence,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, doc_rows, benchmark_rows):
    with_conflicting_columns(
        create_documents_df(spark, doc_rows, SCHEMA), "kept", "size"
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_documents_df(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    benchmark_item = generate_sentence(0, 30)
    clean_texts = {
        1: generate_sentence(1, 200),
        2: generate_sentence(2, 40),
        3: generate_sentence(3, 40),
        4: generate_sentence(4, 50_000),
        None: generate_sentence(5, 40),
    }
    raw_texts = clean_texts | {
        2: f"Home | Shop | Contact\n{clean_texts[2]}",
        3: f"{clean_texts[3]}\n{clean_texts[2]}",
        10: None,
        11: "",
        12: generate_sentence(12, 40).replace(" ", "!! "),
        13: clean_texts[1],
        14: replace_words(clean_texts[1], 100),
        15: f"{generate_sentence(15, 40)} {benchmark_item}",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in raw_texts.items()]
    mixed_rows = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, [*rows, rows[0]], [(0, benchmark_item)])
    ).collect()
    first_epoch = [row for row in mixed_rows if row.epoch == 0]
    assert {row.doc_id: row.text for row in first_epoch} == clean_texts and len(
        first_epoch
    ) == len(clean_texts) + 1
    assert sum(row.size for row in mixed_rows) == 1.5 * sum(
        row.size for row in first_epoch
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_stages_handle_empty_input_and_preserve_document_schema(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, [], [])
    stage_dfs = [
        stage(spark, read_table(spark, input_dir, "documents"), input_dir)
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.collect() == [] for df in stage_dfs)
    assert all(
        df.dtypes == create_documents_df(spark, [], SCHEMA).dtypes
        for df in stage_dfs[:-1]
    )

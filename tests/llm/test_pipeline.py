"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_normalized_rows, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(99, 20)
ADDRESS = "someone@example.org"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_dataframe(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = [
        (1, generate_text(1, 300)),
        (None, generate_text(2, 300)),
        (3, generate_text(3, 40_000)),
    ]
    with_pii = [(4, f"{generate_text(4, 300)} {ADDRESS}")]
    contaminated = [(5, f"{generate_text(5, 300)} {ITEM}")]
    duplicates = [clean[0], (6, clean[0][1]), (7, f"{clean[2][1]} more")]
    low_quality = [
        (8, generate_text(8, 300).replace(" ", " | ")),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    texts = clean + with_pii + contaminated + duplicates + low_quality
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    schema = docs_df.schema.simpleString()
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == schema
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, folder))

    assert_rows_equal(
        stage_outputs["quality"].select("doc_id", "text"),
        clean + with_pii + contaminated + duplicates,
    )
    assert_rows_equal(
        stage_outputs["near_duplicates"].select("doc_id", "text"),
        clean + with_pii + contaminated,
    )
    assert_rows_equal(
        stage_outputs["decontamination"].select("doc_id", "text"), clean + with_pii
    )
    final_texts = dict(
        collect_normalized_rows(
            stage_outputs["pii"]
            .filter("n_chars = length(text)")
            .select("doc_id", "text")
        )
    )
    assert (
        final_texts == dict(clean) | {4: final_texts[4]}
        and ADDRESS not in final_texts[4]
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = [
        (doc_id, tuple(tokenizer.encode(text).ids))
        for doc_id, text in final_texts.items()
    ]
    assert_rows_equal(docs_df.select("doc_id", "ids"), expected)


def test_empty_corpus_produces_no_tokens(spark, folder):
    make_dataframe(spark, DOCUMENT_SCHEMA, []).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()

"""Check the built-in corpus queries against SQL or Python references on the test tables."""

import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.queries.expected import expected_sql
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import (
    find_pairs_within_radius,
    reference_components,
    reference_fingerprint,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_normalized_rows,
    make_dataframe,
)


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        collect_normalized_rows(
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.benchmark_overlap, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), expected_sql(query), folder)


def test_simhash_groups(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(
        fingerprints.values(), find_pairs_within_radius(fingerprints.values(), 3)
    )
    expected = [
        (
            doc_id,
            f"{fp % 2**64:016x}",
            min(n for n in fingerprints if fingerprints[n] in components[fp]),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, folder), expected)


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(queries.token_digests(spark, folder), expected)


def test_conversation_digests_cover_all_segments(spark):
    # Skewed synthetic data: one conversation has most of the turns, and one has a null ID.
    roles = "user", "assistant"
    conversations = {
        1: [(n, roles[n % 2], f"é{n}") for n in range(-5, 5_000)],
        None: [(3, "assistant", "first"), (None, "assistant", "last")],
        2: [(0, "user", "")],
    }

    def reference_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        formatted_length = len(transcript) + len(turns) * len("<|im_start|><|im_end|>")
        return (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            formatted_length,
        )

    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = make_dataframe(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    expected = [
        (conv_id, *reference_digests(turns)) for conv_id, turns in conversations.items()
    ]
    assert_rows_equal(queries.conversation_digests(turns_df), expected)
    assert queries.conversation_digests(turns_df.limit(0)).isEmpty()


def test_quality_verdicts(spark, folder, texts):
    counts_by_doc = {
        doc_id: reference_counts(text)[:5] for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in counts_by_doc.items()
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, folder).drop("kept", "failed_rules"), expected
    )


def test_document_licenses(spark, folder, texts):
    notice_pattern = re.compile("licen[cs]e|rights reserved", re.IGNORECASE)
    expected = [
        (doc_id, bool(notice_pattern.search(text))) for doc_id, text in texts.items()
    ]
    actual_df = queries.document_licenses(spark, folder).selectExpr(
        "doc_id", "license_ids <> ''"
    )
    assert any(has_notice for _, has_notice in expected)
    assert_rows_equal(actual_df, expected)


def test_surrogate_texts(spark, folder, texts, set_conf):
    set_conf({"spark.millrace.surrogate.secret": "made up for the test"})
    sensitive_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\w*\d\w{15,}|AKIA\w+"
    )
    results = collect_normalized_rows(queries.surrogate_texts(spark, folder))
    assert len(results) == len(texts) and any(
        n_replaced for _, _, n_replaced in results
    )
    for doc_id, text, n_replaced in results:
        sensitive_values = sensitive_pattern.findall(texts[doc_id])
        assert len(text) == len(texts[doc_id]) and not any(
            value in text for value in sensitive_values
        )
        assert n_replaced >= len(sensitive_values) and (text == texts[doc_id]) == (
            n_replaced == 0
        )

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.suffix_dedup import remove_repeats
from millrace.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, sort_suffixes
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


def reference_deduplication(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_length + 1):
            if (window := content[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(content),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            deduplicated,
        )
    return [results[row] for row in rows]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"ab", b"\xff", b"abc"]), st.integers(1, 90))
    ),
    st.sampled_from([16, 31, 32, 33, 62, 63, 100, 130]),
)
def test_sorts_suffixes_and_flags_repeats(parts, depth):
    text = b"".join(pattern * count for pattern, count in parts).ljust(depth)
    starts = np.arange(len(text) - depth + 1)
    order, is_repeat = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    windows = [text[start : start + depth] for start in order]
    assert sorted(order) == list(starts)
    assert windows == sorted(windows)
    assert list(is_repeat) == [a == b for a, b in zip([None, *windows], windows)]


@pytest.mark.parametrize(
    ("size", "bucket_size"), [(100, 2**18), (100, 300), (16, 5_000)]
)
def test_remove_repeats_matches_reference_across_bucket_sizes(spark, size, bucket_size):
    rng = random.Random(0)
    shared_text = generate_text(0, 400)
    boilerplate = generate_text(1, 13)
    texts = []
    for seed in range(10, 130):
        start = rng.randrange(len(shared_text))
        passage = shared_text[start : start + rng.choice([60, 90, 110, 400])]
        texts.append(
            f"{generate_text(seed, 25)}{passage}{generate_text(-seed, 20)}{boilerplate}{generate_text(seed * 999, 20)}"
        )
    rows = with_edge_case_rows(
        [*texts, *[texts[7]] * 30, "é" * 3_000, "x" + "é" * 80, shared_text * 3]
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        remove_repeats(docs_df, size, bucket_size), reference_deduplication(rows, size)
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = generate_text(0, 60).encode("ascii", "ignore").decode()[:100]
    rows = [(1, text[:50]), (2, text[50:]), (3, text), (4, text[:99]), (5, f"<{text}>")]
    actual_df = remove_repeats(documents(spark, rows).orderBy("doc_id").coalesce(1))
    expected = [(1, ()), (2, ()), (3, ()), (4, ()), (5, ((1, 101),))]
    assert_rows_equal(actual_df.select("doc_id", "removed"), expected)


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from millrace.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_normalized_rows,
    make_dataframe,
)

# Synthetic items covering long and short texts, shared prefixes, duplicates and nulls.
BENCHMARK_ITEMS = [(n, generate_text(1_000 + n, 12 + 3 * n)) for n in range(8)]
BENCHMARK_ITEMS += [
    (20 + n, f"{generate_text(500, 11)} {generate_text(501 + n, 6)}") for n in range(3)
]
BENCHMARK_ITEMS += [
    (30, "One, two!"),
    (31, generate_text(600, 7)),
    (32, "ab " * 12),
    (33, "?!"),
    (34, None),
]
BENCHMARK_ITEMS += [
    (35, "日本語のテキスト"),
    (None, generate_text(700, 15)),
    BENCHMARK_ITEMS[0],
    (40, BENCHMARK_ITEMS[1][1]),
]


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def runs(words, size):
    return [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def reference_contamination(rows, config):
    shingle_size = config.shingle_words
    shingle_index = defaultdict(set)
    for item_id, text in BENCHMARK_ITEMS:
        for window in runs(split_words(text), config.window_words):
            for shingle in runs(window, shingle_size):
                shingle_index[len(window), shingle].add((item_id, window))

    def is_match(passage, window):
        if config.min_containment == 1:
            return passage == window
        window_shingles = set(runs(window, shingle_size))
        min_overlap = math.ceil(
            Fraction(str(config.min_containment)) * len(window_shingles)
        )
        return len(window_shingles & set(runs(passage, shingle_size))) >= min_overlap

    for doc_id, text in rows:
        words, spans, item_ids = split_words(text), set(), set()
        for length in {length for length, _ in shingle_index if length <= len(words)}:
            for start, passage in enumerate(runs(words, length)):
                for shingle in runs(passage, shingle_size):
                    for item_id, window in shingle_index.get((length, shingle), ()):
                        if is_match(passage, window):
                            spans.add((start, start + length))
                            item_ids.add(item_id)
        n_matched_words = len({position for span in spans for position in range(*span)})
        yield doc_id, len(words), tuple(sorted(spans)), n_matched_words, tuple(
            sorted(item_ids - {None})
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [text.upper() for _, text in BENCHMARK_ITEMS if text]
    for seed in range(60):
        words = rng.choice([text for _, text in BENCHMARK_ITEMS if text]).split()
        excerpt = words[rng.randrange(3) :][: rng.choice([9, 10, 11, 40])]
        if seed % 3 == 0 and excerpt:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        passage = rng.choice([" ", ", ", "\n"]).join(excerpt)
        texts.append(
            f"{generate_text(seed, seed % 4 * 5)} {passage} {generate_text(-seed, seed % 3 * 5)}"
        )
    item_words = BENCHMARK_ITEMS[0][1].split()
    return with_edge_case_rows(
        [*texts, " ".join(item_words[:6]), " ".join(item_words[6:])]
    )


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        make_dataframe(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(12, 3, 0.7)])
def test_find_contamination_matches_reference_implementation(
    spark, rows, benchmark, matching
):
    expected = list(reference_contamination(rows, matching))
    assert 20 < sum(row[3] > 0 for row in expected) < len(rows) - 20
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(find_contamination(docs_df, benchmark, matching), expected)


def test_drops_only_contaminated_rows_without_broadcast_joins(
    spark, benchmark, as_if_large
):
    clean = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (2, None),
    ]
    contaminated = [(1, f"so {BENCHMARK_ITEMS[2][1]}."), (None, "ONE two")]
    result_df = drop_contaminated(
        with_conflicting_columns(documents(spark, clean + contaminated)), benchmark
    )
    assert_rows_equal(
        result_df,
        collect_normalized_rows(with_conflicting_columns(documents(spark, clean))),
    )


def test_salted_join_finds_all_matches_in_skewed_corpus(spark, benchmark, as_if_large):
    rows = [
        (n, f"{n} {BENCHMARK_ITEMS[1][1] if n % 5 else 'clean'}") for n in range(3_000)
    ]
    result_df = find_contamination(documents(spark, rows), benchmark)
    assert "_salt" in get_physical_plan(result_df)
    assert_rows_equal(result_df, reference_contamination(rows, MatchConfig()))


def test_empty_inputs_produce_no_matches(spark, benchmark):
    docs_df = documents(spark, [(1, "one two")])
    assert_rows_equal(
        find_contamination(docs_df, benchmark.limit(0)), [(1, 2, (), 0, ())]
    )
    assert find_contamination(docs_df.limit(0), benchmark).isEmpty()

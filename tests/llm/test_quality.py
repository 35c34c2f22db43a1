import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import quantiles
from millrace.llm.quality import (
    drop_low_quality,
    judge_quality,
    sketch_signals,
    text_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    assert_column_mapping,
    assert_rows_equal,
    get_physical_plan,
    collect_normalized_rows,
    make_dataframe,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_counts(text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in content),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(65 <= byte <= 90 for byte in content),
    )


def make_text_with_symbols(seed):
    return generate_text(seed, 100).replace(" ", "* ", 40)


def make_text_with_long_words(seed):
    return generate_text(seed, 100).replace(" ", "keiten ")


@pytest.fixture
def corpus(spark):
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(60)]
    rows += [(100 + n, make_text_with_symbols(n), "en", "code") for n in range(55)]
    rows += [(200 + n, make_text_with_long_words(n), None, None) for n in range(60)]
    rows += [(300 + n, generate_text(n, 100), "en", f"blog{n}") for n in range(400)]
    rows += [(None, generate_text(1, 100), "rare", "news"), rows[0]]
    outliers = [
        (-1, make_text_with_symbols(1), "en", "news"),
        (-2, make_text_with_long_words(1), "en", "news"),
        (-3, generate_text(1, 100), None, None),
        (-4, make_text_with_symbols(1), "en", "blog1"),
        (-5, generate_text(1, 100).upper(), "rare", "news"),
        (-6, generate_text(1, 49), "en", "news"),
        (-7, generate_text(1, 40) * 2, "en", "news"),
        (-8, None, "only", "nulls"),
    ]
    return with_conflicting_columns(make_dataframe(spark, SCHEMA, rows + outliers))


def test_text_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b c",
        "c a b",
        "#a *|\n#a *|\n",
        generate_text(0, 300_000),
    ]
    assert_column_mapping(
        spark, text_counts, "string", {text: reference_counts(text) for text in texts}
    )


def test_quality_thresholds_are_computed_per_group(corpus):
    verdicts_df = judge_quality(corpus)
    assert verdicts_df.count() == corpus.count()
    assert_rows_equal(
        verdicts_df.filter("NOT kept AND NOT base_failed").select(
            "doc_id", "failed_rules"
        ),
        [
            (-1, ("symbols",)),
            (-2, ("word_length",)),
            (-3, ("word_length",)),
            (-4, ("symbols",)),
            (-5, ("capitals",)),
        ],
    )
    base_failed_df = verdicts_df.filter("base_failed").select("doc_id", "kept")
    assert_rows_equal(base_failed_df, [(-6, False), (-7, False), (-8, False)])


def test_drop_low_quality_preserves_columns_and_evaluates_udf_once(corpus):
    filtered_df = drop_low_quality(corpus)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows_equal(
        filtered_df,
        collect_normalized_rows(corpus.filter("doc_id >= 0 OR doc_id IS NULL")),
    )


def test_filters_new_batch_using_merged_historical_sketches(spark, corpus):
    sketches = [
        sketch_signals(corpus.filter(F.pmod("doc_id", F.lit(2)) == n)) for n in (0, 1)
    ]
    new_batch = [
        (1, make_text_with_symbols(7), "en", "code"),
        (2, make_text_with_symbols(7), "en", "news"),
    ]
    filtered_df = drop_low_quality(
        make_dataframe(spark, SCHEMA, new_batch),
        sketches=sketches[0].union(sketches[1]),
    )
    assert_rows_equal(filtered_df, new_batch[:1])


def test_quantile_estimates_are_within_relative_error(spark):
    rng = random.Random(0)
    values = [0.0] * 500 + [rng.lognormvariate(0, 3) for _ in range(4_500)]
    df = make_dataframe(
        spark, "part long, value double", [(n % 7, v) for n, v in enumerate(values)]
    )
    probabilities = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 0.99}
    estimates = quantiles.estimate_quantiles(
        quantiles.sketch(df, ["part"], "value"), [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert list(estimates) == pytest.approx(
        [5_000, *exact], rel=quantiles.RELATIVE_ERROR * 1.001
    )


def test_quality_verdicts_agree_with_labels(spark, test_data):
    docs_df, labels_df = (
        spark.read.parquet(str(test_data / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    verdicts_df = (
        judge_quality(docs_df).filter("NOT base_failed").join(labels_df, "doc_id")
    )
    pass_rates = dict(
        collect_normalized_rows(
            verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_judge_quality_handles_empty_input(spark):
    assert judge_quality(make_dataframe(spark, SCHEMA, [])).isEmpty()

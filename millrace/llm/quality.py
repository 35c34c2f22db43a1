"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs generalize poorly: a word length limit tuned for English rejects German, and a symbol
limit rejects entire programming sites. Instead, each signal is sketched per language and source,
and a document is rejected if it is an interquartile range (IQR) outlier within its group. Unlike a
percentile cutoff, this drops nothing from a uniformly clean source.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import quantiles
from millrace.llm.batches import (
    NOT_SPACE,
    ByteRanges,
    build_byte_mask,
    changes,
    iter_chunk_slices,
    find_runs,
    flatten_to_bytes,
)
from millrace.llm.documents import limit_arrow_batch_size
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_REPEAT_WINDOW = 3
_SYMBOL_MASK = build_byte_mask(b"#*$%&|<>")
_UPPERCASE_MASK = build_byte_mask(string.ascii_uppercase.encode())


class QualityRule(NamedTuple):
    """A rule that flags unusually high values of a signal, defined as the ratio of two counts.

    ``min_spread`` is a floor on the IQR for when the quartiles nearly coincide, such as for a
    signal that is zero in most documents. A ``two_sided`` rule also flags unusually low values.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return F.try_divide(
            F.col("counts")[self.numerator], F.col("counts")[self.denominator]
        )


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("capitals", "n_capitals", "word_chars", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.15),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the settings used to fit their thresholds from sketches.

    Each threshold lies ``fence`` times the IQR beyond a quartile. A source with fewer than
    ``min_documents`` in a language falls back to that language's quartiles, or to the corpus-wide
    quartiles if the language is also below that minimum.
    """

    rules: Sequence[QualityRule] = RULES
    fence: float = 3.0
    min_documents: int = 50


def judge_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns ``doc_id``, the :data:`COUNT_FIELDS`, ``base_failed``, ``kept`` and ``failed_rules``.

    Texts that are too short or mostly repetitive fail the base check and are excluded from
    threshold fitting. This includes null and empty texts, whose counts are zero. A null ``lang`` or
    ``source`` forms its own group. Duplicate rows are each counted and evaluated, and thresholds
    are inclusive. Other columns are ignored, and empty input returns an empty result.
    """
    metrics = materialize(_compute_metrics(docs, F.col("doc_id")))
    results = _apply_thresholds(
        metrics, fit_thresholds(_build_sketches(metrics, policy), policy), policy
    )
    return results.select("doc_id", "counts.*", "base_failed", "kept", "failed_rules")


def drop_low_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with all their columns.

    Pass precomputed ``sketches`` to filter a new load against the existing corpus in a single pass.
    """
    sketches = sketch_signals(docs, policy) if sketches is None else sketches
    metrics = _compute_metrics(docs, F.struct("*").alias("row"))
    return (
        _apply_thresholds(metrics, fit_thresholds(sketches, policy), policy)
        .filter("kept")
        .select("row.*")
    )


def sketch_signals(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build sketches by ``lang``, ``source`` and ``rule`` that can be unioned across loads."""
    return _build_sketches(_compute_metrics(docs), policy)


def fit_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each ``lang``, ``source`` and ``rule``."""
    sketches = materialize(sketches)

    def estimate_quartiles(alias: str, *keys: str) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            sketches, ["rule", *keys], {"q1": 0.25, "q3": 0.75}
        )
        return estimates.select(
            "rule", *keys, F.struct("n", "q1", "q3").alias("q")
        ).alias(alias)

    def quartiles_if_enough_docs(alias: str) -> Column:
        return F.when(
            F.col(f"{alias}.q.n") >= policy.min_documents, F.col(f"{alias}.q")
        )

    language_condition = F.expr("own.rule = wider.rule AND own.lang <=> wider.lang")
    quartiles_by_level = (
        estimate_quartiles("own", "lang", "source")
        .join(estimate_quartiles("wider", "lang"), language_condition)
        .join(estimate_quartiles("corpus"), F.expr("own.rule = corpus.rule"))
    )
    quartiles = F.coalesce(
        quartiles_if_enough_docs("own"), quartiles_if_enough_docs("wider"), "corpus.q"
    )
    rule_col = F.col("own.rule")
    min_spread = F.coalesce(
        *(F.when(rule_col == rule.name, rule.min_spread) for rule in policy.rules)
    )
    margin = policy.fence * F.greatest(quartiles["q3"] - quartiles["q1"], min_spread)
    is_two_sided = rule_col.isin([rule.name for rule in policy.rules if rule.two_sided])
    low = F.when(is_two_sided, quartiles["q1"] - margin).otherwise(0.0)
    high = quartiles["q3"] + margin
    return quartiles_by_level.select(
        "own.lang", "own.source", rule_col, low.alias("low"), high.alias("high")
    )


def text_counts(text: Column) -> Column:
    """Compute a struct of :data:`COUNT_FIELDS` for a text, splitting words on ASCII whitespace.

    Blank lines are not counted. ``n_repeat_words`` is the number of words covered by a word
    trigram that occurs more than once in the text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_counts(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so predicate pushdown does not evaluate it a second time.
    return compute_counts.asNondeterministic()(text)


def _compute_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    doc_counts = docs.select(
        *passthrough_cols, "lang", "source", text_counts(F.col("text")).alias("counts")
    )
    n_words = F.col("counts.n_words")
    n_repeats = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    return doc_counts.withColumn("base_failed", base_failed)


def _build_sketches(metrics: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = [rule.signal().alias(rule.name) for rule in policy.rules]
    values = metrics.filter("NOT base_failed").unpivot(
        ["lang", "source"], signals, "rule", "value"
    )
    return quantiles.sketch(values, ["lang", "source", "rule"], "value")


def _apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, policy: QualityPolicy
) -> DataFrame:
    # A struct key makes the join null-safe.
    join_key = F.struct("lang", "source").alias("kind")
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    threshold_lookup = LookupTable(
        materialize(thresholds.groupBy(join_key).agg(bounds_by_rule.alias("limits"))),
        ["kind"],
    )

    def rule_name_if_failed(rule: QualityRule) -> Column:
        bounds = F.try_element_at("limits", F.lit(rule.name))
        return F.when(~rule.signal().between(bounds["low"], bounds["high"]), rule.name)

    return (
        threshold_lookup.join(metrics.select("*", join_key), spread_by=["counts"])
        .withColumn(
            "failed_rules",
            F.array_compact(F.array(*map(rule_name_if_failed, policy.rules))),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    data, offsets = flatten_to_bytes(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    is_word_byte = NOT_SPACE.take(data)
    words = find_runs(is_word_byte, offsets)
    n_lines, n_distinct_lines = _count_lines(data, offsets, words)
    is_utf8_continuation = data & 0xC0 == 0x80
    counts = {
        "n_words": words.counts(),
        "word_chars": np.diff(offsets)
        - count_per_text(~is_word_byte | is_utf8_continuation),
        "n_symbols": count_per_text(_SYMBOL_MASK.take(data)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(data, words),
        "n_lines": n_lines,
        "n_capitals": count_per_text(_UPPERCASE_MASK.take(data)),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, words: ByteRanges
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = find_runs(data != ord("\n"), offsets)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    line_ids = lines.contents(data).dictionary_encode().indices.to_numpy()
    text_line_keys = (lines.owners() << 32 | line_ids)[has_word]
    n_texts = len(offsets) - 1
    return (
        np.bincount(text_line_keys >> 32, minlength=n_texts),
        np.bincount(np.unique(text_line_keys) >> 32, minlength=n_texts),
    )


def _count_repeated_words(data: np.ndarray, words: ByteRanges) -> np.ndarray:
    encoded = words.contents(data).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    text_indices = words.owners()
    starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WINDOW] == text_indices[_REPEAT_WINDOW - 1 :]
    )

    # Pack each n-gram's text index and word ids into one integer, re-indexing to avoid overflow.
    ngram_keys = text_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        if (int(ngram_keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * vocab_size + word_ids[starts + offset]

    order = np.argsort(ngram_keys)
    is_group_start = np.append(changes(ngram_keys[order]), True)
    repeat_starts = starts[order[~(is_group_start[:-1] & is_group_start[1:])]]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[np.add.outer(repeat_starts, np.arange(_REPEAT_WINDOW))] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.firsts) - 1)

"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Items are split into sliding word windows, each represented as a set of shingles. A passage that
contains enough of that set must contain one of its few rarest shingles, the window's *prefix*
(Chaudhuri et al., ICDE 2006). Only prefix shingles are therefore joined. Length and positional
filters prune most candidates (Xiao et al., WWW 2008), and the rest are verified on the actual words.

The corpus is scanned twice, to count shingles and to probe, and full texts are never shuffled.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import (
    ASCII_LOWER,
    GOLDEN_RATIO_64,
    to_list_array,
    build_byte_mask,
    iter_chunk_slices,
    sliding_uint64,
    find_runs,
    flatten_to_bytes,
    mix_hash64,
    ranges,
)
from millrace.llm.documents import (
    join_doc_results,
    doc_key,
    let,
    limit_arrow_batch_size,
)
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTE_MASK = build_byte_mask(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
)
_PROBES_PER_BATCH = 2**15

# A probe is a document position that may match a prefix shingle. ``context`` holds the surrounding
# words, starting at ``context_start``, and ``known`` holds nearby positions whose shingles may be
# in the benchmark. Each document also emits one row with a null token to carry its word count.
_PROBE_SCHEMA = pa.schema(
    {
        "doc_key": pa.struct({"id": pa.int64(), "text_hash": pa.int64()}),
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "token": pa.int64(),
        "position": pa.int64(),
        "context_start": pa.int64(),
        "context": pa.list_(pa.binary()),
        "known": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document passage against a window of a benchmark item.

    An item shorter than ``window_words`` is a single window, and a window shorter than
    ``shingle_words`` is a single shingle. A passage of the window's length matches if it contains
    at least ``min_containment`` of the window's shingles. At 1, they must also be in order.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError(
                "a shingle needs at least one word and must fit into a window"
            )
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find each document's overlap with a benchmark of ``(item_id, text)`` rows.

    Returns ``doc_id``, ``n_words``, the matching ``passages`` as ``(start, end)`` word positions,
    the number of words they cover (``n_hit``), and the distinct ``item_ids``. Matching ignores
    ASCII case and ASCII punctuation.

    A null or empty text has no words and matches nothing. Duplicate documents each produce a row,
    regardless of id. Duplicate items count once, and an item with a null id still matches but is
    omitted from ``item_ids``. Other columns are ignored. An empty benchmark produces no matches.
    """
    probes, windows, matches = _find_matches(docs, benchmark, matching)
    passage = F.struct("start", (F.col("start") + F.size("words")).alias("end"))
    sorted_passages = F.sort_array(F.collect_set(passage))
    passages = matches.groupBy("doc_key").agg(sorted_passages.alias("passages"))
    matched_items = (
        LookupTable(windows, ["words"])
        .join(
            matches.select("doc_key", "words").distinct(),
            spread_by=["doc_key"],
            how="inner",
        )
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    passages_or_empty = F.coalesce("passages", F.array())
    return (
        probes.where("token IS NULL")
        .join(passages.join(matched_items, "doc_key"), "doc_key", "left")
        .select(
            "doc_id",
            "n_words",
            passages_or_empty.alias("passages"),
            _count_covered_positions(passages_or_empty).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    _, _, matches = _find_matches(docs, benchmark, matching)
    match_counts = materialize(
        matches.groupBy("doc_key").agg(F.count("*").alias("n_matches"))
    )
    return (
        join_doc_results(docs, match_counts).where("n_matches IS NULL").select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the materialized document probes, benchmark windows and matches between them."""
    limit_arrow_batch_size(docs.sparkSession)
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("all"),
    )
    window_col = F.explode(_sliding_windows(F.col("all"), matching.window_words)).alias(
        "words"
    )
    windows = materialize(
        items.where(F.size("all") > 0).select("item_id", window_col).distinct()
    )

    shingle_col = F.explode(_build_shingles(F.col("words"), matching)).alias("shingle")
    shingles = windows.select("words").distinct().select("words", shingle_col)
    tokens = materialize(
        shingles.select("words", _hash_shingle(F.col("shingle")).alias("token"))
    )
    shingle_size = F.least(F.size("words"), F.lit(matching.shingle_words))
    sizes = [
        n_words for (n_words,) in windows.select(shingle_size).distinct().collect()
    ]

    benchmark_filter = _TokenFilter(tokens)
    prefixes = materialize(
        _build_prefix_index(
            tokens, _count_corpus_tokens(docs, benchmark_filter, sizes), matching
        )
    )
    probes = materialize(
        _generate_probes(
            docs, _TokenFilter(prefixes), benchmark_filter, sizes, matching
        )
    )
    return probes, windows, materialize(_verify_candidates(probes, prefixes, matching))


def _count_covered_positions(passages: Column) -> Column:
    """Count the positions covered by at least one passage. The passages must be sorted."""

    def make_state(total: Column, max_end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end"])
        return make_state(
            acc["total"] + max_end - F.greatest(acc["reach"], passage["start"]), max_end
        )

    return F.aggregate(passages, make_state(F.lit(0), F.lit(0)), merge_passage)["total"]


def _sliding_windows(words: Column, size: int) -> Column:
    """Return all windows of ``size`` consecutive words, or one window if there are fewer words."""

    def build_windows(word_array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_array) - size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(word_array, start, size))

    return let(words, build_windows)


def _build_shingles(words: Column, matching: MatchConfig) -> Column:
    ngrams = _sliding_windows(words, matching.shingle_words)
    return F.array_distinct(F.transform(ngrams, lambda ngram: F.array_join(ngram, " ")))


def _build_prefix_index(
    tokens: DataFrame, corpus_counts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the prefix of each window: the ``n - n_needed + 1`` rarest of its ``n`` tokens."""
    # Break ties in corpus frequency by preferring shingles that occur in fewer windows.
    window_counts = tokens.groupBy("token").agg(F.count("*").alias("n_windows"))
    frequencies = window_counts.join(corpus_counts, "token", "left").fillna(
        {"n_found": 0}
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("n_found", "n_windows", "token"))
    )["token"]
    window_tokens = (
        tokens.join(frequencies, "token")
        .groupBy("words")
        .agg(sorted_tokens.alias("tokens"))
    )
    min_overlap = F.ceil(
        F.size("tokens") * F.lit(matching.min_containment).cast("decimal(10, 9)")
    )
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    return window_tokens.select(
        "words",
        min_overlap.cast("int").alias("n_needed"),
        F.explode(prefix).alias("token"),
    )


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``doc_key``, window ``words`` and passage ``start`` of each verified match."""
    length = F.size("words")
    position = F.col("position")
    start = F.col("start")
    min_overlap = F.col("n_needed")
    # Offset of a passage's last shingle from its first.
    max_offset = F.greatest(length - matching.shingle_words, F.lit(0))

    length_filter = (F.col("n_words") >= length) & (F.size("known") >= min_overlap)
    starts = F.sequence(
        F.greatest(position - max_offset, F.lit(0)),
        F.least(position, F.col("n_words") - length),
    )
    max_overlap = F.size(
        F.filter("known", lambda pos: pos.between(start, start + max_offset))
    )
    passage = F.slice(
        "context", (start - F.col("context_start") + 1).cast("int"), length
    )
    passage = passage.cast("array<string>")
    overlap = F.array_intersect(
        _build_shingles(passage, matching), _build_shingles(F.col("words"), matching)
    )
    is_match = F.size(overlap) >= min_overlap
    if matching.min_containment == 1:
        is_match = passage == F.col("words")

    return (
        LookupTable(prefixes, ["token"])
        .join(
            probes.where("token IS NOT NULL"),
            spread_by=["doc_key", "position"],
            how="inner",
        )
        .where(length_filter)
        .withColumn("start", F.explode(starts))
        .where((max_overlap >= min_overlap) & is_match)
        .select("doc_key", "words", "start")
    )


class _HashedWords:
    """Words and word hashes for a batch of texts. Hashes can collide, so matches need verifying."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_to_bytes(texts)
        self.data = ASCII_LOWER.take(data)
        self.runs = find_runs(_WORD_BYTE_MASK.take(self.data), text_offsets)
        starts, ends, _ = self.runs
        uint64_at = sliding_uint64(self.data)
        unused_bits = (8 * np.maximum(8 - (ends - starts), 0)).view(np.uint64)
        head = uint64_at[starts] << unused_bits
        tail = uint64_at[np.maximum(starts, ends - 8)] << unused_bits
        self.hashes = mix_hash64(
            mix_hash64(head) + tail + (ends - starts).view(np.uint64)
        )

    def tokens(self, size: int) -> np.ndarray:
        """Hash every shingle of ``size`` words, including those that cross text boundaries."""
        tokens = self.hashes
        for offset in range(1, size):
            tokens = tokens[:-1] * GOLDEN_RATIO_64 + self.hashes[offset:]
        return tokens

    def within_a_text(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Filter ``starts`` to the shingles that do not cross a text boundary."""
        offsets = self.runs.firsts
        return starts[
            starts + size <= offsets[np.searchsorted(offsets, starts, "right")]
        ]


class _TokenFilter:
    """A broadcast bitmap filter of up to 32 MiB, with no false negatives and few false positives."""

    def __init__(self, tokens: DataFrame):
        self.slot_bits = min(max((1024 * tokens.count()).bit_length(), 16), 28)
        slots = tokens.select(
            F.shiftrightunsigned("token", 64 - self.slot_bits).alias("slot")
        )
        bits = F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits")
        entries = (
            slots.groupBy(F.shiftright("slot", 6).alias("index")).agg(bits).toArrow()
        )
        bitmap = np.zeros(2**self.slot_bits // 64, "<i8")
        bitmap[entries["index"].to_numpy()] = entries["bits"].to_numpy()
        self.table = tokens.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def passes(self, tokens: np.ndarray) -> np.ndarray:
        slots = (tokens >> np.uint64(64 - self.slot_bits)).view(np.int64)
        return (
            self.table.value.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
        ).view(bool)


def _hash_shingle(shingle: Column) -> Column:
    """Hash a shingle the same way as document shingles are hashed."""

    @F.arrow_udf("long")
    def hash_shingles(shingles: pa.Array) -> pa.Array:
        words = _HashedWords(shingles)
        starts = words.runs.firsts[:-1]
        sizes = words.runs.counts()
        tokens = np.zeros(len(shingles), np.uint64)
        for size in np.unique(sizes):
            tokens[sizes == size] = words.tokens(size)[starts[sizes == size]]
        return pa.array(tokens.view(np.int64))

    return hash_shingles(shingle)


def _count_corpus_tokens(
    docs: DataFrame, benchmark_filter: _TokenFilter, sizes: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark token across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                words = _HashedWords(batch["text"][rows])
                for size in sizes:
                    tokens = words.tokens(size)
                    hits = words.within_a_text(
                        np.flatnonzero(benchmark_filter.passes(tokens)), size
                    )
                    unique_tokens, counts = np.unique(
                        tokens[hits].view(np.int64), return_counts=True
                    )
                    yield pa.record_batch({"token": unique_tokens, "n": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n_found"))


def _generate_probes(
    docs: DataFrame,
    prefix_filter: _TokenFilter,
    benchmark_filter: _TokenFilter,
    sizes: Sequence[int],
    matching: MatchConfig,
) -> DataFrame:
    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            words = _HashedWords(chunk["text"])
            documents = chunk.drop_columns("text").append_column(
                "n_words", words.runs.counts()
            )
            null_cols = [
                pa.nulls(len(chunk), dtype)
                for dtype in _PROBE_SCHEMA.types[documents.num_columns :]
            ]
            yield pa.record_batch(documents.columns + null_cols, _PROBE_SCHEMA)
            for size in sizes:
                tokens = words.tokens(size)
                benchmark_hits = words.within_a_text(
                    np.flatnonzero(benchmark_filter.passes(tokens)), size
                )
                prefix_hits = benchmark_hits[
                    prefix_filter.passes(tokens[benchmark_hits])
                ]
                radius = (
                    matching.window_words - size
                    if size == matching.shingle_words
                    else 0
                )
                for start in range(0, len(prefix_hits), _PROBES_PER_BATCH):
                    positions = prefix_hits[start : start + _PROBES_PER_BATCH]
                    yield _build_probe_batch(
                        documents,
                        words,
                        positions,
                        tokens[positions],
                        benchmark_hits,
                        size,
                        radius,
                    )

    keyed_docs = docs.select(doc_key(), F.col("doc_id").cast("long"), "text")
    return keyed_docs.mapInArrow(probe_partition, from_arrow_schema(_PROBE_SCHEMA))


def _build_probe_batch(
    documents: pa.RecordBatch,
    words: _HashedWords,
    positions: np.ndarray,
    tokens: np.ndarray,
    benchmark_hits: np.ndarray,
    size: int,
    radius: int,
) -> pa.RecordBatch:
    """Build probes at ``positions``, with up to ``radius`` words on each side for verification."""
    doc_indices = np.searchsorted(words.runs.firsts, positions, "right") - 1
    text_start = words.runs.firsts[doc_indices]
    text_end = words.runs.firsts[doc_indices + 1]
    start = np.maximum(positions - radius, text_start)
    end = np.minimum(positions + radius + size, text_end)
    context = (
        words.runs.contents(words.data)
        .take(ranges(start, end - start))
        .cast(pa.binary())
    )
    first_hit = np.searchsorted(benchmark_hits, start)
    n_hits = np.searchsorted(benchmark_hits, end - size, "right") - first_hit
    nearby_hits = benchmark_hits[ranges(first_hit, n_hits)] - np.repeat(
        text_start, n_hits
    )
    probe_cols = [tokens.view(np.int64), positions - text_start, start - text_start]
    context_cols = [
        to_list_array(context, end - start),
        to_list_array(nearby_hits, n_hits),
    ]
    return pa.record_batch(
        documents.take(doc_indices).columns + probe_cols + context_cols, _PROBE_SCHEMA
    )

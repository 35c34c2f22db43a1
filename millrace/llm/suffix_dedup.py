"""Exact substring deduplication using a suffix array built one bucket at a time.

Each suffix is assigned to a bucket by its *anchor* (minimizer): the minimum hash of the short
n-grams in its first ``min_bytes`` bytes. Suffixes with the same prefix therefore share a bucket,
as do most adjacent suffixes, so they can be shuffled as one contiguous *piece* of the text. Each
task only needs the pieces of its own buckets. It sorts each bucket with a difference-cover sample
and finds repeats by comparing adjacent suffixes. Hashes are only used for bucketing; equality is
always checked on the bytes.

Two measures limit bucket size. Identical pieces are deduplicated before the shuffle, keeping the
earliest. A counting pass also detects skewed buckets (caused by a very common line, for example),
whose suffixes are redistributed individually by a hash of their full ``min_bytes`` prefix.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    hash_to_bucket,
    changes,
    sliding_uint64,
    iter_group_slices,
    flatten_to_bytes,
    mix_hash64,
    ranges,
)
from millrace.llm.documents import (
    join_doc_results,
    doc_key,
    group_round_robin,
    let,
    null_to_empty,
    limit_arrow_batch_size,
)
from millrace.llm.suffix_sort import sort_suffixes
from millrace.sources.scratch import materialize

_ANCHOR_BYTES = 16
_BUCKETS_PER_SHARD = 16
# A bucket is skewed if it exceeds this multiple of its target size.
_SKEW_FACTOR = 4
_SCAN_BYTES = 2**17
_FLUSH_BYTES = 2**24

# A piece with empty content represents a span that is already known to be a repeat.
_SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("id", "text_hash", "start", "size")]
)
_PIECE_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("bucket", pa.int64()), ("content", pa.binary())]
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_size: int = 2**18
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings never cross documents, may overlap, and are matched against the original input.
    For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` runs as ``(start, end)``
    UTF-8 byte offsets, and the ``kept`` bytes, which may contain partial multi-byte characters.

    Null text is treated as empty. Rows with the same id and text count as one document: they get
    the same result and are not repeats of each other. Different texts with the same id are ordered
    by hash, and null ids sort last. Other columns are ignored, and empty input gives empty output.
    ``bucket_size``, the number of suffixes sorted at a time, has no effect on the result.
    """
    docs = docs.select("doc_id", "text")
    runs = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    runs_df = materialize(
        find_repeated_runs(docs, min_bytes, bucket_size).groupBy("doc_key").agg(runs)
    )
    content = null_to_empty("row.text").cast("binary")
    removed = F.coalesce("removed", F.array())
    return join_doc_results(docs, runs_df).select(
        "row.doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        removed.alias("removed"),
        let(content, lambda text_bytes: _remove_runs(text_bytes, removed)).alias(
            "kept"
        ),
    )


def find_repeated_runs(
    docs: DataFrame, min_bytes: int = 100, bucket_size: int = 2**18
) -> DataFrame:
    """Return the runs that :func:`remove_repeats` removes, as ``doc_key, start, end`` rows."""
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(f"a repeat must have at least {_ANCHOR_BYTES} bytes")
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(doc_key(), "text").select("doc_key.*", "text")
    (n_bytes,) = texts_df.agg(F.sum(F.octet_length("text"))).first()
    n_buckets = (n_bytes or 0) // bucket_size + 1
    partitioner = _SuffixPartitioner(min_bytes, n_buckets)
    skewed_buckets = _find_skewed_buckets(
        texts_df, partitioner, _SKEW_FACTOR * bucket_size
    )

    def build_shard_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in partitioner.cut(batches, skewed_buckets):
            yield _serialize_shards(*_deduplicate_pieces(pieces), n_buckets)

    def find_repeats_in_shard(blocks: pa.Table) -> pa.Table:
        pieces, known_spans = _deserialize_shard(blocks)
        pieces, duplicate_spans = _deduplicate_pieces(pieces)
        bucket_spans = [
            _find_repeats_in_bucket(pieces[rows], min_bytes)
            for _, rows in iter_group_slices(pieces["bucket"].to_numpy())
        ]
        return pa.Table.from_batches([known_spans, duplicate_spans, *bucket_spans])

    # Map-side deduplication depends on row order, so sort to make task retries deterministic.
    sorted_df = texts_df.sortWithinPartitions("id", "text_hash")
    blocks_df = sorted_df.mapInArrow(
        build_shard_blocks, "shard long, numbers binary, text binary"
    )
    spans_df = group_round_robin(blocks_df, "shard").applyInArrow(
        find_repeats_in_shard, from_arrow_schema(_SPAN_SCHEMA)
    )
    key = F.struct("id", "text_hash").alias("doc_key")
    return _merge_spans_into_runs(
        spans_df.select(key, "start", F.expr("start + size").alias("end"))
    )


class _SuffixPartitioner:
    """Splits texts into pieces, each holding consecutive suffixes from the same bucket."""

    def __init__(self, min_bytes: int, n_buckets: int):
        self.min_bytes = min_bytes
        self.n_buckets = n_buckets

    def cut(
        self, batches: Iterable[pa.RecordBatch], skewed_buckets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the pieces of all texts in batches of bounded size, regardless of text length."""
        buffer, n_bytes = [], 0
        for batch in batches:
            data, text_offsets = flatten_to_bytes(batch["text"])
            for offset in range(0, len(data) - self.min_bytes + 1, _SCAN_BYTES):
                chunk = data[offset : offset + _SCAN_BYTES + self.min_bytes - 1]
                buffer.append(
                    self._pieces(batch, chunk, text_offsets - offset, skewed_buckets)
                )
                n_bytes += buffer[-1].nbytes
                if n_bytes >= _FLUSH_BYTES:
                    output_batch = pa.concat_batches(buffer)
                    buffer = []
                    n_bytes = 0
                    yield output_batch
        if buffer:
            yield pa.concat_batches(buffer)

    def _pieces(
        self,
        batch: pa.RecordBatch,
        data: np.ndarray,
        offsets: np.ndarray,
        skewed_buckets: np.ndarray,
    ) -> pa.RecordBatch:
        words = sliding_uint64(data)
        anchors = self._anchors(words)
        is_start = changes(anchors)
        is_start[offsets[(offsets >= 0) & (offsets < len(anchors))]] = True
        starts = np.flatnonzero(is_start)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        ends = np.minimum(
            np.append(starts[1:], len(anchors)), text_ends - self.min_bytes + 1
        )
        starts, n_suffixes = starts[starts < ends], (ends - starts)[starts < ends]
        buckets = hash_to_bucket(anchors[starts], self.n_buckets)

        is_skewed = np.searchsorted(skewed_buckets, buckets, "right") > np.searchsorted(
            skewed_buckets, buckets
        )
        if is_skewed.any():
            skewed_starts = ranges(starts[is_skewed], n_suffixes[is_skewed])
            starts = np.append(starts[~is_skewed], skewed_starts)
            n_suffixes = np.append(n_suffixes[~is_skewed], np.ones_like(skewed_starts))
            buckets = np.append(
                buckets[~is_skewed], self._own_buckets(words, skewed_starts)
            )

        sizes = n_suffixes + self.min_bytes - 1
        piece_bytes = (
            pa.LargeListViewArray.from_arrays(starts, sizes, data).flatten().to_numpy()
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        source_cols = (
            batch["id"].take(rows),
            batch["text_hash"].take(rows),
            starts - offsets[rows],
        )
        content = to_binary_array(piece_bytes, sizes_to_offsets(sizes)).cast(
            pa.binary()
        )
        return pa.record_batch([*source_cols, sizes, buckets, content], _PIECE_SCHEMA)

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        """Compute each suffix's anchor as a sliding-window minimum, by window doubling."""
        min_hashes = (mix_hash64(words[:-15]) + words[8:-7]) * GOLDEN_RATIO_64
        width = 1
        target_width = self.min_bytes - _ANCHOR_BYTES + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        return min_hashes

    def _own_buckets(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = words[starts + self.min_bytes - 8]
        for offset in range(0, self.min_bytes - 8, 8):
            hashes = mix_hash64(hashes) + words[starts + offset]
        return hash_to_bucket(hashes, self.n_buckets)


def _find_skewed_buckets(
    texts_df: DataFrame, partitioner: _SuffixPartitioner, max_suffixes: int
) -> np.ndarray:
    """Return the buckets over the suffix limit (at most one per ``max_suffixes`` input bytes)."""

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in partitioner.cut(batches, np.empty(0, np.int64)):
            pieces, _ = _deduplicate_pieces(batch)
            buckets, bucket_starts = np.unique(pieces["bucket"], return_index=True)
            n_suffixes = np.add.reduceat(
                pieces["size"].to_numpy() - partitioner.min_bytes + 1, bucket_starts
            )
            totals.update(dict(zip(buckets.tolist(), n_suffixes.tolist())))
        if totals:
            yield pa.record_batch({"bucket": list(totals), "n": list(totals.values())})

    grouped_counts = texts_df.mapInArrow(count_suffixes, "bucket long, n long").groupBy(
        "bucket"
    )
    skewed_df = (
        grouped_counts.agg(F.sum("n").alias("n"))
        .where(F.col("n") > max_suffixes)
        .select("bucket")
    )
    return np.sort(skewed_df.toArrow()["bucket"].to_numpy())


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each piece's first occurrence, sorted by bucket, and the spans of the duplicates."""
    ids, hashes, starts, sizes = (
        pieces[name].to_numpy() for name in _SPAN_SCHEMA.names
    )
    content_codes = pieces["content"].dictionary_encode().indices.to_numpy()
    order = np.lexsort([starts, hashes, ids, content_codes])
    is_earliest = changes(content_codes[order])
    # A duplicate input row yields the same piece at the same position, which is not a repeat.
    duplicates = order[~is_earliest & changes(ids[order], hashes[order], starts[order])]
    earliest = order[is_earliest]
    earliest = earliest[
        np.argsort(pieces["bucket"].to_numpy()[earliest], kind="stable")
    ]
    return pieces.take(earliest), _merge_spans(
        ids[duplicates], hashes[duplicates], starts[duplicates], sizes[duplicates]
    )


def _find_repeats_in_bucket(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Sort a bucket's suffixes and return the spans of prefixes that also occur earlier."""
    ids, hashes, starts, sizes = (
        pieces[name].to_numpy() for name in _SPAN_SCHEMA.names
    )
    text, piece_offsets = flatten_to_bytes(pieces["content"])
    order, matches_prev = sort_suffixes(
        text, ranges(piece_offsets[:-1], sizes - min_bytes + 1), min_bytes
    )

    has_match = matches_prev | np.append(matches_prev[1:], False)
    suffixes = order[has_match]
    is_group_start = ~matches_prev[has_match]
    piece_idx = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)[suffixes]
    offsets = starts[piece_idx] + suffixes - piece_offsets[piece_idx]
    doc_order = np.lexsort([hashes, ids])
    doc_rank = np.empty(len(pieces), np.int64)
    doc_rank[doc_order] = np.cumsum(changes(ids[doc_order], hashes[doc_order]))
    positions = doc_rank[piece_idx] << 32 | offsets
    is_repeat = (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    piece_idx = piece_idx[is_repeat]
    return _merge_spans(
        ids[piece_idx],
        hashes[piece_idx],
        offsets[is_repeat],
        np.full(len(piece_idx), min_bytes),
    )


def _merge_spans(
    ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent or overlapping spans within each document."""
    order = np.lexsort([starts, hashes, ids])
    ids = ids[order]
    hashes = hashes[order]
    starts = starts[order]
    sizes = sizes[order]
    positions = np.cumsum(changes(ids, hashes)) << 32 | starts
    max_ends = np.maximum.accumulate(positions + sizes)
    first_idx = np.flatnonzero(positions > np.append(0, max_ends)[:-1])
    sizes = np.maximum.reduceat(max_ends, first_idx) - positions[first_idx]
    return pa.record_batch(
        [ids[first_idx], hashes[first_idx], starts[first_idx], sizes], _SPAN_SCHEMA
    )


def _serialize_shards(
    pieces: pa.RecordBatch, known_spans: pa.RecordBatch, n_buckets: int
) -> pa.RecordBatch:
    """Build one compressed block per shard, including known repeats partitioned by document."""
    doc_hashes = (
        known_spans["id"].to_numpy() ^ known_spans["text_hash"].to_numpy()
    ).view(np.uint64)
    known_cols = [
        *known_spans.columns,
        hash_to_bucket(doc_hashes, n_buckets),
        [b""] * len(known_spans),
    ]
    pieces = pa.concat_batches([pieces, pa.record_batch(known_cols, _PIECE_SCHEMA)])
    shards = pieces["bucket"].to_numpy() // _BUCKETS_PER_SHARD
    order = np.lexsort([pieces["id"].to_numpy(), shards])
    text, offsets = flatten_to_bytes(pieces["content"].take(order))
    int_cols = [
        *(column.to_numpy()[order] for column in pieces.columns[:-1]),
        np.diff(offsets),
    ]
    # Integers compress far better as byte planes: all first bytes, then all second bytes, etc.
    byte_planes = np.column_stack(int_cols).astype("<i8").view(np.uint8).T

    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = [
        {
            "shard": shard,
            "numbers": compress(byte_planes[:, rows].tobytes()),
            "text": compress(text[offsets[rows.start] : offsets[rows.stop]]),
        }
        for shard, rows in iter_group_slices(shards[order])
    ]
    return pa.RecordBatch.from_pylist(blocks)


def _deserialize_shard(blocks: pa.Table) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deserialize a shard's blocks into its pieces and the spans of its known repeats."""

    def decompress_column(column: str) -> list[np.ndarray]:
        buffers = (zstandard.decompress(value.as_py()) for value in blocks[column])
        return [np.frombuffer(buffer, np.uint8) for buffer in buffers]

    byte_planes = np.hstack(
        [
            block.reshape(8 * len(_PIECE_SCHEMA), -1)
            for block in decompress_column("numbers")
        ]
    )
    *int_cols, lengths = np.ascontiguousarray(byte_planes.T).view("<i8").T
    contents = to_binary_array(
        np.concatenate(decompress_column("text")), sizes_to_offsets(lengths)
    )
    pieces = pa.record_batch([*int_cols, contents.cast(pa.binary())], _PIECE_SCHEMA)
    return pieces.filter(lengths > 0), pieces.select(_SPAN_SCHEMA.names).filter(
        lengths == 0
    )


def _merge_spans_into_runs(spans_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("run", F.count_if("opens").over(window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered_df.groupBy("doc_key", "run").agg(*bounds).drop("run")


def _remove_runs(content: Column, runs: Column) -> Column:
    starts = F.array_prepend(runs["end"], F.lit(0).cast("long"))
    ends = F.array_append(runs["start"], F.length(content).cast("long"))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(content, start + 1, end - start)
    )
    # Casting between binary and string preserves the bytes, even for partial UTF-8 characters.
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")

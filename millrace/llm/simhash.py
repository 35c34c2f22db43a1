"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming radius share a bit-flipped variant halfway between them.
Each distinct fingerprint therefore emits all variants within half the radius, and fingerprints
that share a variant are linked. The number of fingerprints that can emit a given variant is
bounded, so groups of duplicates or near duplicates never need an all-pairs comparison.

Equal variants map to the same bucket. A fingerprint's many variants fall into only a few buckets,
so the fingerprint is shuffled to those buckets and the variants are generated after the shuffle.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.batches import (
    ASCII_LOWER,
    NOT_SPACE,
    to_list_array,
    sizes_to_offsets,
    hash_to_bucket,
    changes,
    iter_chunk_slices,
    find_runs,
    flatten_to_bytes,
    ranges,
)
from millrace.llm.documents import (
    join_doc_results,
    doc_key,
    group_round_robin,
    get_shuffle_partitions,
    limit_arrow_batch_size,
)
from millrace.operators.components import connected_components
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize

_SEED = 42
_VARIANTS_PER_BUCKET = 2**20
_ROWS_PER_TASK = 2**19
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` of its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labeled with its smallest id. Null, empty and blank texts have
    fingerprint zero and are linked as usual. Duplicate rows are preserved. Null ids are never
    used as labels, so a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns an empty result.
    """
    members = _members(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by row content.
    """
    members = _members(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_key") == F.col("first.doc_key")
    key_counts = members.groupBy("doc_key", is_canonical.alias("is_first")).count()
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_docs = (
        join_doc_results(docs, duplicate_keys)
        .filter("is_first IS NULL")
        .select("row.*")
    )
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    tied_groups = (
        join_doc_results(docs, tied_keys).filter("is_first").groupBy("doc_key")
    )
    return unique_docs.union(
        tied_groups.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's ASCII-lowercased word shingles, including repeats.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_fingerprints(texts[chunk], shingle_words)
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.array(np.concatenate(parts))

    return simhash(text)


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(node, other)`` between fingerprints within ``max_distance`` bits.

    Expects a materialized table of distinct fingerprints. All fingerprints within that distance
    are connected, possibly transitively: those sharing a variant are linked to one representative
    rather than pairwise.
    """
    ball = _HammingBall(max_distance)
    n_fingerprints = fingerprints.count()
    partitioner = _VariantPartitioner(ball, n_fingerprints, _VARIANTS_PER_BUCKET)

    def find_bucket_pairs(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_fingerprints = np.concatenate(
            [batch["fingerprint"].to_numpy() for batch in batches]
        )
        for variants, flips in partitioner.portions(
            key[0].as_py(), bucket_fingerprints.view(np.uint64)
        ):
            src, dst = ball.links(variants, flips).view(np.int64).T
            yield pa.record_batch({"node": src, "other": dst})

    # Each fingerprint fans out to several buckets, so the input file splits give too few tasks.
    n_shuffle_rows = n_fingerprints * len(partitioner.flips_by_step)
    n_partitions = min(
        n_shuffle_rows // _ROWS_PER_TASK + 1, get_shuffle_partitions(fingerprints)
    )
    bucketed = partitioner.reached_by(
        fingerprints.select("fingerprint").repartition(n_partitions)
    )
    pairs = (
        group_round_robin(bucketed, "bucket")
        .applyInArrow(find_bucket_pairs, "node long, other long")
        .distinct()
    )
    return pairs.filter(
        F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance
    )


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, id and fingerprint, plus its group's canonical key and id as ``first``."""
    limit_arrow_batch_size(docs.sparkSession)
    simhash = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select(doc_key(), "doc_id", simhash))
    doc_ref = F.struct("doc_key", "doc_id")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("first"), F.count("*").alias("n_rows")
        )
    )

    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )
    duplicate_groups = (
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR n_rows > 1")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    duplicate_groups = materialize(duplicate_groups)
    canonical_docs = materialize(
        duplicate_groups.groupBy("component").agg(F.min("first").alias("first"))
    )
    labeled_fingerprints = LookupTable(canonical_docs, ["component"]).join(
        duplicate_groups.drop("first"), spread_by=["fingerprint"]
    )
    canonical_lookup = LookupTable(
        materialize(labeled_fingerprints.select("fingerprint", "first")),
        ["fingerprint"],
    )
    return canonical_lookup.join(doc_fingerprints, spread_by=["doc_key"]).withColumn(
        "first", F.coalesce("first", doc_ref)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    words = find_runs(NOT_SPACE.take(data), offsets)
    n_words = words.counts()
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)

    # Join the words with single spaces so that every shingle is a contiguous slice.
    lowercase_words = words.contents(ASCII_LOWER.take(data)).cast(pa.binary())
    normalized = compute.binary_join(
        to_list_array(lowercase_words, [len(lowercase_words)]), b" "
    )[0].as_py()
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    shingle_starts = ranges(words.firsts[:-1], n_shingles)
    shingle_ends = shingle_starts + np.minimum(n_words, shingle_words)[text_indices]
    slices = zip(
        word_offsets[shingle_starts].tolist(), (word_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in slices], "<u8"
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


class _HammingBall:
    """Bit-flip masks that generate a fingerprint's variants.

    Inner masks cover all flips within half the radius. An odd radius has no exact midpoint, so one
    side of a pair must flip an extra bit using an outer mask. Fingerprints at an odd distance
    differ in parity, so only odd-parity fingerprints need outer masks. A majority of the differing
    bits lie in one 32-bit half, so each outer mask only needs to flip bits within a single half.
    """

    def __init__(self, radius: int):
        if not 0 <= radius <= 7:
            raise ValueError("ball hashing is practical for distances of 0 to 7 bits")
        inner = [
            bits for n in range(radius // 2 + 1) for bits in combinations(range(64), n)
        ]
        halves = (range(32), range(32, 64)) if radius % 2 else ()
        outer = [
            bits for half in halves for bits in combinations(half, radius // 2 + 1)
        ]
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in inner + outer], np.uint64
        )
        self.n_inner = len(inner)
        self.mean_size = len(inner) + len(outer) / 2
        self.flip_type = np.min_scalar_type(len(self.masks))

    def variants(
        self, fingerprints: np.ndarray, flips: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the masks indexed by ``flips``, returning the variants and each one's mask index."""
        odd_parity = fingerprints[np.bitwise_count(fingerprints) % 2 == 1]
        inner = flips[flips < self.n_inner]
        outer = flips[flips >= self.n_inner]
        variants = np.append(
            fingerprints[:, None] ^ self.masks[inner],
            odd_parity[:, None] ^ self.masks[outer],
        )
        return variants, np.append(
            np.tile(inner, len(fingerprints)), np.tile(outer, len(odd_parity))
        )

    def links(self, variants: np.ndarray, flips: np.ndarray) -> np.ndarray:
        """Return distinct edges from the fingerprints sharing a variant to the one nearest to it."""
        order = np.argsort(variants)
        is_group_start = changes(variants[order])
        collisions = order[~(is_group_start & np.append(is_group_start[1:], True))]
        collisions = collisions[np.lexsort([flips[collisions], variants[collisions]])]
        variants = variants[collisions]
        flips = flips[collisions]

        is_group_start = changes(variants)
        nearest = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        has_edge = ~is_group_start & (flips[nearest] < self.n_inner)
        fingerprints = variants ^ self.masks[flips]
        pairs = np.column_stack(
            [fingerprints[nearest[has_edge]], fingerprints[has_edge]]
        )
        return np.unique(np.sort(pairs, axis=1), axis=0)


class _VariantPartitioner:
    """Partitions variants into buckets so that each fingerprint fans out to only a few of them.

    Buckets hold at most ``bucket_size`` variants on average. The 64 bits are split into fields,
    and the bucket id has one parity bit per field. A flip therefore XORs the bucket id with a
    fixed delta (its "step") regardless of the fingerprint, and flips within the same fields share
    a step. Parities are evenly distributed even when individual bits are skewed.
    """

    def __init__(self, ball: _HammingBall, n_fingerprints: int, bucket_size: int):
        self.ball, self.size = ball, bucket_size
        n_fields = (
            int(n_fingerprints * ball.mean_size) // bucket_size
        ).bit_length() + 1
        bit_offsets = [64 * n // n_fields for n in range(n_fields + 1)]
        field_masks = np.array(
            [2**end - 2**start for start, end in pairwise(bit_offsets)], np.uint64
        )
        # Drop one field to avoid skew. Otherwise each bucket would hold variants of a single
        # parity, and one parity is far more common.
        self.fields = np.delete(field_masks, n_fields // 2)
        steps = self._numbers(ball.masks)
        flips = np.arange(len(steps), dtype=ball.flip_type)
        self.flips_by_step = {
            step: flips[steps == step] for step in np.unique(steps).tolist()
        }
        self.inner_steps = np.unique(steps[: ball.n_inner]).tolist()

    def reached_by(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each ``fingerprint`` into one row per ``bucket`` in which it has variants."""
        fingerprint_col = F.col("fingerprint")
        base_bucket = F.lit(0)
        for field_mask in self.fields.view(np.int64).tolist():
            base_bucket = (
                2 * base_bucket
                + F.bit_count(fingerprint_col.bitwiseAND(field_mask)) % 2
            )
        has_odd_parity = F.bit_count(fingerprint_col) % 2 == 1
        steps = F.when(has_odd_parity, F.lit(list(self.flips_by_step))).otherwise(
            F.lit(self.inner_steps)
        )
        exploded = fingerprints.withColumn("own", base_bucket).withColumn(
            "step", F.explode(steps)
        )
        return exploded.select(
            F.col("own").bitwiseXOR(F.col("step")).alias("bucket"), fingerprint_col
        )

    def portions(
        self, bucket: int, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a bucket's variants and mask indices in chunks, keeping equal variants together.

        A dense cluster of near duplicates can exceed the bucket size, in which case the bucket is
        hash-partitioned into several chunks.
        """
        n_variants = sum(
            len(variants) for variants, _ in self._variants(bucket, fingerprints)
        )
        n_chunks = n_variants // self.size + 1
        for chunk_index in range(n_chunks):
            yield self._portion(bucket, fingerprints, chunk_index, n_chunks)

    def _portion(
        self, bucket: int, fingerprints: np.ndarray, chunk_index: int, n_chunks: int
    ) -> tuple[np.ndarray, np.ndarray]:
        chunk_variants, chunk_flips = [], []
        for variants, flips in self._variants(bucket, fingerprints):
            in_chunk = hash_to_bucket(variants, n_chunks) == chunk_index
            chunk_variants.append(variants[in_chunk])
            chunk_flips.append(flips[in_chunk])
        return np.concatenate(chunk_variants), np.concatenate(chunk_flips)

    def _variants(
        self, bucket: int, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        steps = self._numbers(fingerprints) ^ bucket
        for step, flips in self.flips_by_step.items():
            step_fingerprints = fingerprints[steps == step]
            batch_size = max(1, self.size // len(flips))
            for start in range(0, len(step_fingerprints), batch_size):
                yield self.ball.variants(
                    step_fingerprints[start : start + batch_size], flips
                )

    def _numbers(self, values: np.ndarray) -> np.ndarray:
        bucket_ids = np.zeros(len(values), np.int64)
        for field_mask in self.fields:
            bucket_ids = 2 * bucket_ids + np.bitwise_count(values & field_mask) % 2
        return bucket_ids

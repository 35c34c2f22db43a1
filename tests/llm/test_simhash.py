import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm import simhash
from millrace.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_pairs,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    assert_column_mapping,
    assert_rows_equal,
    collect_normalized_rows,
    measure_shuffle_bytes,
    make_dataframe,
)


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in bits))


def signed(number):
    return number - (number >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


def sub_bucket_sizes(spark, fingerprints, bucket_size):
    """Return the variant count of each sub-bucket, grouped by bucket."""
    partitioner = simhash._VariantPartitioner(
        simhash._HammingBall(3), len(fingerprints), bucket_size
    )
    bucketed_df = partitioner.reached_by(
        make_dataframe(spark, "fingerprint long", zip(fingerprints))
    )
    return [
        [
            len(flips)
            for _, flips in partitioner.portions(
                bucket, np.array(centres).view(np.uint64)
            )
        ]
        for bucket, centres in collect_normalized_rows(
            bucketed_df.groupBy("bucket").agg(F.collect_list("fingerprint"))
        )
    ]


@pytest.fixture(scope="module")
def rows():
    originals = [generate_text(seed, 300) for seed in range(6)]
    near_duplicates = [
        f"{text} {generate_text(99, n)}" for text in originals for n in range(1, 9)
    ]
    return with_edge_case_rows(
        [*near_duplicates, *originals, *[originals[0].upper()] * 20]
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, size):
    cases = {
        text: reference_fingerprint(text, size)
        for text in [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 99)]
    }
    assert_column_mapping(spark, lambda text: fingerprint(text, size), "string", cases)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
def test_pairs_yield_same_components_as_brute_force(spark, radius):
    rng, nodes = random.Random(radius), set()
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            nodes.add(signed(fp))
    pairs = collect_normalized_rows(
        find_near_duplicate_pairs(
            make_dataframe(spark, "fingerprint long", zip(nodes)), radius
        )
    )
    assert reference_components(nodes, pairs) == reference_components(
        nodes, find_pairs_within_radius(nodes, radius)
    )


@pytest.mark.parametrize("bucket_size", [64, 5_000])
def test_pairs_are_independent_of_bucket_count(spark, monkeypatch, bucket_size):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(10)]
    nodes = {
        signed(centre ^ 7 << rng.randrange(5)) for centre in centres for _ in range(6)
    }
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", zip(nodes | set(map(signed, centres)))
    )
    single_bucket_pairs = collect_normalized_rows(
        find_near_duplicate_pairs(fingerprints_df, 3)
    )
    assert len(single_bucket_pairs) >= len(nodes)
    monkeypatch.setattr(simhash, "_VARIANTS_PER_BUCKET", bucket_size)
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, 3), single_bucket_pairs
    )


def test_shuffles_fingerprints_instead_of_variants(spark):
    near_duplicates_df = spark.range(20_000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    pairs_df = find_near_duplicate_pairs(near_duplicates_df, 3)
    assert 8 < measure_shuffle_bytes(pairs_df) / 20_000 < 300
    assert pairs_df.count() == 10_000


def test_variants_are_evenly_partitioned_despite_biased_bits(spark):
    rng = random.Random(0)
    nodes = {signed(rng.getrandbits(64) & rng.getrandbits(64)) for _ in range(4_000)}
    bucket_sizes = [sum(sizes) for sizes in sub_bucket_sizes(spark, nodes, 2**17)]
    assert sum(bucket_sizes) == sum(
        1_057 if hamming_distance(node, 0) % 2 else 65 for node in nodes
    )
    assert max(bucket_sizes) < 1.25 * sum(bucket_sizes) / len(bucket_sizes)


def test_dense_cluster_stays_connected_across_bounded_sub_buckets(spark, monkeypatch):
    nodes, bucket_size = range(256), 2_000
    largest_bucket = max(sub_bucket_sizes(spark, nodes, bucket_size), key=sum)
    assert max(largest_bucket) < 1.25 * bucket_size < sum(largest_bucket) / 2

    fingerprints_df = make_dataframe(spark, "fingerprint long", zip(nodes))
    unsplit_pairs = collect_normalized_rows(
        find_near_duplicate_pairs(fingerprints_df, 3)
    )
    assert reference_components(nodes, unsplit_pairs)[0] == set(nodes)
    monkeypatch.setattr(simhash, "_VARIANTS_PER_BUCKET", bucket_size)
    assert_rows_equal(find_near_duplicate_pairs(fingerprints_df, 3), unsplit_pairs)


def test_edge_case_groups_are_independent_of_bucket_count(spark, monkeypatch, rows):
    single_bucket_groups = collect_normalized_rows(
        near_duplicate_groups(documents(spark, rows))
    )
    monkeypatch.setattr(simhash, "_VARIANTS_PER_BUCKET", 500)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)), single_bucket_groups
    )


def test_group_id_is_minimum_doc_id(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    components = reference_components(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints, 3)
    )
    assert max(map(len, components.values())) > 2

    def expected_group_id(doc_fp):
        return min(
            (i for i, fp in fingerprints if fp in components[doc_fp] and i is not None),
            default=None,
        )

    actual_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        actual_df, [(doc_id, fp, expected_group_id(fp)) for doc_id, fp in fingerprints]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    text_c = generate_text(3, 400)
    rows = [
        (5, text_a),
        (3, text_a.upper().lower()),
        (3, text_a),
        (None, text_a),
        (4, text_b),
        (4, text_c),
    ]
    rows += [(None, "alone"), (None, "alone"), (8, None), (9, " ")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    expected = [(3, text_a), (4, text_b), (4, text_c), (None, "alone"), (8, None)]
    assert_rows_equal(
        deduplicated_df.filter(F.col("row") == "extra").select("doc_id", "text"),
        expected,
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()

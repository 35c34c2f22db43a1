import math
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordered
from tests.support import assert_rows_equal, measure_max_task_share, make_dataframe


def test_preceding_max_propagates_across_blocks_gaps_and_nulls(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, rng.randrange(position + 60)]))
        for key in ("a", "b", None)
        for position in rng.sample(range(-50, 300), 60)
    ]
    initial = {"b": 150}

    def reference_preceding_max(key, position):
        preceding_values = [
            initial.get(key),
            *(v for k, p, v in rows if k == key and p < position),
        ]
        return max(
            (value for value in preceding_values if value is not None), default=None
        )

    actual_df = ordered.with_preceding_max(
        make_dataframe(spark, "key string, place int, value int", rows),
        "mark",
        F.col("value"),
        keys=["key"],
        order="place",
        block=F.shiftright("place", 3),
        initial=make_dataframe(spark, "key string, mark int", initial.items()),
    )
    assert_rows_equal(
        actual_df, [(*row, reference_preceding_max(*row[:2])) for row in rows]
    )


@pytest.mark.usefixtures("as_if_large")
def test_high_watermark_distributes_large_partition_across_tasks(spark):
    log_df = spark.range(2 ** (ordered.BLOCK_BITS + 5)).selectExpr(
        "'t' AS topic",
        "0 AS partition_no",
        "id AS log_offset",
        "timestamp_seconds(id) AS sent_at",
    )
    assert measure_max_task_share(ordered.with_high_watermark(log_df)) < 1 / 5


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    histogram = [
        (group, value, rng.randint(1, 4))
        for group, size in [("one", 1), ("two", 2), ("many", 300)]
        for value in rng.sample(range(-200_000, 200_000), size)
    ]
    percentiles = {"p1": 1, "p50": 50, "median": 50, "p99": 99, "p100": 100}

    def reference_percentiles(group):
        values = sorted(
            value for g, value, n in histogram if g == group for _ in range(n)
        )
        return group, *(
            values[math.ceil(p * len(values) / 100) - 1] for p in percentiles.values()
        )

    histogram_df = make_dataframe(
        spark, "group string, value long, n long", [*histogram, ("many", None, 900)]
    )
    actual_df = ordered.exact_percentiles(
        histogram_df, ["group"], "value", "n", percentiles
    )
    assert_rows_equal(actual_df, map(reference_percentiles, ["one", "two", "many"]))


@pytest.mark.usefixtures("as_if_large")
def test_row_index_distributes_skewed_group_across_tasks(spark):
    skewed_df = spark.range(5_000).select(
        F.greatest(F.lit(4_990), "id").alias("group"), -F.col("id")
    )
    indexed_df = ordered.with_row_index(
        skewed_df.toDF("group", "n"), "at", keys=["group"], order=["n"]
    )
    assert_rows_equal(
        indexed_df, [(max(n, 4_990), -n, max(4_990 - n, 0)) for n in range(5_000)]
    )
    assert measure_max_task_share(indexed_df) < 1 / 2


def test_expand_range_emits_all_values_across_blocks(spark):
    end = 2**ordered.BLOCK_BITS + 5
    expanded_df = ordered.expand_range(spark.range(1), "n", F.lit(-3), F.lit(end))
    assert_rows_equal(expanded_df.select("n"), zip(range(-3, end + 1)))


@pytest.mark.usefixtures("as_if_large")
def test_expand_range_distributes_large_range_across_tasks(spark):
    expanded_df = ordered.expand_range(spark.range(1), "n", F.lit(1), F.lit(10_000_000))
    assert expanded_df.count() == 10_000_000
    assert measure_max_task_share(expanded_df) < 1 / 8

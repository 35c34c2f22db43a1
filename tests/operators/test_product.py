from collections import Counter
from itertools import product

import pytest

from millrace.operators.product import batch_product, distinct_batch_product
from millrace.schemas import INPUT_TABLES
from tests.support import assert_rows_equal, measure_max_task_share, make_dataframe


def make_staged_batch(spark, n_rows: int):
    rows = [(1, f"n{index}", f"e{index % 5}", f"t{index}") for index in range(n_rows)]
    return rows, make_dataframe(spark, INPUT_TABLES["staged_messages"], rows)


def test_multi_chunk_batch_yields_full_cartesian_product(spark):
    rows, staged_df = make_staged_batch(spark, 35)
    expected = [(1, a[1], b[2], c[3]) for a, b, c in product(rows, repeat=3)]
    assert_rows_equal(batch_product(staged_df), expected)


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_output_is_distributed_across_tasks(spark):
    _, staged_df = make_staged_batch(spark, 128)
    assert measure_max_task_share(batch_product(staged_df)) < 1 / 5


def test_raises_when_batch_exceeds_row_limit(spark):
    _, staged_df = make_staged_batch(spark, 3)
    assert batch_product(staged_df, max_batch_rows=3).count() == 27
    with pytest.raises(ValueError, match="batch 1 has 3 rows"):
        batch_product(staged_df, max_batch_rows=2)


def test_counts_duplicates_without_materializing_them(spark):
    rows, staged_df = make_staged_batch(spark, 35)
    duplicates_df = make_dataframe(
        spark, INPUT_TABLES["staged_messages"], [(2, "n", None, "t")] * 10_000
    )
    counts = Counter((1, a[1], b[2], c[3]) for a, b, c in product(rows, repeat=3))
    expected = [(*row, n) for row, n in counts.items()] + [
        (2, "n", "null", "t", 10**12)
    ]
    assert_rows_equal(distinct_batch_product(staged_df.union(duplicates_df)), expected)

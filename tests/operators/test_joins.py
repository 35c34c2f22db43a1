import pytest
from pyspark.sql import functions as F

from millrace.operators import joins
from tests.support import (
    assert_rows_equal,
    measure_max_task_share,
    get_physical_plan,
    collect_normalized_rows,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the join keys are 7, and another third are null."""
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(30_000).withColumn("key", join_key)


@pytest.fixture
def table(spark):
    return spark.range(7, 20_000, 2).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(rows, table, how):
    expected = collect_normalized_rows(rows.join(table, "key", how))
    assert_rows_equal(joins.salted_join(rows, table, ["key"], ["id"], how), expected)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_reduces_skew_from_hot_and_null_keys(rows, table):
    assert measure_max_task_share(rows.join(table, "key", "left")) >= 1 / 3
    assert (
        measure_max_task_share(joins.salted_join(rows, table, ["key"], ["id"], "left"))
        < 1 / 5
    )


def test_salted_join_handles_empty_input(rows, table):
    assert joins.salted_join(rows.limit(0), table, ["key"], ["id"], "left").isEmpty()


def test_lookup_table_is_broadcast_only_within_size_limits(spark, rows, table):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.LookupTable(table, ["key"]).join(rows, ["id"])
    )
    many_rows_df = spark.range(joins.MAX_BROADCAST_ROWS + 1)
    wide_rows_df = spark.range(33).withColumn(
        "text", F.expr("repeat('x', 1048576 + id)")
    )
    assert not joins.LookupTable(many_rows_df, ["id"]).is_small
    assert not joins.LookupTable(wide_rows_df, ["id"]).is_small

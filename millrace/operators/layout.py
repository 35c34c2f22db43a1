"""Partitioning helpers for cases where Spark's default partitioning is unsuitable."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SKETCHING_TASKS = 10_000


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation, without a shuffle.

    Each task builds a partial sketch per group, and a single task merges them. With one task per
    input split, the cost of that merge would grow with the input size.
    """
    return df.coalesce(_MAX_SKETCHING_TASKS)


def repartition_by_group(
    scan_df: DataFrame, group: Column, partition_counts: Mapping[str | int, int]
) -> DataFrame:
    """Repartition a Parquet scan into a given number of partitions (and output files) per group.

    Rows are hashed by file name and row index rather than content, so duplicates are distributed
    evenly and the assignment is deterministic across task retries.
    """
    group_index = F.array_position(F.lit(list(partition_counts)), group).cast("int")
    first_partition = F.element_at(
        F.lit(list(accumulate(partition_counts.values(), initial=0))), group_index
    )
    n_partitions = F.element_at(F.lit(list(partition_counts.values())), group_index)
    partition_id = first_partition + F.pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), n_partitions
    )
    repartitioned_df = scan_df.withColumn("_task", partition_id).repartitionById(
        sum(partition_counts.values()), "_task"
    )
    return repartitioned_df.drop("_task")

"""Order-dependent operations on groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import LookupTable
from millrace.schemas import PARTITION_COLUMNS
from millrace.sources.scratch import materialize

# A block holds 16,384 consecutive offsets or values.
BLOCK_BITS = 14


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    initial: DataFrame | None = None,
    tops: DataFrame | None = None,
) -> DataFrame:
    """Add each group's running maximum of ``value`` by ``order``, excluding the current row.

    ``block`` splits the ordering into contiguous ranges that are sorted in separate tasks. The
    group-level window processes only one summary row per block to find the preceding maximum.
    ``initial`` contains the keys and a starting value in ``output_col``. Pass precomputed block
    maxima (the keys, ``_block`` and ``output_col``) as ``tops`` to avoid an extra scan.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    blocked_df = df.withColumns(
        {output_col: value, "_block": block, "_is_row": F.lit(True)}
    )
    if tops is None:
        tops = blocked_df.groupBy(*keys, "_block").agg(
            F.max(output_col).alias(output_col)
        )
    if initial is not None:
        tops = tops.unionByName(initial, allowMissingColumns=True)
    group_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_block"))
    preceding_max_df = tops.withColumn(
        output_col, F.max(output_col).over(group_window.rowsBetween(*preceding_frame))
    )

    # Prepend the maximum of earlier blocks to each block as an extra row to avoid a join.
    block_window = Window.partitionBy(*keys, "_block").orderBy(F.asc_nulls_first(order))
    return (
        blocked_df.unionByName(preceding_max_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.max(output_col).over(block_window.rowsBetween(*preceding_frame)),
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_max_at_lower_offsets(
    records_df: DataFrame,
    output_col: str,
    value: Column,
    initial: DataFrame | None = None,
    tops: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum of ``value`` over all lower offsets in each record's partition."""
    return with_preceding_max(
        records_df,
        output_col,
        value,
        keys=PARTITION_COLUMNS,
        order="log_offset",
        block=_offset_block(),
        initial=initial,
        tops=tops,
    )


def with_high_watermark(
    records_df: DataFrame,
    prior_watermarks_df: DataFrame | None = None,
    tops: DataFrame | None = None,
) -> DataFrame:
    """Add ``high_mark``: the latest ``sent_at`` at any lower offset of the record's partition.

    ``tops`` optionally supplies the precomputed result of :func:`compute_block_watermarks`.
    """
    sent_at = F.col("sent_at")
    return with_max_at_lower_offsets(
        records_df, "high_mark", sent_at, prior_watermarks_df, tops
    )


def compute_block_watermarks(records_df: DataFrame) -> DataFrame:
    """Return the latest ``sent_at`` per partition and offset block as ``high_mark``."""
    grouped = records_df.groupBy(*PARTITION_COLUMNS, _offset_block().alias("_block"))
    return grouped.agg(F.max("sent_at").alias("high_mark"))


def _offset_block() -> Column:
    return F.shiftright("log_offset", BLOCK_BITS)


def with_row_index(
    df: DataFrame, output_col: str, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a zero-based row index per group. ``order`` must have no ties and keys must be non-null.

    Range partitioning splits the groups into balanced blocks, and each block's starting index is
    the row count of the preceding blocks. Blocks are materialized so that retries cannot change
    their boundaries.
    """
    sorted_df = df.orderBy(*keys, *order).withColumns(
        {"_block": F.spark_partition_id(), output_col: F.monotonically_increasing_id()}
    )
    blocked_df = materialize(sorted_df)
    block_stats_df = blocked_df.groupBy(*keys, "_block").agg(
        F.count("*").alias("n"), F.min(output_col).alias(output_col)
    )
    start_index = F.sum("n").over(Window.partitionBy(*keys).orderBy("_block")) - F.col(
        "n"
    )
    offsets_df = materialize(
        block_stats_df.select(
            *keys, "_block", (start_index - F.col(output_col)).alias("_shift")
        )
    )
    joined_df = LookupTable(offsets_df, [*keys, "_block"]).join(
        blocked_df, spread_by=[output_col]
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_block", "_shift"
    )


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of integers per group, one column per percentile.

    Each result is the value at rank ``ceil(percent * n / 100)``. ``histogram_df`` has one row per
    group and value, with its count in ``weight_col``; null values are ignored. Per-block counts
    locate each rank, and only the matching blocks are sorted, so no task holds an entire group.
    """
    counts_df = histogram_df.filter(F.col(value_col).isNotNull())
    counts_df = counts_df.select(
        *keys, value_col, weight_col, F.shiftright(value_col, BLOCK_BITS).alias("block")
    )

    group_window = Window.partitionBy(*keys)
    block_counts_df = counts_df.groupBy(*keys, "block").agg(
        F.sum(weight_col).alias("n_inside")
    )
    block_counts_df = block_counts_df.withColumns(
        {
            "n_before": F.sum("n_inside").over(group_window.orderBy("block"))
            - F.col("n_inside"),
            "n_total": F.sum("n_inside").over(group_window),
        }
    )
    target_blocks_df = (
        block_counts_df.withColumn(
            "percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn("rank", F.expr("(percent * n_total + 99) DIV 100 - n_before"))
        .filter(F.col("rank").between(1, F.col("n_inside")))
        .select(*keys, "block", "percent", "rank")
    )

    cumulative_count = F.sum(weight_col).over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    candidates_df = counts_df.join(target_blocks_df, [*keys, "block"]).withColumn(
        "reached", cumulative_count
    )
    percentile_exprs = (
        F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    )
    return candidates_df.filter("reached >= rank").groupBy(*keys).agg(*percentile_exprs)


def expand_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end]``, distributed across tasks."""
    block_size = 2**BLOCK_BITS
    blocks_df = df.withColumn(
        output_col, F.explode(F.sequence(start, end, F.lit(block_size)))
    )
    block_end = F.least(F.col(output_col) + (block_size - 1), end)
    # Blocks are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = blocks_df.repartition(n_partitions, *blocks_df.columns)
    return repartitioned_df.withColumn(
        output_col, F.explode(F.sequence(F.col(output_col), block_end))
    )

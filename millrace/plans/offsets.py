"""Read the log from a consumer group's committed offsets, and commit or reset those offsets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import MICROS_PER_SECOND, timestamp_literal
from millrace.operators.joins import LookupTable
from millrace.operators.parsing import with_fields
from millrace.operators.routes import with_expiry
from millrace.schemas import (
    LOG_POSITION,
    OFFSET_COMMIT,
    PARSED_MESSAGE,
    PARTITION_COLUMNS,
    columns,
)
from millrace.sources.tables import Batch, ParquetTable

_MAX_SCAN_BOUNDS = 32


class PositionedMessageTable(ParquetTable):
    """Parsed messages with their topic, partition and offset."""

    schema = columns(LOG_POSITION, PARSED_MESSAGE)


class CommitTable(ParquetTable):
    """Offsets committed by consumer groups."""

    schema = OFFSET_COMMIT

    def of_group(self, consumer_group: str) -> DataFrame:
        return self.read().filter(F.col("consumer_group") == consumer_group)

    def save(self, consumer_group: str, offsets: DataFrame) -> None:
        """Save each partition's ``next_offset`` as the group's latest commit."""
        # New commits must sort last, even if a previous consumer's clock was ahead of ours.
        last_micros = (
            self.of_group(consumer_group)
            .agg(F.unix_micros(F.max("committed_at")))
            .first()[0]
        )
        min_commit_ts = F.timestamp_micros(
            F.lit((last_micros or 0) + MICROS_PER_SECOND)
        )
        commits = offsets.withColumns(
            {
                "consumer_group": F.lit(consumer_group),
                "committed_at": F.greatest(F.current_timestamp(), min_commit_ts),
            }
        )
        # Write the rows (one per partition) to a single file so that the commit is atomic.
        self.append(commits.repartition(1))


def get_unread_records(
    topic_records: DataFrame, offset_commits: DataFrame, consumer_group: str
) -> DataFrame:
    """Return the records at or after the group's latest committed offset in each partition.

    A partition with no commit, or whose offset was cleared, is returned in full.
    """
    offsets = (
        offset_commits.filter(F.col("consumer_group") == consumer_group)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias(
                "next_offset"
            )
        )
    )
    return (
        LookupTable(offsets, PARTITION_COLUMNS)
        .join(
            topic_records.filter(_within_lower_bounds(offsets)),
            spread_by=["log_offset"],
        )
        .filter(
            F.col("next_offset").isNull()
            | (F.col("log_offset") >= F.col("next_offset"))
        )
        .drop("next_offset")
    )


def _within_lower_bounds(offsets: DataFrame) -> Column:
    """Build a pushdown predicate from literal offset bounds that all unread records satisfy.

    With few partitions, each gets its own bound. Otherwise, partitions of a topic with similar
    offsets share their minimum, and only the bounds that skip the most records are used.
    """
    committed = offsets.dropna()
    partitions_per_bound = committed.count() // _MAX_SCAN_BOUNDS + 1
    rank = F.row_number().over(Window.partitionBy("topic").orderBy("next_offset"))
    bounds = (
        committed.withColumn("group", F.ceil(rank / partitions_per_bound))
        .groupBy("topic", "group")
        .agg(
            F.collect_list("partition_no").alias("partitions"),
            F.min("next_offset").alias("low"),
        )
        .orderBy(F.desc(F.col("low").cast("double") * F.size("partitions")))
    )
    predicate = F.lit(True)
    for bound in bounds.take(_MAX_SCAN_BOUNDS):
        is_other_partition = (F.col("topic") != bound.topic) | ~F.col(
            "partition_no"
        ).isin(bound.partitions)
        predicate &= (F.col("log_offset") >= bound.low) | is_other_partition
    return predicate


def load_from_commits(
    topic_records: DataFrame,
    commits: CommitTable,
    target: PositionedMessageTable,
    consumer_group: str,
) -> None:
    """Load each partition from the group's latest committed offset, then commit the new offsets.

    The batch ID is derived from the existing commits, and the new offsets from the written batch.
    If a run fails between the write and the commit, the next run therefore completes it.
    """
    group_commits = commits.of_group(consumer_group)
    unread = get_unread_records(topic_records, group_commits, consumer_group)
    if unread.isEmpty():
        return

    group_digest, n_commits = group_commits.agg(
        F.md5(F.lit(consumer_group)), F.count("*")
    ).first()
    batch = Batch(group_digest, n_commits)
    target.append(with_fields(unread, "value_bytes"), batch)
    loaded = target.read_batch(batch).groupBy(*PARTITION_COLUMNS)
    commits.save(
        consumer_group, loaded.agg((F.max("log_offset") + 1).alias("next_offset"))
    )


def rewind_to_time(
    topic_records: DataFrame, commits: CommitTable, consumer_group: str, since: datetime
) -> None:
    """Reset a group's offsets so its next load includes every record sent at or after ``since``.

    Each partition is reset to its first such record, or to its end offset if there is none. Send
    times can be out of order, so some older records may also be reprocessed.
    """
    is_in_range = F.col("sent_at") >= timestamp_literal(since)
    next_offset = F.coalesce(
        F.min(F.when(is_in_range, F.col("log_offset"))), F.max("log_offset") + 1
    )
    by_partition = topic_records.groupBy(*PARTITION_COLUMNS)
    commits.save(consumer_group, by_partition.agg(next_offset.alias("next_offset")))


def retention_risk(
    topic_records: DataFrame,
    offset_commits: DataFrame,
    topic_routes: DataFrame,
    consumer_group: str,
    as_of: datetime,
) -> DataFrame:
    """Count a group's unread records per partition, and how many of them expire by ``as_of``."""
    unread = get_unread_records(topic_records, offset_commits, consumer_group)
    return (
        with_expiry(unread, topic_routes, as_of)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_unread"),
            F.count_if("has_expired").alias("n_expiring"),
            F.min("sent_at").alias("oldest_sent_at"),
        )
    )

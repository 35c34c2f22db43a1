"""Topic log health reports: offset gaps, partition skew, late records and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.payloads import byte_length
from millrace.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    ceil_time,
    micros_between,
    to_time_bucket,
)
from millrace.operators.ordered import (
    with_high_watermark,
    with_max_at_lower_offsets,
    with_preceding_max,
)
from millrace.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from millrace.sources.scratch import materialize


def offset_gaps(topic_records: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the send times before and after."""
    records = with_max_at_lower_offsets(
        topic_records.select(*POSITION_COLUMNS, "sent_at"),
        "before",
        F.struct("log_offset", "sent_at"),
    )
    first_missing = F.col("before.log_offset") + 1
    last_missing = F.col("log_offset") - 1
    return records.filter(first_missing <= last_missing).select(
        *PARTITION_COLUMNS,
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("n_missing"),
        F.col("before.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    )


def partition_skew(topic_records: DataFrame) -> DataFrame:
    """Report each partition's record count relative to the topic mean, and its hottest key."""
    key_stats = topic_records.groupBy(*PARTITION_COLUMNS, "key_bytes").agg(
        F.count("*").alias("n"), F.sum(byte_length("value_bytes")).alias("n_bytes")
    )
    has_key = F.col("key_bytes").isNotNull()
    # Negate the count so that min() picks the most frequent key, breaking ties by smallest key.
    top_key = F.min(
        F.when(has_key, F.struct((-F.col("n")).alias("negated_n"), "key_bytes"))
    )
    partition_stats = key_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("n").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.when(has_key, 0).otherwise(F.col("n"))).alias("n_keyless"),
        F.count("key_bytes").alias("n_keys"),
        F.hex(top_key["key_bytes"]).alias("top_key_hex"),
        F.coalesce(-top_key["negated_n"], F.lit(0)).alias("top_key_records"),
    )
    topic_mean = F.avg("n_records").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", F.col("n_records") / topic_mean)


def scattered_keys(topic_records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic, which breaks ordering and deletes.

    ``home_partition`` has the most records for the key; ``n_strays`` counts its records elsewhere.
    """
    keyed = topic_records.filter(F.col("key_bytes").isNotNull())
    key_counts = keyed.groupBy("key_bytes", *PARTITION_COLUMNS).count()
    top_partition = F.min(F.struct(-F.col("count"), "partition_no"))["partition_no"]
    return (
        key_counts.groupBy(F.hex("key_bytes").alias("key_hex"), "topic")
        .agg(
            F.count("*").alias("n_partitions"),
            F.sum("count").alias("n_records"),
            top_partition.alias("home_partition"),
            (F.sum("count") - F.max("count")).alias("n_strays"),
        )
        .filter(F.col("n_partitions") > 1)
    )


def lateness_profile(
    topic_records: DataFrame,
    allowed_seconds: Sequence[int] = (0, 10, MINUTE, 10 * MINUTE, HOUR, DAY),
) -> DataFrame:
    """Count the records per topic that would be dropped at each allowed lateness threshold."""
    lateness = micros_between("sent_at", "high_mark")
    threshold_stats = (
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.count("*").alias("n_records"),
            F.count_if(lateness > seconds * MICROS_PER_SECOND).alias("n_late"),
        )
        for seconds in allowed_seconds
    )
    return (
        with_high_watermark(topic_records.select(*POSITION_COLUMNS, "sent_at"))
        .groupBy("topic")
        .agg(F.array(*threshold_stats).alias("choices"))
        .select("topic", F.inline("choices"))
        .withColumn("late_share", F.col("n_late") / F.col("n_records"))
    )


def consumer_lag_history(
    offset_commits: DataFrame, topic_records: DataFrame
) -> DataFrame:
    """Return the consumer lag at each commit and whether the committed offset was rewound."""
    consumer_keys = ["consumer_group", *PARTITION_COLUMNS]
    commits = offset_commits.groupBy(*consumer_keys, "committed_at")
    commits = with_preceding_max(
        commits.agg(F.max("next_offset").alias("next_offset")),
        "previous",
        F.struct("committed_at", "next_offset"),
        keys=consumer_keys,
        order="committed_at",
        block=to_time_bucket("committed_at", HOUR),
    )
    end_offsets = _end_offsets(offset_commits, topic_records)
    lag = F.col("end_offset") - F.col("next_offset")
    is_rewind = F.col("next_offset") < F.col("previous.next_offset")
    return commits.join(
        end_offsets, [*PARTITION_COLUMNS, "committed_at"], "left"
    ).select(
        *consumer_keys,
        "committed_at",
        "next_offset",
        "end_offset",
        F.when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
        F.coalesce(is_rewind, F.lit(False)).alias("went_back"),
    )


def _end_offsets(offset_commits: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Return each partition's log end offset (highest offset + 1) as of each commit time."""
    # Round send times up to the precision of the commit times. This usually reduces the log to one
    # row per partition and second before the shuffle.
    rounded_sent_at = ceil_time(
        "sent_at", _infer_timestamp_precision(offset_commits, "committed_at")
    )
    sends = topic_records.select(
        *POSITION_COLUMNS, rounded_sent_at.alias("committed_at")
    )
    commits = offset_commits.select(
        *PARTITION_COLUMNS, "committed_at", F.lit(True).alias("is_commit")
    )
    timeline = (
        sends.unionByName(commits, allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS, "committed_at")
        .agg(
            F.max("log_offset").alias("log_offset"),
            F.max("is_commit").alias("is_commit"),
        )
    )
    running_max = with_preceding_max(
        materialize(timeline),
        "earlier_offset",
        F.col("log_offset"),
        keys=PARTITION_COLUMNS,
        order="committed_at",
        block=to_time_bucket("committed_at", 10 * MINUTE),
    )
    end_offset = (F.greatest("earlier_offset", "log_offset") + 1).alias("end_offset")
    return running_max.filter("is_commit").select(
        *PARTITION_COLUMNS, "committed_at", end_offset
    )


def _infer_timestamp_precision(df: DataFrame, timestamp_col: str) -> Column:
    """Return the coarsest unit (1 s, 1 ms or 1 us) dividing every timestamp, in microseconds."""
    micros = F.unix_micros(timestamp_col)
    unit = F.when(micros % MICROS_PER_SECOND == 0, MICROS_PER_SECOND).when(
        micros % 1000 == 0, 1000
    )
    return df.agg(F.min(unit.otherwise(1))).scalar()

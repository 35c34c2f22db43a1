"""Streaming window aggregations that count late rows in their event-time window.

A watermark would drop late rows, and one producer whose clock is years ahead would make every
other row late. These jobs therefore keep each window open in a table that any batch can update.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.identifiers import name_time
from millrace.functions.payloads import byte_length
from millrace.functions.times import HOUR, MINUTE, floor_time, parse_publish_time
from millrace.operators.parsing import is_complete, with_pushdown_barrier, with_fields
from millrace.schemas import DOUBLE, TIMESTAMP, LONG, STRING, columns
from millrace.sources.tables import Batch
from millrace.sources.versioned import MergeTable, VersionedTable
from millrace.streaming.redeliveries import deduplicate_deliveries
from millrace.streaming.runner import Schedule, start, start_stateful


class HourlyCounts(MergeTable):
    """Message and payload byte counts by event hour, which is null if the event time is missing."""

    schema = columns(window_start=TIMESTAMP, n_messages=LONG, n_bytes=LONG)
    keys = ("window_start",)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            F.sum("n_messages").alias("n_messages"), F.sum("n_bytes").alias("n_bytes")
        )


def count_by_event_time(
    envelopes: DataFrame, counts: HourlyCounts, schedule: Schedule
) -> StreamingQuery:
    """Count deduplicated messages per hour, using the event time in each message's name."""
    deliveries = with_fields(envelopes, "record_data", {"record_name": "name"}).select(
        "message_id",
        floor_time(name_time(F.col("record_name")), HOUR).alias("window_start"),
        byte_length("record_data").alias("n_bytes"),
    )
    messages = deduplicate_deliveries(deliveries).withColumn("n_messages", F.lit(1))
    return start_stateful(messages, counts.merge, schedule, state_on_disk=True)


class ThroughputWindows(MergeTable):
    """Record and byte counts by topic and sliding window."""

    schema = columns(
        topic=STRING,
        window_start=TIMESTAMP,
        n_records=LONG,
        n_bytes=LONG,
        max_bytes=LONG,
    )
    keys = ("topic", "window_start")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "window_start").agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("max_bytes").alias("max_bytes"),
        )


def watch_throughput(
    topic_records: DataFrame,
    windows: ThroughputWindows,
    schedule: Schedule,
    window_minutes: int = 5,
) -> StreamingQuery:
    """Track each topic's record and byte counts over windows that slide by one minute."""
    record_metrics = topic_records.select(
        "topic",
        floor_time("sent_at", MINUTE).alias("window_start"),
        F.lit(1).alias("n_records"),
        byte_length("value_bytes").alias("n_bytes"),
        byte_length("value_bytes").alias("max_bytes"),
    )
    sliding_window = F.window("window_start", f"{window_minutes} minutes", "1 minute")

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate by minute to avoid copying every record into each overlapping window.
        minute_totals = windows.combine(batch_df)
        windows.merge(
            minute_totals.withColumn("window_start", sliding_window["start"]), batch
        )

    return start(record_metrics, merge_batch, schedule)


class RejectAlerts(VersionedTable):
    """The topics and hours whose invalid payload rate currently exceeds the threshold."""

    schema = columns(
        origin_topic=STRING,
        window_start=TIMESTAMP,
        n_rows=LONG,
        n_bad=LONG,
        bad_share=DOUBLE,
    )


def alert_on_rejects(
    envelopes: DataFrame,
    alerts: RejectAlerts,
    schedule: Schedule,
    min_bad: int = 5,
    max_bad_share: float = 0.2,
) -> StreamingQuery:
    """Raise an alert for each topic and hour with too many invalid payloads.

    Late rows may raise or clear an alert. The state holds two counts per topic and hour, so it
    does not grow with traffic.
    """
    windowed_df = with_pushdown_barrier(
        envelopes, {"window_start": floor_time(parse_publish_time(), HOUR)}
    )
    active_alerts = (
        with_fields(
            windowed_df.filter(F.col("window_start").isNotNull()), "record_data"
        )
        .groupBy("origin_topic", "window_start")
        .agg(F.count("*").alias("n_rows"), F.count_if(~is_complete()).alias("n_bad"))
        .withColumn("bad_share", F.col("n_bad") / F.col("n_rows"))
        .filter((F.col("n_bad") >= min_bad) & (F.col("bad_share") > max_bad_share))
    )

    def overwrite_alerts(batch_df: DataFrame, batch: Batch) -> bool:
        return alerts.replace(alerts.folders(), batch_df, batch)

    return start_stateful(
        active_alerts, overwrite_alerts, schedule, output_mode="complete"
    )

"""Streaming monitors run on a replay of stored traffic. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.spans import SPAN
from millrace.queries.workspace import N_BATCHES, Workspace
from millrace.schemas import POSITION_COLUMNS
from millrace.streaming import activity, routing, timeouts, windows
from millrace.streaming.replay import StreamReplay


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct messages and their bytes per event-time hour."""
    workspace = Workspace(spark, data_dir)
    counts = workspace.table(windows.HourlyCounts)
    envelopes = workspace.backlog("envelopes", "message_id", "record_data")
    workspace.run_with_restart(windows.count_by_event_time, envelopes, counts)
    return counts.read()


def stream_sliding_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's records and bytes over five-minute sliding windows."""
    workspace = Workspace(spark, data_dir)
    throughput = workspace.table(windows.ThroughputWindows)
    records = workspace.backlog("topic_records", "topic", "value_bytes", "sent_at")
    workspace.run_with_restart(windows.watch_throughput, records, throughput)
    return throughput.read()


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a topic's payload reject rate exceeded 20%."""
    workspace = Workspace(spark, data_dir)
    alerts = workspace.table(windows.RejectAlerts)
    envelopes = workspace.backlog(
        "envelopes", "origin_topic", "record_data", "publish_time"
    )
    workspace.run_with_restart(windows.alert_on_rejects, envelopes, alerts)
    return alerts.read()


def stream_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's records, splitting on inactivity gaps of more than 30 seconds."""
    workspace = Workspace(spark, data_dir)
    sessions = workspace.table(activity.KeySessions)
    records = workspace.backlog("topic_records", "topic", "key_bytes", "sent_at")
    workspace.run_with_restart(activity.track_key_sessions, records, sessions)
    return sessions.read().select(
        "topic", F.hex("key_bytes").alias("key_hex"), *SPAN.names
    )


def stream_topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a topic had no records for more than 30 minutes."""
    workspace = Workspace(spark, data_dir)
    spans = workspace.table(activity.TopicActivity, "activity")
    gaps = workspace.table(activity.Silences)
    records = workspace.backlog("topic_records", "topic", "sent_at")
    workspace.run_with_restart(activity.watch_silences, records, spans, gaps)
    return gaps.read()


def stream_delivery_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from active topics that were not relayed within five minutes."""
    workspace = Workspace(spark, data_dir)
    unmatched = workspace.table(timeouts.UnmatchedTable)
    timeouts.watch_deliveries(
        workspace.stream("topic_records"),
        workspace.stream("envelopes"),
        workspace.read("topic_routes"),
        unmatched,
        workspace.schedule(),
    ).awaitTermination()
    return unmatched.alerts()


def stream_divert_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records diverted as late: over ten minutes behind their partition's watermark."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.table(routing.LatenessSplitTables)
    watermarks = workspace.table(routing.HighMarks, "marks")
    replay = StreamReplay(
        workspace.read("topic_records"), N_BATCHES, order_by="log_offset"
    )
    replay.run(
        lambda stream: routing.divert_late_records(
            stream, tables, watermarks, workspace.schedule()
        )
    )
    return tables.table("late").read().select(*POSITION_COLUMNS, "sent_at", "high_mark")

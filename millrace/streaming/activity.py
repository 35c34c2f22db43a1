"""Per-key sessionization and topic inactivity detection, corrected as late records arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from millrace.operators.spans import SPAN, merge_spans, to_single_record_spans
from millrace.schemas import BINARY, TIMESTAMP, STRING, columns
from millrace.sources.tables import Batch
from millrace.sources.versioned import MergeTable, VersionedTable
from millrace.streaming.runner import Schedule, start


class SpanTable(MergeTable):
    """Activity spans per key, with no gap between records longer than ``max_pause_seconds``."""

    max_pause_seconds: int

    def __init__(
        self, spark: SparkSession, path: str, max_pause_seconds: int | None = None
    ):
        super().__init__(spark, path)
        if max_pause_seconds is not None:
            self.max_pause_seconds = max_pause_seconds

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_spans(df, self.keys, self.max_pause_seconds)


class KeySessions(SpanTable):
    """Activity sessions per topic and key."""

    schema = columns(columns(topic=STRING, key_bytes=BINARY), SPAN)
    keys = ("key_bytes", "topic")
    max_pause_seconds = 30


def track_key_sessions(
    topic_records: DataFrame, sessions: KeySessions, schedule: Schedule
) -> StreamingQuery:
    """Sessionize records by key. A late record is added to its session and may merge two."""
    keyed_df = topic_records.filter(F.col("key_bytes").isNotNull())
    return start(
        to_single_record_spans(keyed_df, sessions.keys), sessions.merge, schedule
    )


class TopicActivity(SpanTable):
    """The time spans during which each topic was active."""

    schema = columns(columns(topic=STRING), SPAN)
    keys = ("topic",)
    max_pause_seconds = 30 * MINUTE

    def silences(self) -> DataFrame:
        """Return the gaps between spans, plus an open-ended gap for each topic still inactive."""
        spans_df = self.read()
        next_start = F.lead("first_sent_at").over(
            Window.partitionBy("topic").orderBy("first_sent_at")
        )
        gaps_df = spans_df.select(
            "topic",
            F.col("last_sent_at").alias("silent_from"),
            next_start.alias("resumed_at"),
        )
        max_event_time = spans_df.agg(F.max("last_sent_at")).scalar()
        gap_micros = micros_between(
            "silent_from", F.coalesce("resumed_at", max_event_time)
        )
        return gaps_df.filter(gap_micros > self.max_pause_seconds * MICROS_PER_SECOND)


class Silences(VersionedTable):
    """Inactivity gaps per topic. ``resumed_at`` is null while the topic is still inactive."""

    schema = columns(topic=STRING, silent_from=TIMESTAMP, resumed_at=TIMESTAMP)


def watch_silences(
    topic_records: DataFrame,
    activity: TopicActivity,
    silences: Silences,
    schedule: Schedule,
) -> StreamingQuery:
    """Detect inactivity gaps per topic. A late record can shorten, split or remove a gap."""

    def process_batch(spans_df: DataFrame, batch: Batch) -> None:
        activity.merge(spans_df, batch)
        silences.replace(silences.folders(), activity.silences(), batch)

    return start(
        to_single_record_spans(topic_records, activity.keys), process_batch, schedule
    )

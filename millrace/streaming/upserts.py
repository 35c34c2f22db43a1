"""Streaming upserts that maintain one current row per key, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.identifiers import is_usable_id, name_time, build_offset_id
from millrace.operators.parsing import with_fields
from millrace.operators.records import to_keyed_changes
from millrace.operators.routes import ActiveTopics
from millrace.schemas import (
    BINARY,
    TIMESTAMP,
    LONG,
    ORIGIN_COLUMNS,
    PARSED_MESSAGE,
    POSITION_COLUMNS,
    STRING,
    columns,
)
from millrace.sources.tables import Batch
from millrace.sources.versioned import MergeTable
from millrace.streaming.runner import Schedule, start


class LatestEvents(MergeTable):
    """The latest version of each event.

    Versions are ordered by the timestamp in the name, then the name, then ``record_ts``, with
    nulls lowest.
    """

    schema = columns(record_event=STRING, record_name=STRING, record_ts=STRING)
    keys = ("record_event",)

    def combine(self, df: DataFrame) -> DataFrame:
        version = F.struct(name_time(F.col("record_name")), "record_name", "record_ts")
        return (
            df.filter(is_usable_id(F.col("record_event")))
            .groupBy("record_event")
            .agg(F.max(version).alias("newest"))
            .select("record_event", "newest.record_name", "newest.record_ts")
        )


def upsert_latest(
    envelopes: DataFrame, target: LatestEvents, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest version of each event, even when corrections arrive out of order."""
    versions = with_fields(envelopes, "record_data").select(*PARSED_MESSAGE.names)
    return start(versions, target.merge, schedule)


class TopicMirror(MergeTable):
    """The latest change for each key of a topic, ordered by send time, partition and offset.

    Deletes are retained as tombstones (rows with a null value), so that a late-arriving older
    value cannot restore a deleted key.
    """

    schema = columns(
        key_bytes=BINARY,
        sent_at=TIMESTAMP,
        partition_no=LONG,
        log_offset=LONG,
        value_bytes=BINARY,
    )
    keys = ("key_bytes",)

    def combine(self, df: DataFrame) -> DataFrame:
        change = F.struct("sent_at", "partition_no", "log_offset", "value_bytes")
        latest_df = df.groupBy("key_bytes").agg(F.max(change).alias("last"))
        return latest_df.select("key_bytes", "last.*")

    def current(self) -> DataFrame:
        """Return the non-deleted keys with their values and last change times."""
        active_df = self.read().filter(F.col("value_bytes").isNotNull())
        return active_df.select(
            "key_bytes", F.col("sent_at").alias("changed_at"), "value_bytes"
        )


def mirror_topic(
    topic_records: DataFrame, target: TopicMirror, schedule: Schedule, topic: str
) -> StreamingQuery:
    """Apply a keyed topic's inserts, updates and tombstones to a table of current rows.

    Records with no key or an unreadable value are ignored.
    """
    changes = to_keyed_changes(topic_records.filter(F.col("topic") == topic))
    return start(changes, target.merge, schedule)


class MergedTransports(MergeTable):
    """One row per record, deduplicated across the topic and subscription transports.

    Field values come from the topic record (which has no ``message_id``) if there is one, and
    otherwise from the envelope with the smallest ``message_id``.
    """

    schema = columns(
        columns(source_id=STRING, seen_on=STRING), PARSED_MESSAGE, message_id=STRING
    )
    keys = ("source_id",)

    def combine(self, df: DataFrame) -> DataFrame:
        is_single_transport = F.min("seen_on") == F.max("seen_on")
        # IDs share a common prefix, so grouping by their hash first speeds up the aggregate's sort.
        merged_df = df.groupBy(F.hash("source_id"), "source_id").agg(
            F.when(is_single_transport, F.min("seen_on"))
            .otherwise("both")
            .alias("seen_on"),
            F.min(F.struct("message_id", *PARSED_MESSAGE.names)).alias("preferred"),
        )
        return merged_df.select("source_id", "seen_on", "preferred.*")


def merge_transports(
    topic_records: DataFrame,
    envelopes: DataFrame,
    topic_routes: DataFrame,
    target: MergedTransports,
    schedule: Schedule,
) -> StreamingQuery:
    """Union the active topics with the subscription and upsert one row per record."""
    active_topics = ActiveTopics(topic_routes)
    topic_df = topic_records.select(
        build_offset_id(*POSITION_COLUMNS).alias("source_id"),
        F.lit("topic").alias("seen_on"),
        F.col("value_bytes").alias("record_data"),
        *POSITION_COLUMNS,
    )
    direct_id = F.concat(F.lit("direct:"), "message_id")
    subscription_df = envelopes.select(
        F.coalesce(build_offset_id(*ORIGIN_COLUMNS), direct_id).alias("source_id"),
        F.lit("subscription").alias("seen_on"),
        "record_data",
        "message_id",
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        filtered_df = active_topics.keep_among(
            batch_df, is_record=F.col("seen_on") == "topic"
        )
        target.merge(with_fields(filtered_df, "record_data"), batch)

    return start(
        topic_df.unionByName(subscription_df, allowMissingColumns=True),
        merge_batch,
        schedule,
    )

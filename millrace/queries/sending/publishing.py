"""Publish, relay and end-to-end queries from a source table to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.conventions import DEFAULT_TOPIC, LEGACY_TIMESTAMP_PATTERN
from millrace.functions.identifiers import message_name
from millrace.functions.payloads import encode_json, encode_utf8
from millrace.functions.times import format_stamp, convert_to_timezone
from millrace.jobs import start_job
from millrace.operators.parsing import with_fields
from millrace.operators.records import (
    STAGED_FIELDS,
    MessageFormat,
    RowFormat,
    staged_as_messages,
)
from millrace.queries.workspace import FIXED_LOAD_TS, Workspace
from millrace.schemas import MESSAGE
from millrace.sources.tables import ParquetTable
from millrace.sources.transport import (
    SubscriptionFolder,
    TopicFolder,
    envelopes_as_text,
)
from millrace.streaming.ingest import WarehouseTable, ingest, ingest_typed
from millrace.streaming.publish import publish, publish_rows, relay


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish job by name on the outbox and return the topic's records as text."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.table(TopicFolder, DEFAULT_TOPIC)
    settings = {
        "outbox": {"path": workspace.input_path("outbox"), "spread": True},
        "destination": topic.path,
        "topic": DEFAULT_TOPIC,
        "message_format": {"stamp_pattern": LEGACY_TIMESTAMP_PATTERN},
        "checkpoint": workspace.path("checkpoint"),
        "drain": True,
    }
    start_job(spark, "publish", settings).awaitTermination()
    field_mapping = dict(zip(STAGED_FIELDS, MESSAGE.names))
    return with_fields(topic.read_text(), "payload", field_mapping).drop("is_readable")


def publish_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with ids and keys derived from ``outbox_id``, restarting the job mid-run."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.table(TopicFolder, DEFAULT_TOPIC)
    outbox_df = workspace.backlog("outbox", "outbox_id", "created_at")
    message_format = MessageFormat(identity=["outbox_id"])
    workspace.run_with_restart(publish, outbox_df, topic, message_format=message_format)
    return topic.read_text()


def publish_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox's typed and nested columns unchanged, keyed by producer."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.table(TopicFolder, "table-rows")
    columns = ["outbox_id", "created_at", "note", "amount", "urgent", "tags", "device"]
    outbox_df = workspace.stream("outbox", spread=True)
    publish_rows(
        outbox_df,
        topic,
        workspace.schedule(),
        "table-rows",
        key="producer_id",
        payload_columns=columns,
    ).awaitTermination()
    return topic.read_text()


def relay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the entire log to a new subscription and return its envelopes."""
    workspace = Workspace(spark, data_dir)
    return envelopes_as_text(
        _relay_to_subscription(workspace, workspace.stream("topic_records")).read()
    )


def publish_relay_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the outbox into a warehouse table via a topic and a subscription."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.table(TopicFolder, DEFAULT_TOPIC)
    target = workspace.table(WarehouseTable).create()
    publish(
        workspace.stream("outbox", spread=True), topic, workspace.schedule("publish")
    ).awaitTermination()
    envelopes_df = _relay_to_subscription(workspace, topic.stream()).stream()
    row_format = RowFormat(load_ts=FIXED_LOAD_TS)
    ingest(
        envelopes_df, target, workspace.schedule("ingest"), row_format
    ).awaitTermination()
    return target.read()


def transfer_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip ``events`` through a topic and a subscription, preserving every value."""
    workspace = Workspace(spark, data_dir)
    events_df = workspace.stream("events", spread=True)
    topic = workspace.table(TopicFolder, "events")
    target = workspace.table(ParquetTable, schema=events_df.schema)
    publish_rows(
        events_df, topic, workspace.schedule("publish"), "events", "user_id"
    ).awaitTermination()
    envelopes_df = _relay_to_subscription(workspace, topic.stream()).stream()
    ingest_typed(
        envelopes_df, target, workspace.schedule("ingest"), events_df.schema
    ).awaitTermination()
    return target.read()


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each staged message to its wire payload, as text and as hex-encoded bytes."""
    messages_df = staged_as_messages(Workspace(spark, data_dir).read("staged_messages"))
    payloads_df = messages_df.select(
        "batch_id", encode_json(*MESSAGE.names).alias("payload")
    )
    return payloads_df.withColumn("value_hex", F.hex(encode_utf8(F.col("payload"))))


def format_local_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outbox row's message name and producer-local timestamp in both formats."""
    created_at = F.col("created_at")
    outbox_df = Workspace(spark, data_dir).read("outbox")
    return outbox_df.withColumn(
        "local", convert_to_timezone(spark, created_at, "zone_id")
    ).select(
        "outbox_id",
        message_name(created_at).alias("message_name"),
        format_stamp(F.col("local"), LEGACY_TIMESTAMP_PATTERN).alias("old_stamp"),
        format_stamp(F.col("local")).alias("new_stamp"),
    )


def _relay_to_subscription(
    workspace: Workspace, records_df: DataFrame
) -> SubscriptionFolder:
    subscription = workspace.table(SubscriptionFolder, "subscription")
    relay(records_df, subscription, workspace.schedule("relay")).awaitTermination()
    return subscription

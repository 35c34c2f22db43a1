"""Individual steps that convert an outbox row to a topic record and an envelope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.conventions import DEFAULT_TOPIC, LEGACY_TIMESTAMP_PATTERN
from millrace.functions.identifiers import event_id, message_name, record_key
from millrace.functions.payloads import encode_json
from millrace.functions.times import format_stamp
from millrace.operators.records import (
    MessageFormat,
    staged_as_messages,
    to_envelopes,
    to_published_records,
)
from millrace.queries.workspace import Workspace
from millrace.schemas import MESSAGE
from millrace.sources.transport import TopicFolder, envelopes_as_text

_IDENTITY_COLUMNS = ["outbox_id"]


def message_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message name for each outbox row."""
    name_col = message_name(F.col("created_at")).alias("message_name")
    return _read_outbox(spark, data_dir).select("outbox_id", name_col)


def event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic event id for each outbox row."""
    return _read_outbox(spark, data_dir).select(
        "outbox_id", event_id(_IDENTITY_COLUMNS).alias("event_id")
    )


def utc_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each outbox row's creation time in UTC with the legacy and corrected patterns."""
    return _read_outbox(spark, data_dir).select(
        "outbox_id",
        format_stamp(F.col("created_at"), LEGACY_TIMESTAMP_PATTERN).alias("old_stamp"),
        format_stamp(F.col("created_at")).alias("new_stamp"),
    )


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic record key for each outbox row."""
    return _read_outbox(spark, data_dir).select(
        "outbox_id", record_key(_IDENTITY_COLUMNS).alias("record_key")
    )


def stamped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three message fields and the record key for each outbox row."""
    return MessageFormat(identity=_IDENTITY_COLUMNS).messages(
        _read_outbox(spark, data_dir)
    )


def message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record key and JSON payload for each outbox row."""
    payload_col = encode_json(*MESSAGE.names).alias("payload")
    return stamped_messages(spark, data_dir).select("record_key", payload_col)


def record_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged message's key and value as hex-encoded UTF-8 bytes."""
    records_df = _staged_records(Workspace(spark, data_dir))
    return records_df.select(
        F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex")
    )


def written_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-write the staged messages to a topic, keyed by batch id, and read them back."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.table(TopicFolder, DEFAULT_TOPIC)
    topic.append(_staged_records(workspace))
    return topic.read_text()


def record_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each log record to an envelope with a message id, payload and publish time."""
    return envelopes_as_text(
        to_envelopes(Workspace(spark, data_dir).read("topic_records"))
    )


def _read_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("outbox")


def _staged_records(workspace: Workspace) -> DataFrame:
    messages_df = staged_as_messages(workspace.read("staged_messages"))
    return to_published_records(messages_df, DEFAULT_TOPIC, key="batch_id")

"""Convert application rows to messages, topic records, envelopes and warehouse rows.

All transformations are row-wise, so they need no shuffle and work in both batch and streaming.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.conventions import (
    NAME_PREFIX,
    LEGACY_TIMESTAMP_PATTERN,
    PUBLISH_TIME_PATTERN,
    TIMESTAMP_PATTERN,
)
from millrace.functions.identifiers import (
    event_id,
    message_name,
    or_null_text,
    build_offset_id,
    record_key,
)
from millrace.functions.payloads import encode_json, encode_utf8
from millrace.functions.times import (
    format_stamp,
    parse_publish_time,
    get_bucket_start,
    to_time_bucket,
)
from millrace.operators.parsing import with_fields
from millrace.schemas import (
    MESSAGE,
    MESSAGE_FIELDS,
    ORIGIN_COLUMNS,
    PARSED_MESSAGE,
    POSITION_COLUMNS,
)

STAGED_FIELDS = ["message_name", "event_id", "ingestion_ts"]


@dataclass(frozen=True)
class MessageFormat:
    """Settings for converting a row to a message.

    ``clock`` names the creation time column; if it is empty, the current timestamp is used.
    If ``identity`` columns are given, event ids and keys are derived from them, so a rerun sends
    the same records. Otherwise both are random.
    """

    clock: str = "created_at"
    identity: Sequence[str] = ()
    name_prefix: str = NAME_PREFIX
    stamp_pattern: str = LEGACY_TIMESTAMP_PATTERN
    stamp_zone: str = "UTC"

    def messages(self, df: DataFrame) -> DataFrame:
        """Build one message per row, along with the ``record_key`` used to publish it."""
        created_at = F.col(self.clock) if self.clock else F.current_timestamp()
        return df.select(
            message_name(created_at, self.name_prefix).alias("name"),
            event_id(self.identity).alias("eventId"),
            format_stamp(created_at, self.stamp_pattern, self.stamp_zone).alias(
                "ingestionTs"
            ),
            record_key(self.identity).alias("record_key"),
        )


@dataclass(frozen=True)
class RowFormat:
    """Settings for converting an envelope to a warehouse row of ``keep``, ``fields``, ``load_ts``.

    The load timestamp is the batch's processing time, unless ``load_ts`` gives a literal value or
    ``publish_batch_seconds`` sets it to the end of the interval in which the envelope was
    published. If ``null_text`` is set, it replaces every missing value.
    """

    fields: Mapping[str, str] = field(default_factory=MESSAGE_FIELDS.copy)
    keep: Sequence[str] = ()
    null_text: str | None = None
    stamp_pattern: str = TIMESTAMP_PATTERN
    stamp_zone: str = "UTC"
    load_ts: str | None = None
    publish_batch_seconds: int | None = None

    def stamp(self, envelopes: DataFrame) -> DataFrame:
        """Add ``load_ts``. A replayed micro-batch reuses its original, checkpointed timestamp."""
        return envelopes.select(
            *self.keep, "record_data", self._load_stamp().alias("load_ts")
        )

    def flatten(self, timestamped: DataFrame) -> DataFrame:
        """Flatten each timestamped envelope to a warehouse row, even if its payload is corrupt."""
        values = [*self.fields, "load_ts"]
        if self.null_text is not None:
            values = [or_null_text(name, self.null_text) for name in values]
        return with_fields(timestamped, "record_data", self.fields).select(
            *self.keep, *values
        )

    def rows(self, envelopes: DataFrame) -> DataFrame:
        """Add the load timestamp and flatten the envelopes into warehouse rows."""
        return self.flatten(self.stamp(envelopes))

    def _load_stamp(self) -> Column:
        if self.load_ts is not None:
            return F.lit(self.load_ts)
        loaded_at = F.current_timestamp()
        if seconds := self.publish_batch_seconds:
            loaded_at = get_bucket_start(
                to_time_bucket(parse_publish_time(), seconds) + 1, seconds
            )
        return format_stamp(loaded_at, self.stamp_pattern, self.stamp_zone)


def to_published_records(
    df: DataFrame,
    topic: str,
    key: str,
    payload_columns: Sequence[str] = tuple(MESSAGE.names),
) -> DataFrame:
    """Serialize each row to a record with a string key and a JSON payload, both UTF-8 encoded."""
    return df.select(
        F.lit(topic).alias("topic"),
        encode_utf8(F.col(key)).alias("key"),
        encode_utf8(encode_json(*payload_columns)).alias("value"),
        F.current_timestamp().alias("timestamp"),
    )


def to_envelopes(topic_records: DataFrame) -> DataFrame:
    """Wrap each record's raw payload in an envelope, using its log position as the message id."""
    return topic_records.select(
        build_offset_id(*POSITION_COLUMNS).alias("message_id"),
        F.col("value_bytes").alias("record_data"),
        format_stamp(F.col("sent_at"), PUBLISH_TIME_PATTERN).alias("publish_time"),
        *(
            F.col(position).alias(origin)
            for position, origin in zip(POSITION_COLUMNS, ORIGIN_COLUMNS)
        ),
    )


def to_keyed_changes(topic_records: DataFrame) -> DataFrame:
    """Return upserts and tombstones: keyed records whose value is parseable or null."""
    keyed = with_fields(
        topic_records.filter(F.col("key_bytes").isNotNull()), "value_bytes", {}
    )
    return keyed.filter(F.col("is_readable") | F.col("value_bytes").isNull()).drop(
        "is_readable"
    )


def has_origin() -> Column:
    """Return whether an envelope's origin topic, partition and offset are all non-null."""
    has_topic, has_partition, has_offset = (
        F.col(name).isNotNull() for name in ORIGIN_COLUMNS
    )
    return has_topic & has_partition & has_offset


def deliveries_by_origin(envelopes: DataFrame) -> DataFrame:
    """Return the log position and ``published_at`` of each envelope with a complete origin."""
    position_cols = (
        F.col(origin).alias(position)
        for position, origin in zip(POSITION_COLUMNS, ORIGIN_COLUMNS)
    )
    return envelopes.filter(has_origin()).select(
        *position_cols, parse_publish_time().alias("published_at")
    )


def staged_as_messages(staged_messages: DataFrame) -> DataFrame:
    """Rename the three staged columns to their payload field names."""
    return staged_messages.withColumnsRenamed(dict(zip(STAGED_FIELDS, MESSAGE.names)))


def staged_as_warehouse_rows(staged_messages: DataFrame, load_ts: str) -> DataFrame:
    """Convert each staged row to a warehouse row with the given load timestamp."""
    messages = staged_messages.select(*STAGED_FIELDS).toDF(*PARSED_MESSAGE.names)
    return messages.withColumn("load_ts", F.lit(load_ts))

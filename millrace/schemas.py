"""Record schemas for each stage of the pipeline, from outbox to warehouse."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.conventions import MESSAGE_KEYS

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from ``base_schemas``, appending one nullable column per keyword argument."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


MESSAGE = columns(**dict.fromkeys(MESSAGE_KEYS, STRING))
PARSED_MESSAGE = columns(record_name=STRING, record_event=STRING, record_ts=STRING)
WAREHOUSE_ROW = columns(PARSED_MESSAGE, load_ts=STRING)
# An outgoing topic record, with the columns that a broker's Spark connector expects.
PUBLISHED_RECORD = columns(topic=STRING, key=BINARY, value=BINARY, timestamp=TIMESTAMP)
LOG_POSITION = columns(topic=STRING, partition_no=LONG, log_offset=LONG)
TOPIC_RECORD = columns(
    LOG_POSITION, key_bytes=BINARY, value_bytes=BINARY, sent_at=TIMESTAMP
)
ENVELOPE = columns(
    message_id=STRING,
    record_data=BINARY,
    publish_time=STRING,
    origin_topic=STRING,
    origin_partition=LONG,
    origin_offset=LONG,
)
OFFSET_COMMIT = columns(
    consumer_group=STRING,
    topic=STRING,
    partition_no=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

# Input schemas by table name. A job parameter with one of these names is read with that schema.
INPUT_TABLES = {
    "outbox": columns(
        outbox_id=LONG,
        producer_id=LONG,
        created_at=TIMESTAMP,
        zone_id=STRING,
        note=STRING,
        amount=DecimalType(12, 2),
        urgent=BOOLEAN,
        tags=ArrayType(STRING),
        device=columns(model=STRING, build=LONG),
    ),
    "topic_records": TOPIC_RECORD,
    "envelopes": ENVELOPE,
    "staged_messages": columns(
        batch_id=LONG, message_name=STRING, event_id=STRING, ingestion_ts=STRING
    ),
    "warehouse_rows": WAREHOUSE_ROW,
    "legacy_rows": WAREHOUSE_ROW,
    "offset_commits": OFFSET_COMMIT,
    "topic_routes": columns(
        topic=STRING, target_table=STRING, enabled=BOOLEAN, retention_hours=INT
    ),
}

# Maps each warehouse column to its source payload key.
MESSAGE_FIELDS = dict(zip(PARSED_MESSAGE.names, MESSAGE.names))

PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "log_offset"]
# Reversed for use as sort or join keys: Spark sorts fastest with the highest-cardinality key first.
POSITION_JOIN_KEYS = POSITION_COLUMNS[::-1]
ORIGIN_COLUMNS = ["origin_topic", "origin_partition", "origin_offset"]
# Envelope columns required by a loader.
DELIVERY_COLUMNS = ["message_id", "record_data", "publish_time"]

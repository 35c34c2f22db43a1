"""Payload profiling: data quality, schema drift, identifier collisions and producer clock skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.identifiers import is_usable_id, is_uuid4, name_time
from millrace.functions.json_shapes import (
    json_path,
    json_type,
    extract_nested_values,
    outline,
)
from millrace.functions.payloads import decode_if_json_object
from millrace.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    MAX_TZ_OFFSET,
    TZ_OFFSET_STEP,
    micros_between,
    millis_between,
    parse_publish_time,
    stamp_time,
    to_utc_date,
)
from millrace.operators.joins import LookupTable
from millrace.operators.parsing import is_complete, with_pushdown_barrier, with_fields
from millrace.sources.scratch import materialize


def payload_quality_daily(envelopes: DataFrame) -> DataFrame:
    """Count the distinct messages that fail each validation rule, per topic and day."""
    is_readable = F.col("is_readable")
    violations = {
        "unreadable": ~is_readable,
        "bad_name": is_readable & name_time(F.col("record_name")).isNull(),
        "bad_event_id": is_readable & ~is_uuid4(F.col("record_event")),
        "bad_stamp": is_readable & stamp_time(F.col("record_ts")).isNull(),
    }
    # Validate before deduplicating redeliveries, so that only IDs and flags are shuffled.
    messages = (
        with_fields(envelopes, "record_data")
        .withColumns({"publish_day": to_utc_date(parse_publish_time()), **violations})
        .select("message_id", "origin_topic", "publish_day", *violations)
        .distinct()
    )
    return messages.groupBy("origin_topic", "publish_day").agg(
        F.count("*").alias("n_messages"),
        *(F.count_if(violation).alias(f"n_{violation}") for violation in violations),
        F.count_if(~F.greatest(*violations)).alias("n_valid"),
    )


def count_payload_shapes(topic_records: DataFrame) -> DataFrame:
    """Count parseable payloads by topic and JSON structure, with first and last seen times."""
    shape_counts = (
        topic_records.withColumn("text", decode_if_json_object(F.col("value_bytes")))
        .groupBy("topic", outline(F.col("text")).alias("outline"))
        .agg(F.count("*").alias("n_records"), *_first_and_last_seen("sent_at"))
    )
    return (
        with_fields(shape_counts, "outline", {})
        .filter("is_readable")
        .drop("is_readable")
    )


def payload_schema_census(topic_records: DataFrame) -> DataFrame:
    """List every JSON path and type per topic, at any depth, with first and last seen times.

    Only distinct JSON structures are traversed, as there are far fewer of them than payloads.
    """

    def to_path_and_type(value: Column) -> Column:
        path = json_path(value["path"])
        value_type = json_type(value["text"])
        return F.struct(path.alias("json_path"), value_type.alias("json_type"))

    path_types = F.array_distinct(
        F.transform(extract_nested_values(F.col("outline")), to_path_and_type)
    )
    return (
        count_payload_shapes(topic_records)
        .select("*", F.inline(path_types))
        .groupBy("topic", "json_path", "json_type")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def identifier_conflicts(topic_records: DataFrame) -> DataFrame:
    """Find event IDs and names that map to multiple messages and so cannot be unique keys.

    Records are pre-aggregated by variant to avoid skew from a heavily repeated ID or message.
    """
    name = F.col("record_name")
    event_id = F.col("record_event")
    timestamp = F.col("record_ts")
    # Shuffle rows compress best when the random ID comes after the columns with similar text.
    event_variant = [name, timestamp, event_id]
    name_variant = [name, event_id]
    is_name = F.col("is_name")
    kind = F.when(is_name, "name").otherwise("event_id")
    return (
        with_fields(topic_records, "value_bytes")
        .filter(is_usable_id(event_id))
        .groupingSets([event_variant, name_variant], *event_variant)
        .agg(
            (F.grouping(timestamp) == 1).alias("is_name"),
            F.count("*").alias("n_records"),
        )
        .withColumn("identifier", F.when(is_name, name).otherwise(event_id))
        .filter(F.col("identifier").isNotNull())
        .groupBy("is_name", "identifier")
        .agg(F.count("*").alias("n_variants"), F.sum("n_records").alias("n_records"))
        .filter(F.col("n_variants") > 1)
        .select(kind.alias("kind"), "identifier", "n_variants", "n_records")
    )


def producer_clock_offsets(topic_records: DataFrame) -> DataFrame:
    """Infer producers' time zone offsets and count records with more than a day of clock skew."""
    timestamps = with_fields(topic_records, "value_bytes").select(
        "topic",
        "sent_at",
        name_time(F.col("record_name")).alias("named_at"),
        stamp_time(F.col("record_ts")).alias("stamped_at"),
    )
    step_ms = TZ_OFFSET_STEP * 1000
    delta_ms = millis_between("named_at", "stamped_at")
    tz_offset = F.floor((delta_ms + step_ms // 2) / step_ms) * TZ_OFFSET_STEP
    offset_minutes = F.when(F.abs(tz_offset) <= MAX_TZ_OFFSET, tz_offset / MINUTE).cast(
        "int"
    )
    has_clock_skew = (
        F.abs(micros_between("named_at", "sent_at")) > DAY * MICROS_PER_SECOND
    )
    return (
        with_pushdown_barrier(timestamps, {"ahead_ms": delta_ms})
        .filter(F.col("ahead_ms").isNotNull())
        .groupBy("topic", offset_minutes.alias("offset_minutes"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(has_clock_skew).alias("n_wrong_clock"),
            *_first_and_last_seen("sent_at"),
        )
    )


def sample_payloads(envelopes: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a deterministic sample of each topic's complete, incomplete and unreadable messages.

    Messages are sampled by the hash of their IDs. Payloads are fetched only for sampled messages.
    """
    stratum_cols = ["origin_topic", "status"]
    status = F.when(~F.col("is_readable"), "unreadable").when(is_complete(), "complete")
    messages = (
        with_fields(envelopes, "record_data")
        .select(
            "message_id", "origin_topic", status.otherwise("incomplete").alias("status")
        )
        .distinct()
    )
    # Spark applies the per-stratum limit within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(F.sha2("message_id", 256))
    )
    sampled_ids = messages.withColumn("draw", rank).filter(F.col("draw") <= per_stratum)
    sizes = messages.groupBy(*stratum_cols).agg(F.count("*").alias("n_in_stratum"))
    # A struct join key is null-safe, so rows with a null topic still match.
    key = F.struct(*stratum_cols).alias("key")
    sample = (
        sampled_ids.select("message_id", key)
        .join(sizes.select("*", key), "key")
        .drop("key")
    )
    data_hex = F.hex("record_data").alias("data_hex")
    return _with_payloads(sample, envelopes).select(*sample.columns, data_hex)


def _with_payloads(messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Join ``record_data`` onto ``messages``, which must be unique by ``message_id``."""
    messages = LookupTable(materialize(messages), ["message_id"])
    payloads = envelopes.select("message_id", "record_data")
    if messages.is_small:
        return messages.join(payloads, spread_by=["message_id"], how="inner").distinct()
    return payloads.distinct().join(messages.table, "message_id")


def _first_and_last_seen(timestamp_col: str) -> list[Column]:
    return [
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
    ]

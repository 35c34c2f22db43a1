"""Reconcile records across the publish, delivery and load stages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.identifiers import is_usable_id, or_null_text
from millrace.functions.payloads import digest
from millrace.functions.times import (
    timestamp_literal,
    parse_publish_time,
    stamp_time,
    to_utc_date,
)
from millrace.operators.joins import LookupTable, salted_join
from millrace.operators.parsing import with_fields
from millrace.operators.records import deliveries_by_origin, has_origin, to_envelopes
from millrace.operators.routes import ActiveTopics
from millrace.schemas import ORIGIN_COLUMNS, POSITION_COLUMNS, POSITION_JOIN_KEYS
from millrace.sources.scratch import materialize
from millrace.sources.transport import SubscriptionFolder


def reconcile_relay(
    topic_records: DataFrame, topic_routes: DataFrame, envelopes: DataFrame
) -> DataFrame:
    """Find payloads whose sent and relayed counts differ, matching by content hash only."""
    active_records = ActiveTopics(topic_routes).keep(topic_records)
    sent = active_records.select(digest("value_bytes").alias("digest"))
    relayed = envelopes.select(
        "message_id", digest("record_data").alias("digest")
    ).distinct()
    combined = sent.unionByName(relayed, allowMissingColumns=True)
    n_sent = F.col("n_sent")
    n_relayed = F.col("n_relayed")
    mismatch_type = F.when(n_relayed < n_sent, "missing").when(n_sent == 0, "foreign")
    return (
        combined.groupBy("digest")
        .agg(
            F.count_if(F.col("message_id").isNull()).alias("n_sent"),
            F.count("message_id").alias("n_relayed"),
        )
        .filter(n_sent != n_relayed)
        .select(
            F.lower(F.hex("digest")).alias("payload_sha256"),
            n_sent,
            n_relayed,
            mismatch_type.otherwise("surplus").alias("verdict"),
        )
    )


def altered_in_relay(topic_records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Find relayed messages whose payload differs from that of their source record.

    ``sent_bytes`` and ``relayed_bytes`` are the payload lengths, or null for a null payload.
    """

    def fingerprint(payload_col: str, prefix: str) -> list[Column]:
        n_bytes = F.octet_length(payload_col).cast("bigint")
        return [
            digest(payload_col).alias(f"{prefix}_digest"),
            n_bytes.alias(f"{prefix}_bytes"),
        ]

    sent = topic_records.select(*POSITION_COLUMNS, *fingerprint("value_bytes", "sent"))
    relayed = materialize(
        envelopes.filter(has_origin())
        .select("message_id", *ORIGIN_COLUMNS, *fingerprint("record_data", "relayed"))
        .withColumnsRenamed(dict(zip(ORIGIN_COLUMNS, POSITION_COLUMNS)))
        .distinct()
    )
    return (
        salted_join(relayed, sent, POSITION_JOIN_KEYS, ["message_id"], "inner")
        .filter(~F.col("sent_digest").eqNullSafe(F.col("relayed_digest")))
        .select("message_id", *POSITION_COLUMNS, "sent_bytes", "relayed_bytes")
    )


def republish_lost_records(
    topic_records: DataFrame,
    topic_routes: DataFrame,
    subscription: SubscriptionFolder,
    sent_before: datetime,
) -> DataFrame:
    """Republish records that have no matching envelope and return the new envelopes.

    Records sent at or after ``sent_before`` may still be in flight and are skipped.
    """
    eligible = topic_records.filter(F.col("sent_at") < timestamp_literal(sent_before))
    relayed = (
        deliveries_by_origin(subscription.read()).select(*POSITION_JOIN_KEYS).distinct()
    )
    lost = (
        ActiveTopics(topic_routes)
        .keep(eligible)
        .join(relayed, POSITION_JOIN_KEYS, "left_anti")
    )
    new_envelopes = materialize(to_envelopes(lost))
    subscription.append(new_envelopes)
    return new_envelopes


def trace_events(
    topic_records: DataFrame, envelopes: DataFrame, warehouse_rows: DataFrame
) -> DataFrame:
    """Return each event's count and first seen time in the topic, subscription and warehouse."""
    id_field = {"event_id": "eventId"}
    stages = {
        "published": (
            with_fields(topic_records, "value_bytes", id_field),
            F.col("sent_at"),
        ),
        "delivered": (
            with_fields(envelopes, "record_data", id_field),
            parse_publish_time(),
        ),
        "loaded": (
            warehouse_rows.withColumnRenamed("record_event", "event_id"),
            stamp_time(F.col("load_ts")),
        ),
    }
    published, delivered, loaded = (
        df.select("event_id", F.lit(stage).alias("stage"), seen_at.alias("seen_at"))
        for stage, (df, seen_at) in stages.items()
    )

    def get_first_seen(stage: str) -> Column:
        return F.min(F.when(F.col("stage") == stage, F.col("seen_at")))

    # Union the stages and aggregate once to avoid two outer joins.
    events = (
        published.union(delivered).union(loaded).filter(is_usable_id(F.col("event_id")))
    )
    return events.groupBy("event_id").agg(
        *(F.count_if(F.col("stage") == stage).alias(f"n_{stage}") for stage in stages),
        get_first_seen("published").alias("first_sent_at"),
        get_first_seen("delivered").alias("first_published_at"),
        get_first_seen("loaded").alias("first_loaded_at"),
    )


def verify_loaded_values(warehouse_rows: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Find warehouse rows that match none of their event's envelopes, with per-field match flags.

    Joining on event ID alone would fan out for a heavily repeated ID, so both sides are reduced
    to distinct field values and matched on those instead.
    """
    value_cols = ["record_event", "record_name", "record_ts"]
    compare_cols = or_null_text("record_name").alias("name"), or_null_text(
        "record_ts"
    ).alias("stamp")
    has_usable_id = is_usable_id(F.col("record_event"))
    delivered = with_fields(envelopes, "record_data").filter(has_usable_id)
    delivered = materialize(delivered.select("record_event", *compare_cols).distinct())
    stored = (
        warehouse_rows.filter(has_usable_id)
        .groupBy(*value_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    unmatched = stored.select("*", *compare_cols).join(
        delivered, delivered.columns, "left_anti"
    )
    unmatched = materialize(unmatched)
    unmatched_ids = LookupTable(
        unmatched.select("record_event").distinct(), ["record_event"]
    )
    candidates = unmatched_ids.join(
        delivered, spread_by=["name", "stamp"], how="left_semi"
    )

    exploded_fields = F.explode(
        F.create_map(
            F.lit("event"), F.lit(""), F.lit("name"), "name", F.lit("stamp"), "stamp"
        )
    ).alias("part", "text")
    expected = candidates.select("record_event", exploded_fields).distinct()
    actual = unmatched.select(*value_cols, "n_rows", exploded_fields)
    matches = salted_join(
        actual, expected, ["record_event", "part", "text"], value_cols, "inner"
    )
    return matches.groupBy(*value_cols, "n_rows").agg(
        F.bool_or(F.col("part") == "name").alias("name_seen"),
        F.bool_or(F.col("part") == "stamp").alias("stamp_seen"),
    )


def redelivery_report(envelopes: DataFrame) -> DataFrame:
    """Report transport and relay duplicates and the most delivered message per topic and day."""
    group_cols = ["origin_topic", "publish_day"]
    publish_day = to_utc_date(parse_publish_time()).alias("publish_day")
    delivery_counts = envelopes.groupBy(
        publish_day, *ORIGIN_COLUMNS, "message_id"
    ).count()
    # Negate the count so that min() picks the most delivered message, breaking ties by smallest ID.
    sort_key = F.struct((-F.col("count")).alias("negated_count"), "message_id")
    origin_stats = delivery_counts.groupBy("publish_day", *ORIGIN_COLUMNS).agg(
        F.sum("count").alias("n_deliveries"),
        F.count("*").alias("n_messages"),
        F.min(sort_key).alias("worst"),
    )
    n_relay_duplicates = F.when(has_origin(), F.col("n_messages") - 1).otherwise(0)
    return origin_stats.groupBy(*group_cols).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("n_messages").alias("n_messages"),
        F.sum(n_relay_duplicates).alias("n_relay_repeats"),
        F.min("worst")["message_id"].alias("worst_message_id"),
        (-F.min("worst")["negated_count"]).alias("worst_deliveries"),
    )

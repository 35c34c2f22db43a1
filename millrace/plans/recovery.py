"""Recover messages from payloads that were rejected only because of how they were serialized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.conventions import CONNECTOR_PAYLOAD_KEY, CONNECTOR_SCHEMA_KEY
from millrace.functions.json_shapes import normalize_key, parse_object_members
from millrace.functions.payloads import decode_utf8
from millrace.functions.wrappers import payload_items, unwrap
from millrace.operators.parsing import (
    parse_complete_messages,
    is_complete,
    with_pushdown_barrier,
    with_fields,
)
from millrace.schemas import (
    BOOLEAN,
    DELIVERY_COLUMNS,
    INT,
    MESSAGE_FIELDS,
    PARSED_MESSAGE,
    STRING,
    columns,
)
from millrace.sources.scratch import materialize
from millrace.sources.tables import ParquetTable
from millrace.streaming.ingest import MessageTable, RejectTable


class RecoveredTable(ParquetTable):
    """Messages recovered from rejected payloads, each with its index within the payload."""

    schema = columns(columns(message_id=STRING, item_no=INT), PARSED_MESSAGE)


def redrive_rejects(
    envelopes: DataFrame, recovered: RecoveredTable, rejects: RejectTable
) -> None:
    """Recover messages from payloads that failed to parse because they are wrapped or in an array.

    Unrecoverable envelopes are written to ``rejects``. Those stored by a previous run are skipped.
    """
    unreadable = with_fields(envelopes, "record_data", {}).filter(~F.col("is_readable"))
    unreadable = unreadable.select(*DELIVERY_COLUMNS).distinct()
    unwrapped = unreadable.withColumn("text", unwrap(decode_utf8(F.col("record_data"))))
    messages = parse_complete_messages(payload_items(F.col("text")))
    parsed = materialize(unwrapped.withColumn("messages", messages).drop("text"))

    recovered.append(
        _exclude_existing_messages(recovered, parsed).select(
            "message_id", F.inline("messages")
        )
    )
    unrecoverable = _exclude_existing_messages(rejects, parsed).filter(
        F.get("messages", 0).isNull()
    )
    rejects.append(unrecoverable.withColumn("reason", F.lit("unrecoverable")))


class RepairedTable(ParquetTable):
    """Messages recovered from incomplete payloads, flagged if they had a connector wrapper."""

    schema = columns(MessageTable.schema, was_wrapped=BOOLEAN)


def mend_incomplete_messages(envelopes: DataFrame, mended: RepairedTable) -> None:
    """Repair parseable messages that appear incomplete due to key naming or a connector wrapper.

    A missing or null field falls back to the last non-null value whose key matches when ignoring
    case, dashes, underscores and spaces. A connector's schema/payload object is unwrapped to its
    payload. Messages stored by a previous run are skipped.
    """
    incomplete = with_fields(envelopes, "record_data").filter(
        F.col("is_readable") & ~is_complete()
    )
    outer, members = F.col("outer"), F.col("members")
    was_wrapped = F.sort_array(outer["key"]) == F.lit(
        [CONNECTOR_PAYLOAD_KEY, CONNECTOR_SCHEMA_KEY]
    )
    inner = parse_object_members(F.map_from_entries(outer)[CONNECTOR_PAYLOAD_KEY])
    unwrapped = (
        incomplete.select("message_id", "record_data")
        .distinct()
        .withColumn("outer", parse_object_members(decode_utf8(F.col("record_data"))))
        .withColumn("was_wrapped", was_wrapped)
        .withColumn("members", F.when(was_wrapped, inner).otherwise(outer))
    )

    def resolve_field(key: str) -> Column:
        non_null = F.filter(members, lambda member: member["value"].isNotNull())
        matches = F.filter(
            non_null, lambda member: normalize_key(member["key"]) == key.lower()
        )
        return F.coalesce(
            F.map_from_entries(members)[key], F.get(F.reverse(matches), 0)["value"]
        )

    fields = {name: resolve_field(key) for name, key in MESSAGE_FIELDS.items()}
    mended.append(
        _exclude_existing_messages(
            mended, with_pushdown_barrier(unwrapped, fields).filter(is_complete())
        )
    )


def _exclude_existing_messages(table: ParquetTable, messages: DataFrame) -> DataFrame:
    return messages.join(
        table.read().select("message_id").distinct(), "message_id", "left_anti"
    )

"""Streaming ingestion jobs that append one row per message to warehouse tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.payloads import byte_length, is_utf8, get_top_level_keys
from millrace.operators.parsing import is_complete, with_fields, with_typed_fields
from millrace.operators.records import RowFormat
from millrace.schemas import (
    BINARY,
    DELIVERY_COLUMNS,
    LONG,
    MESSAGE_FIELDS,
    PARSED_MESSAGE,
    STRING,
    WAREHOUSE_ROW,
    columns,
)
from millrace.sources.scratch import cached
from millrace.sources.tables import Batch, ParquetTable, Sink, quoted
from millrace.streaming.runner import Schedule, start

logger = logging.getLogger(__name__)


class WarehouseTable(ParquetTable):
    """Target table with the four string columns written by the ingest job."""

    schema = WAREHOUSE_ROW


class MessageTable(ParquetTable):
    """Parsed messages with their transport-assigned message IDs."""

    schema = columns(columns(message_id=STRING), PARSED_MESSAGE)


class BatchedMessageTable(ParquetTable):
    """Parsed messages with their batch ID and load timestamp."""

    schema = columns(MessageTable.schema, batch_id=LONG, load_ts=STRING)


class Ledger(ParquetTable):
    """Audit table with the number of records loaded by each batch of a single stream."""

    schema = columns(batch_id=LONG, batch_rows=LONG)


class RejectTable(ParquetTable):
    """Dead-letter table of rejected envelopes, with the raw payload and rejection reason."""

    schema = columns(
        message_id=STRING, record_data=BINARY, publish_time=STRING, reason=STRING
    )


def ingest(
    envelopes: DataFrame,
    target: Sink,
    schedule: Schedule,
    row_format: RowFormat = RowFormat(),
) -> StreamingQuery:
    """Decode, parse and timestamp each envelope, then append it to an existing table.

    Columns are matched by position. Redeliveries, late rows and malformed payloads are all
    loaded. The record count of each batch is logged.
    """
    target_columns = validate_target_columns(target, row_format.rows(envelopes).schema)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        n_records = 0
        if not batch_df.isEmpty():
            n_records = target.append_counted(
                row_format.flatten(batch_df).toDF(*target_columns), batch
            )
        logger.info("batch %d: loaded %d records", batch.number, n_records)

    return start(row_format.stamp(envelopes), write_batch, schedule)


def ingest_with_ledger(
    envelopes: DataFrame, target: Sink, ledger: Sink, schedule: Schedule
) -> StreamingQuery:
    """Ingest envelopes and record each batch's row count in a ledger.

    ``target`` uses the :class:`BatchedMessageTable` schema and ``ledger`` the :class:`Ledger`
    schema. Both tables remain correct after a crash.
    """
    row_format = RowFormat(keep=["message_id"])

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_id = F.lit(batch.number).alias("batch_id")
        messages = (
            row_format.flatten(batch_df)
            .select("*", batch_id)
            .to(BatchedMessageTable.schema)
        )
        n_records = target.append_counted(messages, batch)
        single_row_df = batch_df.sparkSession.range(1, numPartitions=1)
        ledger_entry = single_row_df.select(
            batch_id, F.lit(n_records).alias("batch_rows")
        )
        ledger.append(ledger_entry.to(Ledger.schema), batch)

    return start(row_format.stamp(envelopes), write_batch, schedule)


def ingest_with_quarantine(
    envelopes: DataFrame, target: Sink, rejects: Sink, schedule: Schedule
) -> StreamingQuery:
    """Load complete messages and quarantine all other envelopes with a rejection reason.

    ``target`` uses the :class:`MessageTable` schema and ``rejects`` the :class:`RejectTable`
    schema.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed_df = with_fields(batch_df, "record_data").withColumn(
            "reason", reject_reason()
        )
        is_rejected = F.col("reason").isNotNull()
        # Keep the raw payload only for rejected rows, which halves the cache size.
        parsed_df = parsed_df.withColumn(
            "record_data", F.when(is_rejected, F.col("record_data"))
        )
        with cached(parsed_df):
            target.append(
                parsed_df.filter(~is_rejected).select(MessageTable.schema.names), batch
            )
            rejects.append(
                parsed_df.filter(is_rejected).select(RejectTable.schema.names), batch
            )

    return start(envelopes.select(*DELIVERY_COLUMNS), write_batch, schedule)


def ingest_added_fields(
    envelopes: DataFrame,
    target: ParquetTable,
    schedule: Schedule,
    added_fields: Mapping[str, str],
    load_ts: str | None = None,
) -> StreamingQuery:
    """Evolve the warehouse table's schema with new payload fields and ingest into it.

    ``added_fields`` maps column names to payload keys. An extra ``unknown_keys`` column lists the
    keys that are still unmapped.
    """
    fields = MESSAGE_FIELDS | dict(added_fields)
    row_format = RowFormat(fields, load_ts=load_ts)
    added_schema = columns(
        **dict.fromkeys(added_fields, STRING), unknown_keys=ArrayType(STRING)
    )
    target.add_columns(columns(WAREHOUSE_ROW, added_schema))

    payload_keys = get_top_level_keys(F.col("record_data"))
    unknown_keys = F.sort_array(
        F.array_except(payload_keys, F.lit(list(fields.values())))
    )
    parsed_df = with_fields(row_format.stamp(envelopes), "record_data", fields)
    output_df = parsed_df.withColumn(
        "unknown_keys", F.when(F.col("is_readable"), unknown_keys)
    )
    return start(output_df, target.append, schedule)


def ingest_typed(
    envelopes: DataFrame,
    target: Sink,
    schedule: Schedule,
    payload_schema: StructType,
    paths: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Load a subscription into a typed table using a caller-supplied payload schema.

    ``paths`` maps columns to dotted payload paths; by default each top-level field is a column.
    These follow the ``keep`` columns, which may include any envelope column and ``is_readable``.
    """
    parsed_df = with_typed_fields(envelopes, "record_data", payload_schema, paths)
    payload_columns = (quoted(name) for name in paths or payload_schema.names)
    return start(parsed_df.select(*keep, *payload_columns), target.append, schedule)


def ingest_typed_topic(
    topic_records: DataFrame,
    target: Sink,
    schedule: Schedule,
    topic: str,
    payload_schema: StructType,
    paths: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Load one topic directly from the log into a typed table, keeping partition and offset."""
    records = topic_records.filter(F.col("topic") == topic)
    records = records.withColumnRenamed("value_bytes", "record_data")
    metadata_columns = ["partition_no", "log_offset", "is_readable"]
    return ingest_typed(
        records, target, schedule, payload_schema, paths, metadata_columns
    )


def reject_reason() -> Column:
    """Return the rejection reason for a parsed envelope, or null if it is valid."""
    payload = F.col("record_data")
    return (
        F.when(byte_length(payload) == 0, "empty")
        .when(~is_utf8(payload), "not_utf8")
        .when(~F.col("is_readable"), "unreadable")
        .when(~is_complete(), "incomplete")
    )


def validate_target_columns(target: Sink, source_schema: StructType) -> list[str]:
    """Return an existing table's column names, raising if the types do not match by position."""
    target_schema = target.stored_schema()
    if [field.dataType for field in target_schema] != [
        field.dataType for field in source_schema
    ]:
        raise ValueError(
            f"rows of {source_schema.simpleString()} do not fit the target's {target_schema.simpleString()}"
        )
    return target_schema.names

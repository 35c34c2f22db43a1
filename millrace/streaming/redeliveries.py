"""Deduplicating ingestion jobs for subscriptions with at-least-once delivery."""

from collections.abc import Iterator

from pyarrow import RecordBatch, compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.parsing import with_fields
from millrace.operators.records import RowFormat
from millrace.schemas import (
    DELIVERY_COLUMNS,
    PARSED_MESSAGE,
    STRING,
    WAREHOUSE_ROW,
    columns,
)
from millrace.sources.scratch import cached
from millrace.sources.tables import Batch, ParquetTable, Sink
from millrace.streaming.ingest import (
    RejectTable,
    validate_target_columns,
    reject_reason,
)
from millrace.streaming.runner import Schedule, start_stateful


class DeliveryTable(ParquetTable):
    """Output table for these jobs: parsed messages with their IDs and publish times."""

    schema = columns(columns(message_id=STRING, publish_time=STRING), PARSED_MESSAGE)


def ingest_once(
    envelopes: DataFrame, target: Sink, schedule: Schedule
) -> StreamingQuery:
    """Load each message ID exactly once, no matter how late its redeliveries arrive.

    IDs stay in the checkpointed state indefinitely. Use :func:`ingest_once_within` to expire them.
    """
    return _load(
        deduplicate_deliveries(envelopes.select(*DELIVERY_COLUMNS)), target, schedule
    )


def ingest_once_with_quarantine(
    envelopes: DataFrame, target: Sink, rejects: Sink, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate by message ID, then load complete messages and quarantine the rest.

    ``target`` must be an existing warehouse table, and its columns are matched by position.
    ``rejects`` uses the :class:`~millrace.streaming.ingest.RejectTable` schema.
    """
    target_columns = validate_target_columns(target, WAREHOUSE_ROW)
    rejects.prepare()

    def write_batch(batch_df: DataFrame, batch: Batch) -> bool:
        parsed_df = with_fields(batch_df, "record_data").withColumn(
            "reason", reject_reason()
        )
        valid_df = (
            parsed_df.filter("reason IS NULL")
            .select(WAREHOUSE_ROW.names)
            .toDF(*target_columns)
        )
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(
            RejectTable.schema.names
        )
        with cached(parsed_df):
            return any(
                [target.append(valid_df, batch), rejects.append(rejected_df, batch)]
            )

    row_format = RowFormat(keep=["message_id", "publish_time"])
    timestamped_df = row_format.stamp(
        deduplicate_deliveries(envelopes.select(*DELIVERY_COLUMNS))
    )
    return start_stateful(timestamped_df, write_batch, schedule, state_on_disk=True)


def ingest_once_within(
    envelopes: DataFrame,
    target: Sink,
    schedule: Schedule,
    memory: str = "10 minutes",
    arrival_column: str | None = None,
) -> StreamingQuery:
    """Drop redeliveries that arrive within ``memory`` of the first delivery, using bounded state.

    The watermark uses processing time rather than publish time. Processing time is monotonic, so
    the watermark can expire IDs but never drops a first delivery as late. A redelivery of an
    expired ID is loaded again. ``arrival_column`` names an alternative monotonic timestamp, such
    as the broker's log append time.
    """
    arrived_at = F.col(arrival_column) if arrival_column else F.current_timestamp()
    deliveries = (
        _deduplicate_map_side(
            envelopes.select(*DELIVERY_COLUMNS, arrived_at.alias("arrived_at"))
        )
        .withWatermark("arrived_at", memory)
        .dropDuplicatesWithinWatermark(["message_id"])
    )
    return _load(deliveries, target, schedule)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first row for each ``message_id`` in a stream. Only the IDs are kept in state."""
    return _deduplicate_map_side(deliveries).dropDuplicates(["message_id"])


def _load(deliveries: DataFrame, target: Sink, schedule: Schedule) -> StreamingQuery:
    messages = with_fields(deliveries, "record_data").select(DeliveryTable.schema.names)
    return start_stateful(messages, target.append, schedule, state_on_disk=True)


def _deduplicate_map_side(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by message ID within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step, so a heavily redelivered message would
    otherwise cause skew by sending all of its duplicates to one task.
    """

    def deduplicate_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            ids = batch.column("message_id")
            yield batch.take(compute.index_in(ids.unique(), value_set=ids))

    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema)

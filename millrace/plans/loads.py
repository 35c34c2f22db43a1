"""One-off batch loads from archives and replayed subscriptions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.identifiers import is_usable_id
from millrace.functions.times import parse_publish_time
from millrace.operators.records import RowFormat
from millrace.schemas import ENVELOPE
from millrace.sources.tables import Sink
from millrace.streaming.ingest import WarehouseTable

logger = logging.getLogger(__name__)


def archive_envelopes(
    envelopes: DataFrame, archive: str, compression: str = "none"
) -> None:
    """Write envelopes to a new folder as JSON Lines, with Base64-encoded payloads."""
    envelopes.write.json(archive, compression=compression)


def backfill(
    spark: SparkSession, archive: str, target: Sink, row_format: RowFormat = RowFormat()
) -> int:
    """Batch load archived envelopes with the streaming job's parser and return the row count."""
    envelopes = spark.read.schema(ENVELOPE).json(archive, mode="FAILFAST")
    n_records = target.append_counted(row_format.rows(envelopes))
    logger.info("loaded %d records from %s", n_records, archive)
    return n_records


def insert_new_events(
    envelopes: DataFrame, target: WarehouseTable, load_ts: str | None = None
) -> None:
    """Idempotently insert events missing from the target, using each event's earliest envelope."""
    parsed = RowFormat(keep=["message_id", "publish_time"], load_ts=load_ts).rows(
        envelopes
    )
    published_at = parse_publish_time()
    delivery = F.struct(
        published_at.isNull(),
        published_at,
        "message_id",
        "record_name",
        "record_ts",
        "load_ts",
    )
    events = (
        parsed.filter(is_usable_id(F.col("record_event")))
        .groupBy("record_event")
        .agg(F.min(delivery).alias("earliest"))
    )
    existing_ids = target.read().select("record_event").distinct()
    new_events = events.join(existing_ids, "record_event", "left_anti")
    target.append(new_events.select("record_event", "earliest.*"))

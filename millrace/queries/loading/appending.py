"""Append-only loads that write one row per message across restarts, crashes and schema changes."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.conventions import LOAD_INTERVAL, NULL_TEXT, LEGACY_TIMESTAMP_PATTERN
from millrace.jobs import start_job
from millrace.operators.joins import LookupTable
from millrace.operators.records import RowFormat
from millrace.plans import inference, loads, offsets, recovery
from millrace.queries.workspace import FIXED_LOAD_TS, N_BATCHES, USER_TOPIC, Workspace
from millrace.schemas import (
    DELIVERY_COLUMNS,
    TIMESTAMP,
    INT,
    LONG,
    PARSED_MESSAGE,
    POSITION_COLUMNS,
    STRING,
    columns,
)
from millrace.sources.tables import Batch, ParquetTable
from millrace.streaming import ingest, routing
from millrace.streaming.replay import StreamReplay

USER_PAYLOAD = columns(
    id=LONG,
    email=STRING,
    company=STRING,
    country=STRING,
    created_at=TIMESTAMP,
    tags=ArrayType(STRING),
    plan=columns(tier=STRING, seats=LONG),
)
USER_COLUMNS = {
    "user_id": "id",
    "email": "email",
    "company": "company",
    "country": "country",
    "created_at": "created_at",
    "tags": "tags",
    "plan_tier": "plan.tier",
    "plan_seats": "plan.seats",
}


def ingest_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the ingest job by name on a copy of the warehouse table, and return that table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy("warehouse_rows", ingest.WarehouseTable)
    settings = {
        "envelopes": {"path": workspace.input_path("envelopes"), "spread": True},
        "target": target.path,
        "checkpoint": workspace.path("checkpoint"),
        "drain": True,
    }
    start_job(spark, "ingest", settings).awaitTermination()
    return target.read()


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in three runs sharing a checkpoint: half the envelopes, the rest, then no new data."""
    workspace = Workspace(spark, data_dir)
    row_format = RowFormat(keep=["message_id", "run_no"])
    schema = columns(
        columns(message_id=STRING, run_no=INT), ingest.WarehouseTable.schema
    )
    target = workspace.table(ParquetTable, schema=schema).create()
    subscription = StreamReplay(
        workspace.read("envelopes").select(*DELIVERY_COLUMNS), n_shares=2
    )
    for run_no in (1, 2, 3):
        subscription.deliver(1)
        envelopes = subscription.stream().withColumn("run_no", F.lit(run_no))
        ingest.ingest(
            envelopes, target, workspace.schedule(), row_format
        ).awaitTermination()
    return target.read().select("message_id", *PARSED_MESSAGE.names, "run_no")


class _FailingLedger(ingest.Ledger):
    """A ledger that fails on one batch, after that batch's rows have already been written."""

    def __init__(self, spark: SparkSession, path: str, failing_batch: int):
        super().__init__(spark, path)
        self.failing_batch = failing_batch

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        if batch.number == self.failing_batch:
            raise ConnectionError("planned failure of a recovery drill")
        return super().append(df, batch)


def ingest_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing a batch's rows and its ledger entry, then restart."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(ingest.BatchedMessageTable)
    ledger = workspace.table(ingest.Ledger, "ledger")
    subscription = StreamReplay(
        workspace.read("envelopes").select(*DELIVERY_COLUMNS), N_BATCHES
    )

    def make_job(ledger: ingest.Ledger):
        return lambda stream: ingest.ingest_with_ledger(
            stream, target, ledger, workspace.schedule()
        )

    failing_ledger = _FailingLedger(
        spark, ledger.path, failing_batch=len(subscription.waiting) // 2
    )
    with suppress(StreamingQueryException):
        subscription.run(make_job(failing_ledger))
    # The restart retries the failed batch first, so any error other than the injected one surfaces.
    subscription.deliver()
    make_job(ledger)(subscription.stream()).awaitTermination()

    joined_df = LookupTable(ledger.read(), ["batch_id"]).join(
        target.read(), spread_by=["message_id"]
    )
    return joined_df.select(
        "message_id", *PARSED_MESSAGE.names, "batch_id", "batch_rows", "load_ts"
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the envelopes as JSON Lines, then backfill from the archive in one batch run."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(
        ParquetTable, schema=columns(ingest.MessageTable.schema, load_ts=STRING)
    )
    loads.archive_envelopes(workspace.read("envelopes"), workspace.path("archive"))
    row_format = RowFormat(keep=["message_id"], load_ts=FIXED_LOAD_TS)
    loads.backfill(spark, workspace.path("archive"), target, row_format)
    return target.read()


def ingest_old_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in the legacy format: ``null`` as a string and load timestamps in 10-second steps."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(ingest.WarehouseTable).create()
    legacy_format = RowFormat(
        null_text=NULL_TEXT,
        stamp_pattern=LEGACY_TIMESTAMP_PATTERN,
        publish_batch_seconds=LOAD_INTERVAL,
    )
    envelopes = workspace.stream("envelopes", spread=True)
    ingest.ingest(
        envelopes, target, workspace.schedule(), legacy_format
    ).awaitTermination()
    return target.read()


def ingest_custom_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topic with a typed, nested payload schema."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(ParquetTable)
    records = workspace.stream("topic_records")
    ingest.ingest_typed_topic(
        records, target, workspace.schedule(), USER_TOPIC, USER_PAYLOAD, USER_COLUMNS
    ).awaitTermination()
    return target.read()


def ingest_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a copy of the warehouse table, evolving its schema with two payload fields."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy("warehouse_rows", ingest.WarehouseTable)
    new_fields = {"schema_version": "schemaVersion", "channel": "channel"}
    ingest.ingest_added_fields(
        workspace.stream("envelopes", spread=True),
        target,
        workspace.schedule(),
        new_fields,
        FIXED_LOAD_TS,
    ).awaitTermination()
    return target.read()


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each topic with a schema inferred from its payloads, and describe the new tables."""
    workspace = Workspace(spark, data_dir)
    tables = inference.load_inferred(
        workspace.read("topic_records"), workspace.path("topics")
    )
    return inference.describe_inferred(spark, tables)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation, and return the loaded and rejected rows with their outcome."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(ingest.MessageTable)
    rejects = workspace.table(ingest.RejectTable, "rejects")
    envelopes = workspace.stream("envelopes", spread=True)
    ingest.ingest_with_quarantine(
        envelopes, target, rejects, workspace.schedule()
    ).awaitTermination()
    outcome = F.lit("loaded").alias("outcome")
    loaded_df = target.read().select("message_id", outcome, *PARSED_MESSAGE.names)
    rejected_df = rejects.read().select(
        "message_id",
        F.col("reason").alias("outcome"),
        F.hex("record_data").alias("data_hex"),
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def redrive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages recovered from wrapped or bundled payloads."""
    workspace = Workspace(spark, data_dir)
    recovered = workspace.table(recovery.RecoveredTable)
    rejects = workspace.table(ingest.RejectTable, "rejects")
    recovery.redrive_rejects(
        workspace.read("envelopes", spread=True), recovered, rejects
    )
    return recovered.read()


def mend_incomplete_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages recovered from payloads with misspelled keys or a wrapper."""
    workspace = Workspace(spark, data_dir)
    repaired = workspace.table(recovery.RepairedTable)
    recovery.mend_incomplete_messages(
        workspace.read("envelopes", spread=True), repaired
    )
    return repaired.read()


def ingest_routed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log records to their target tables, and return both loaded and unrouted rows."""
    workspace = Workspace(spark, data_dir)
    targets = workspace.table(routing.RoutedTables, "targets")
    unrouted = workspace.table(routing.UnroutedTable, "held")
    records = workspace.stream("topic_records", spread=True)
    routes = workspace.read("topic_routes")
    routing.route_topics(
        records, routes, targets, unrouted, workspace.schedule()
    ).awaitTermination()
    outcome = F.lit("loaded").alias("outcome")
    loaded_df = targets.read().select(
        *POSITION_COLUMNS, outcome, "target_table", *PARSED_MESSAGE.names
    )
    return loaded_df.unionByName(
        unrouted.read().select(*POSITION_COLUMNS, "outcome"), allowMissingColumns=True
    )


def ingest_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the committed offsets of ``loader``, and return the records it had not read."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(offsets.PositionedMessageTable)
    commits = workspace.copy("offset_commits", offsets.CommitTable)
    offsets.load_from_commits(
        workspace.read("topic_records", spread=True), commits, target, "loader"
    )
    return target.read()


def ingest_since_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the offsets of ``loader`` to 2023-11-01, and return the records loaded from there."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(offsets.PositionedMessageTable)
    commits = workspace.copy("offset_commits", offsets.CommitTable)
    start_time = datetime(2023, 11, 1, tzinfo=UTC)
    offsets.rewind_to_time(
        workspace.read("topic_records"), commits, "loader", start_time
    )
    offsets.load_from_commits(
        workspace.read("topic_records", spread=True), commits, target, "loader"
    )
    return target.read()

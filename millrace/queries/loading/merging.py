"""Loads that deduplicate or upsert by message, event or key despite redeliveries and late data."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.parsing import with_fields
from millrace.plans import history, loads
from millrace.queries.workspace import FIXED_LOAD_TS, USER_TOPIC, Workspace
from millrace.schemas import DELIVERY_COLUMNS
from millrace.sources.external import CatalogTable
from millrace.sources.tables import Batch, empty_dataframe
from millrace.streaming import enrichment, ingest, redeliveries, upserts

_USER_FIELDS = {"email": "email", "company": "company", "country": "country"}


def ingest_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each message id exactly once, across batches and restarts."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(redeliveries.DeliveryTable)
    workspace.run_with_restart(
        redeliveries.ingest_once,
        workspace.backlog("envelopes", *DELIVERY_COLUMNS),
        target,
    )
    return target.read()


class _CrashingTable(CatalogTable):
    """A table that simulates a crash right after a write, before the batch is committed."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        super().append(df, batch)
        raise ConnectionError("planned failure of a recovery drill")


def ingest_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages exactly once into two catalog tables despite a crash, and read both by name."""
    workspace = Workspace(spark, data_dir)
    target = workspace.catalog_table("target", workspace.read("warehouse_rows"))
    rejects = workspace.catalog_table(
        "rejects", empty_dataframe(spark, ingest.RejectTable.schema)
    )
    envelopes = workspace.backlog("envelopes", *DELIVERY_COLUMNS)

    def load_into(table: CatalogTable) -> None:
        query = redeliveries.ingest_once_with_quarantine(
            envelopes, table, rejects, workspace.schedule()
        )
        query.awaitTermination()

    with suppress(StreamingQueryException):
        load_into(_CrashingTable(spark, target.name))
    # The restart retries the failed batch first, so any error other than the injected one surfaces.
    load_into(target)

    loaded_df = target.read().select(F.lit("target").alias("stored_in"), "*")
    rejected_df = rejects.read().select(
        F.lit("rejects").alias("stored_in"),
        "message_id",
        F.hex("record_data").alias("data_hex"),
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_dedupe_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load first deliveries and drop redeliveries, keeping message ids in state for ten minutes."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(redeliveries.DeliveryTable)
    envelopes = workspace.backlog("envelopes", *DELIVERY_COLUMNS)
    workspace.run_with_restart(redeliveries.ingest_once_within, envelopes, target)
    return target.read()


def ingest_new_events_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the subscription into a copy of the warehouse table, inserting only new events."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy("warehouse_rows", ingest.WarehouseTable)
    loads.insert_new_events(
        workspace.read("envelopes", spread=True), target, FIXED_LOAD_TS
    )
    return target.read()


def ingest_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the subscription into a copy of the warehouse, keeping each event's latest version."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy("warehouse_rows", upserts.LatestEvents)
    workspace.run_with_restart(
        upserts.upsert_latest, workspace.backlog("envelopes", "record_data"), target
    )
    return target.read()


def ingest_keyed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the user topic, and return the users that have not been deleted."""
    workspace = Workspace(spark, data_dir)
    mirror = workspace.table(upserts.TopicMirror)
    records = workspace.backlog("topic_records", where=F.col("topic") == USER_TOPIC)
    workspace.run_with_restart(upserts.mirror_topic, records, mirror, topic=USER_TOPIC)
    users_df = with_fields(mirror.current(), "value_bytes", _USER_FIELDS)
    return users_df.select(
        F.hex("key_bytes").alias("key_hex"), "changed_at", *_USER_FIELDS
    )


def ingest_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user with its validity interval (SCD Type 2)."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(history.KeyHistory)
    history.load_key_history(workspace.read("topic_records"), target, USER_TOPIC)
    users_df = with_fields(target.read(), "value_bytes", _USER_FIELDS)
    key_hex = F.hex("key_bytes").alias("key_hex")
    return users_df.select(key_hex, "valid_from", "valid_to", *_USER_FIELDS)


def ingest_two_transports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log and subscription streams, loading each record once."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(upserts.MergedTransports)
    upserts.merge_transports(
        workspace.stream("topic_records", spread=True),
        workspace.stream("envelopes", spread=True),
        workspace.read("topic_routes"),
        target,
        workspace.schedule(),
    ).awaitTermination()
    return target.read().drop("message_id")


def stream_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each outbox row with its author's user record as of the row's creation time."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(enrichment.EnrichedOutbox)
    outbox = workspace.backlog("outbox", "outbox_id", "producer_id", "created_at")
    records = workspace.backlog("topic_records", where=F.col("topic") == USER_TOPIC)
    workspace.run_with_restart(
        enrichment.enrich_as_of, outbox, records, target, topic=USER_TOPIC
    )
    return target.current()

"""Registry of jobs that can be started by name with a settings mapping."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from millrace.conventions import PUBLISH_INTERVAL
from millrace.operators import product
from millrace.plans import (
    duplicates,
    erasure,
    estimates,
    history,
    inference,
    latency,
    legacy,
    load_files,
    loads,
    log_health,
    log_upkeep,
    offsets,
    payloads,
    reconciliation,
    recovery,
    rejects,
    repartitioning,
    table_changes,
    traffic,
    warehouse,
)
from millrace.settings import Job, SettingsError
from millrace.sources import versioned
from millrace.sources.tables import ParquetTable
from millrace.sources.transport import SubscriptionFolder, TopicFolder
from millrace.streaming import (
    activity,
    enrichment,
    ingest,
    publish,
    redeliveries,
    routing,
    timeouts,
    upserts,
    windows,
)

_DAY_PARTITIONED_TARGETS = {
    "by_load_day": warehouse.WarehouseByLoadDay,
    "by_event_day": warehouse.WarehouseByEventDay,
}
_LOAD_TARGETS = {"plain": ParquetTable, **_DAY_PARTITIONED_TARGETS}
_LOG_TARGETS = {"by_day": log_upkeep.LogByDay, "by_topic": log_upkeep.LogByTopic}
_REWRITABLE_TARGETS = {
    "as_stored": versioned.VersionedTable,
    "latest_events": upserts.LatestEvents,
    "topic_mirror": upserts.TopicMirror,
    "merged_transports": upserts.MergedTransports,
    "high_marks": routing.HighMarks,
    "hourly_counts": windows.HourlyCounts,
    "throughput_windows": windows.ThroughputWindows,
    "key_sessions": activity.KeySessions,
    "topic_activity": activity.TopicActivity,
    "unmatched": timeouts.UnmatchedTable,
    "enriched_outbox": enrichment.EnrichedOutbox,
    "published_rows": table_changes.PublishedRows,
    "event_sketches": estimates.EventSketches,
}

JOBS = {
    job.function.__name__: job
    for job in (
        Job(publish.publish, {"plain": TopicFolder}, PUBLISH_INTERVAL),
        Job(publish.publish_rows, {"plain": TopicFolder}, PUBLISH_INTERVAL),
        Job(table_changes.publish_changes, {"plain": TopicFolder}),
        Job(publish.relay, {"plain": SubscriptionFolder}),
        Job(ingest.ingest, _LOAD_TARGETS),
        Job(ingest.ingest_with_ledger),
        Job(ingest.ingest_with_quarantine),
        Job(ingest.ingest_added_fields),
        Job(ingest.ingest_typed),
        Job(ingest.ingest_typed_topic),
        Job(redeliveries.ingest_once),
        Job(redeliveries.ingest_once_with_quarantine),
        Job(redeliveries.ingest_once_within),
        Job(upserts.upsert_latest),
        Job(upserts.mirror_topic),
        Job(upserts.merge_transports),
        Job(enrichment.enrich_as_of),
        Job(routing.route_topics),
        Job(routing.divert_late_records),
        Job(windows.count_by_event_time),
        Job(windows.watch_throughput),
        Job(windows.alert_on_rejects),
        Job(activity.track_key_sessions),
        Job(activity.watch_silences),
        Job(timeouts.watch_deliveries),
        Job(loads.archive_envelopes),
        Job(loads.backfill, _LOAD_TARGETS),
        Job(loads.insert_new_events),
        Job(history.load_key_history),
        Job(recovery.redrive_rejects),
        Job(recovery.mend_incomplete_messages),
        Job(offsets.load_from_commits),
        Job(offsets.rewind_to_time),
        Job(offsets.retention_risk),
        Job(inference.load_inferred),
        Job(
            warehouse.create_warehouse,
            {"plain": ingest.WarehouseTable, **_DAY_PARTITIONED_TARGETS},
        ),
        Job(warehouse.reload_days),
        Job(warehouse.migrate_to_typed),
        Job(
            warehouse.dedupe_warehouse,
            {**_DAY_PARTITIONED_TARGETS, "counted": warehouse.CountedWarehouse},
        ),
        Job(warehouse.compact_files),
        Job(versioned.read_table, _REWRITABLE_TARGETS),
        Job(versioned.unused_folders, _REWRITABLE_TARGETS),
        Job(load_files.export_load_files),
        Job(log_upkeep.store_log),
        Job(log_upkeep.compact_topics, _LOG_TARGETS),
        Job(log_upkeep.apply_retention),
        Job(erasure.erase_deleted_users, _LOG_TARGETS),
        Job(repartitioning.repartition_topics, _LOG_TARGETS),
        Job(product.batch_product),
        Job(product.distinct_batch_product),
        Job(legacy.audit_product_loads),
        Job(legacy.audit_unsafe_batches),
        Job(legacy.repair_product_rows),
        Job(legacy.salvage_product_rows),
        Job(reconciliation.reconcile_relay),
        Job(reconciliation.altered_in_relay),
        Job(reconciliation.republish_lost_records),
        Job(reconciliation.trace_events),
        Job(reconciliation.verify_loaded_values),
        Job(reconciliation.redelivery_report),
        Job(latency.relay_latency),
        Job(latency.relay_backlog),
        Job(latency.relay_reordering),
        Job(latency.warehouse_freshness),
        Job(log_health.offset_gaps),
        Job(log_health.partition_skew),
        Job(log_health.scattered_keys),
        Job(log_health.lateness_profile),
        Job(log_health.consumer_lag_history),
        Job(payloads.payload_quality_daily),
        Job(payloads.payload_schema_census),
        Job(payloads.identifier_conflicts),
        Job(payloads.producer_clock_offsets),
        Job(payloads.sample_payloads),
        Job(rejects.cluster_rejected_payloads),
        Job(duplicates.suspected_duplicate_groups),
        Job(traffic.batch_counts),
        Job(traffic.batch_interval_profile),
        Job(traffic.traffic_anomalies),
        Job(traffic.forecast_hourly_traffic),
        Job(estimates.sketch_events),
        Job(estimates.approx_delay_quantiles),
        Job(estimates.approx_hot_keys),
        Job(estimates.summarize_loaded_events),
        Job(estimates.screen_events),
    )
}


def find_job(name: str | None, jobs: Mapping[str, Job] = JOBS) -> Job:
    """Look up a job by name, raising ``SettingsError`` if the name is missing or unknown."""
    if not name:
        raise SettingsError("a job name is required")
    if name not in jobs:
        raise SettingsError(f"unknown job {name!r}")
    return jobs[name]


def start_job(
    spark: SparkSession, name: str | None, settings: Mapping[str, Any]
) -> Any:
    """Start a job. Streaming jobs return the running query; report jobs return their rows."""
    return find_job(name).start(spark, settings)

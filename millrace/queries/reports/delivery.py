"""Reconciliation and latency reports for delivery from the log to the subscription and warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import latency, reconciliation
from millrace.queries.workspace import Workspace
from millrace.sources.transport import SubscriptionFolder, envelopes_as_text


def reconcile_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payloads whose relayed count differs from their sent count."""
    workspace = Workspace(spark, data_dir)
    return reconciliation.reconcile_relay(
        workspace.read("topic_records"),
        workspace.read("topic_routes"),
        workspace.read("envelopes"),
    )


def altered_in_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose payload was truncated or modified between log and subscription."""
    workspace = Workspace(spark, data_dir)
    return reconciliation.altered_in_relay(
        workspace.read("topic_records"), workspace.read("envelopes")
    )


def republish_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish lost records to a copy of the subscription and return their envelopes."""
    workspace = Workspace(spark, data_dir)
    republished_df = reconciliation.republish_lost_records(
        workspace.read("topic_records"),
        workspace.read("topic_routes"),
        workspace.copy("envelopes", SubscriptionFolder),
        sent_before=datetime(2023, 11, 5, 23, tzinfo=UTC),
    )
    return envelopes_as_text(republished_df)


def trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's arrival counts and times in the topic, subscription and warehouse."""
    workspace = Workspace(spark, data_dir)
    return reconciliation.trace_events(
        workspace.read("topic_records", spread=True),
        workspace.read("envelopes", spread=True),
        workspace.read("warehouse_rows"),
    )


def verify_loaded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse values that do not match any envelope for the same event."""
    workspace = Workspace(spark, data_dir)
    envelopes_df = workspace.read("envelopes", spread=True)
    return reconciliation.verify_loaded_values(
        workspace.read("warehouse_rows"), envelopes_df
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates caused by the transport and the relay, per topic and day."""
    return reconciliation.redelivery_report(
        Workspace(spark, data_dir).read("envelopes")
    )


def relay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact producer-to-subscription latency percentiles per topic and hour."""
    workspace = Workspace(spark, data_dir)
    return latency.relay_latency(
        workspace.read("topic_records"), workspace.read("envelopes")
    )


def relay_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-flight records per topic at five-minute intervals."""
    workspace = Workspace(spark, data_dir)
    return latency.relay_backlog(
        workspace.read("topic_records"), workspace.read("envelopes")
    )


def relay_reordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records delivered to the subscription ahead of a lower offset, per partition."""
    workspace = Workspace(spark, data_dir)
    return latency.relay_reordering(
        workspace.read("topic_records"), workspace.read("envelopes")
    )


def warehouse_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message age at warehouse load time, per load hour."""
    return latency.warehouse_freshness(
        Workspace(spark, data_dir).read("warehouse_rows")
    )

"""Health and traffic reports for the topic log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import log_health, offsets, traffic
from millrace.queries.workspace import Workspace


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges within each partition."""
    return log_health.offset_gaps(Workspace(spark, data_dir).read("topic_records"))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag at every offset commit."""
    workspace = Workspace(spark, data_dir)
    return log_health.consumer_lag_history(
        workspace.read("offset_commits"), workspace.read("topic_records")
    )


def retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stopped ``loader`` group's backlog and how much of it retention would delete."""
    workspace = Workspace(spark, data_dir)
    return offsets.retention_risk(
        workspace.read("topic_records"),
        workspace.read("offset_commits"),
        workspace.read("topic_routes"),
        consumer_group="loader",
        as_of=datetime(2023, 11, 6, tzinfo=UTC),
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and hot keys for each topic."""
    return log_health.partition_skew(Workspace(spark, data_dir).read("topic_records"))


def scattered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that appear in more than one partition of a topic."""
    return log_health.scattered_keys(Workspace(spark, data_dir).read("topic_records"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be dropped at each allowed-lateness threshold."""
    return log_health.lateness_profile(Workspace(spark, data_dir).read("topic_records"))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each 10-second batch of the subscription."""
    return traffic.batch_counts(Workspace(spark, data_dir).read("envelopes"))


def batch_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subscription's batch count and sizes for each candidate batch interval."""
    return traffic.batch_interval_profile(Workspace(spark, data_dir).read("envelopes"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic per topic, flagging unusually high or low volumes."""
    return traffic.traffic_anomalies(Workspace(spark, data_dir).read("topic_records"))


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the log's last 72 hours from earlier traffic and compare with actuals."""
    return traffic.forecast_hourly_traffic(
        Workspace(spark, data_dir).read("topic_records")
    )

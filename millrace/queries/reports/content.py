"""Payload profiling and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.payloads import decode_utf8, is_utf8
from millrace.plans import duplicates, payloads, rejects
from millrace.queries.workspace import Workspace


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's payload as text, with its byte length and UTF-8 validity."""
    payload = F.col("record_data")
    envelopes = Workspace(spark, data_dir).read("envelopes")
    return envelopes.select(
        "message_id",
        F.octet_length(payload).cast("bigint").alias("n_bytes"),
        is_utf8(payload).alias("is_utf8"),
        decode_utf8(payload).alias("payload_text"),
    )


def payload_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages with each type of data quality issue, per topic and day."""
    envelopes = Workspace(spark, data_dir).read("envelopes", spread=True)
    return payloads.payload_quality_daily(envelopes)


def payload_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in each topic, with when it was first and last seen."""
    records = Workspace(spark, data_dir).read("topic_records", spread=True)
    return payloads.payload_schema_census(records)


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ids and names shared by more than one distinct message."""
    records = Workspace(spark, data_dir).read("topic_records", spread=True)
    return payloads.identifier_conflicts(records)


def producer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time zones of producer timestamps and the records affected by clock skew."""
    records = Workspace(spark, data_dir).read("topic_records", spread=True)
    return payloads.producer_clock_offsets(records)


def sample_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of valid and invalid payloads from each topic."""
    return payloads.sample_payloads(
        Workspace(spark, data_dir).read("envelopes", spread=True)
    )


def cluster_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unreadable and incomplete payloads by shape, with examples."""
    envelopes = Workspace(spark, data_dir).read("envelopes", spread=True)
    return rejects.cluster_rejected_payloads(envelopes)


def suspected_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages that are transitively linked to the same event by replays and corrections."""
    envelopes = Workspace(spark, data_dir).read("envelopes", spread=True)
    return duplicates.suspected_duplicate_groups(envelopes)

"""Apply per-topic routing and retention settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from millrace.operators.joins import LookupTable


class ActiveTopics:
    """The topics that the relay forwards: those with an enabled route and a target table."""

    def __init__(self, topic_routes: DataFrame):
        active = topic_routes.filter(
            F.col("enabled") & F.col("target_table").isNotNull()
        )
        self._topics = LookupTable(active.select("topic", "enabled"), ["topic"])

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows from active topics. The input must include the log position."""
        return self._topics.join(df, spread_by=["log_offset"], how="left_semi")

    def keep_among(self, df: DataFrame, is_record: Column) -> DataFrame:
        """Filter rows matching ``is_record`` to active topics, passing the other rows through."""
        if self._topics.is_small:
            routed = self._topics.join(df, spread_by=["log_offset"])
            return routed.filter(F.col("enabled") | ~is_record).drop("enabled")
        # Scanning the input twice is cheaper than shuffling the non-record rows.
        return self.keep(df.filter(is_record)).unionByName(df.filter(~is_record))


def with_expiry(
    topic_records: DataFrame, topic_routes: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``has_expired``. Records never expire if their topic has no route or retention period."""
    retention_lookup = LookupTable(
        topic_routes.select("topic", "retention_hours"), ["topic"]
    )
    retention_micros = (
        F.col("retention_hours").cast("bigint") * HOUR * MICROS_PER_SECOND
    )
    age_micros = micros_between("sent_at", timestamp_literal(as_of))
    return (
        retention_lookup.join(topic_records, spread_by=["log_offset"])
        .withColumn(
            "has_expired", F.coalesce(age_micros > retention_micros, F.lit(False))
        )
        .drop("retention_hours")
    )

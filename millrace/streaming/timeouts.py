"""Reconcile the log and subscription streams to detect records that are not relayed in time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    micros_between,
    to_time_bucket,
)
from millrace.operators.parsing import with_pushdown_barrier
from millrace.operators.records import deliveries_by_origin
from millrace.operators.routes import ActiveTopics
from millrace.schemas import (
    TIMESTAMP,
    LOG_POSITION,
    POSITION_COLUMNS,
    POSITION_JOIN_KEYS,
    columns,
)
from millrace.sources.tables import Batch
from millrace.sources.versioned import MergeTable
from millrace.streaming.runner import Schedule, start


class UnmatchedTable(MergeTable):
    """Unmatched log records, which are the alerts, and unmatched deliveries.

    Records have a ``sent_at``; deliveries have publish times instead. A record is removed once an
    on-time delivery is read, and a delivery once its record is read. Matching depends only on the
    timestamps in the rows, so either stream may lag the other by any amount.

    A redelivery read after its record was removed stays in the table without raising an alert.
    This takes far less storage than retaining every record that was delivered on time.
    """

    schema = columns(
        LOG_POSITION,
        sent_at=TIMESTAMP,
        first_published_at=TIMESTAMP,
        last_published_at=TIMESTAMP,
    )
    keys = POSITION_JOIN_KEYS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout_seconds: int = 5 * MINUTE,
        clock_skew_seconds: int = MINUTE,
    ):
        super().__init__(spark, path)
        self.timeout_seconds = timeout_seconds
        self.clock_slack_seconds = clock_skew_seconds

    def combine(self, df: DataFrame) -> DataFrame:
        # The on-time range is one bucket wide, so it includes the start or end of any bucket it
        # overlaps. Checking each bucket's first and last delivery is therefore sufficient.
        bucket = to_time_bucket(
            "first_published_at", self.timeout_seconds + self.clock_slack_seconds
        )
        aggregated_df = df.groupBy(*POSITION_JOIN_KEYS, bucket).agg(
            F.max("sent_at").alias("sent_at"),
            F.min("first_published_at").alias("first_published_at"),
            F.max("last_published_at").alias("last_published_at"),
        )

        window = Window.partitionBy(*POSITION_JOIN_KEYS)
        min_delay = -self.clock_slack_seconds * MICROS_PER_SECOND
        max_delay = self.timeout_seconds * MICROS_PER_SECOND
        first_is_timely, last_is_timely = (
            micros_between("record_sent_at", published_at).between(min_delay, max_delay)
            for published_at in ("first_published_at", "last_published_at")
        )
        reconciled_df = aggregated_df.withColumn(
            "record_sent_at", F.max("sent_at").over(window)
        ).withColumn(
            "n_timely", F.count_if(first_is_timely | last_is_timely).over(window)
        )
        is_alert = F.col("sent_at").isNotNull() & (F.col("n_timely") == 0)
        is_unmatched_delivery = F.col("record_sent_at").isNull()
        return reconciled_df.filter(is_alert | is_unmatched_delivery).select(
            *self.schema.names
        )

    def alerts(self, as_of: datetime | None = None) -> DataFrame:
        """Return records with no on-time delivery, excluding any not yet overdue at ``as_of``."""
        records = (
            self.read()
            .filter(F.col("sent_at").isNotNull())
            .select(*POSITION_COLUMNS, "sent_at")
        )
        if as_of is None:
            return records
        cutoff = as_of - timedelta(seconds=self.timeout_seconds)
        return records.filter(F.col("sent_at") < timestamp_literal(cutoff))


def watch_deliveries(
    topic_records: DataFrame,
    envelopes: DataFrame,
    topic_routes: DataFrame,
    unmatched: UnmatchedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain an alert for each record of an active topic that has no on-time delivery."""
    active_topics = ActiveTopics(topic_routes)
    relayed_df = deliveries_by_origin(envelopes)
    deliveries = (
        with_pushdown_barrier(relayed_df, {"first_published_at": F.col("published_at")})
        .filter(F.col("first_published_at").isNotNull())
        .select(*POSITION_COLUMNS, "first_published_at")
        .withColumn("last_published_at", F.col("first_published_at"))
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        unmatched.merge(active_topics.keep(batch_df), batch)

    records = topic_records.select(*POSITION_COLUMNS, "sent_at")
    return start(
        records.unionByName(deliveries, allowMissingColumns=True), merge_batch, schedule
    )

"""Exact latency metrics for message delivery to the subscription and the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.identifiers import name_time
from millrace.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    ceil_time,
    floor_time,
    millis_between,
    get_bucket_start,
    stamp_time,
    to_time_bucket,
)
from millrace.operators.ordered import (
    exact_percentiles,
    expand_range,
    with_max_at_lower_offsets,
)
from millrace.operators.records import deliveries_by_origin
from millrace.schemas import PARTITION_COLUMNS, POSITION_COLUMNS, POSITION_JOIN_KEYS
from millrace.sources.scratch import materialize


def with_relay_time(topic_records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return each record's position, ``sent_at`` and first publish time ``relayed_at``, if any."""
    relayed = deliveries_by_origin(envelopes).groupBy(*POSITION_JOIN_KEYS)
    relayed = relayed.agg(F.min("published_at").alias("relayed_at"))
    return topic_records.select(*POSITION_COLUMNS, "sent_at").join(
        relayed, POSITION_JOIN_KEYS, "left"
    )


def relay_latency(topic_records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Compute exact producer-to-subscription latency percentiles per topic and hour."""
    keys = ["topic", "sent_hour"]
    delays = with_relay_time(topic_records, envelopes).groupBy(
        "topic",
        floor_time("sent_at", HOUR).alias("sent_hour"),
        millis_between("sent_at", "relayed_at").alias("delay_ms"),
    )
    histogram = materialize(delays.count())
    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("n_records"),
        _count_where(F.col("delay_ms").isNotNull()).alias("n_timed"),
        F.max("delay_ms").alias("max_ms"),
    )
    percents = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    percentiles = exact_percentiles(histogram, keys, "delay_ms", "count", percents)
    report = totals.join(percentiles, keys, "left")
    return report.select(*keys, "n_records", "n_timed", *percents, "max_ms")


def relay_backlog(
    topic_records: DataFrame, envelopes: DataFrame, check_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Report the count and oldest send time of records awaiting relay, at regular check times.

    Each record contributes +1 at its first check and -1 after its last, so the cost does not
    depend on how long records wait. Each topic's running sum covers at most one row per check.
    """

    def get_next_check(timestamp_col: str) -> Column:
        return to_time_bucket(
            ceil_time(timestamp_col, check_seconds * MICROS_PER_SECOND), check_seconds
        )

    def build_delta(check_col: str, delta: int, dequeued_sent_at: Column) -> Column:
        return F.struct(
            F.col(check_col).alias("check"),
            F.lit(delta).alias("change"),
            dequeued_sent_at.alias("leaver_sent_at"),
        )

    wait_intervals = with_relay_time(topic_records, envelopes).withColumns(
        {"enters": get_next_check("sent_at"), "leaves": get_next_check("relayed_at")}
    )
    delta_pair = F.array(
        build_delta("enters", 1, F.lit(None)),
        build_delta("leaves", -1, F.col("sent_at")),
    )
    deltas = (
        wait_intervals.filter(F.col("enters") < F.col("leaves"))
        .select("topic", F.inline(delta_pair))
        .groupBy("topic", "check")
        .agg(
            F.sum("change").alias("change"),
            F.min("leaver_sent_at").alias("leaver_sent_at"),
        )
    )

    # A non-empty backlog always contains the oldest of the records dequeued at later checks.
    running_window = Window.partitionBy("topic").orderBy("check")
    lookahead_window = Window.partitionBy("topic").orderBy(F.desc("check"))
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    backlog_intervals = deltas.withColumns(
        {
            "n_waiting": F.sum("change").over(running_window),
            "last_check": F.lead("check").over(running_window) - 1,
            "oldest_sent_at": F.min("leaver_sent_at").over(lookahead_window),
        }
    ).filter(F.col("n_waiting") > 0)
    checks = expand_range(
        backlog_intervals, "check", F.col("check"), F.col("last_check")
    )
    checked_at = get_bucket_start(F.col("check"), check_seconds).alias("checked_at")
    return checks.select("topic", checked_at, "n_waiting", "oldest_sent_at")


def relay_reordering(topic_records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Report the count and maximum lead time of out-of-order records per partition.

    A record is out of order if it was relayed before one with a lower offset. Consumers can safely
    apply messages in publish order only for partitions with no such records.
    """
    relayed = with_relay_time(topic_records, envelopes).filter(
        F.col("relayed_at").isNotNull()
    )
    relayed = materialize(relayed.drop("sent_at"))
    with_prior_max = with_max_at_lower_offsets(
        relayed, "earlier_relayed_at", F.col("relayed_at")
    )
    is_out_of_order = F.col("relayed_at") < F.col("earlier_relayed_at")
    lead_ms = F.when(
        is_out_of_order, millis_between("relayed_at", "earlier_relayed_at")
    )
    return with_prior_max.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("n_relayed"),
        F.count_if(is_out_of_order).alias("n_overtaking"),
        F.max(lead_ms).alias("max_lead_ms"),
    )


def warehouse_freshness(
    warehouse_rows: DataFrame, slow_after_ms: int = 60_000
) -> DataFrame:
    """Report message age at load time and the count exceeding ``slow_after_ms``, per load hour."""
    loaded_at = stamp_time(F.col("load_ts"))
    ages = warehouse_rows.groupBy(
        floor_time(loaded_at, HOUR).alias("load_hour"),
        millis_between(name_time(F.col("record_name")), loaded_at).alias("age_ms"),
    )
    histogram = materialize(ages.count())
    totals = histogram.groupBy("load_hour").agg(
        F.sum("count").alias("n_rows"),
        _count_where(F.col("age_ms").isNotNull()).alias("n_timed"),
        _count_where(F.col("age_ms") > slow_after_ms).alias("n_slow"),
        F.max("age_ms").alias("max_age_ms"),
    )
    medians = exact_percentiles(
        histogram, ["load_hour"], "age_ms", "count", {"median_age_ms": 50}
    )
    report = totals.join(medians, "load_hour", "left")
    return report.select(
        "load_hour", "n_rows", "n_timed", "n_slow", "median_age_ms", "max_age_ms"
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))

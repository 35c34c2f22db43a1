"""Traffic volume analysis: batch sizes, anomaly detection and forecasting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.conventions import LOAD_INTERVAL
from millrace.functions.payloads import byte_length
from millrace.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    parse_publish_time,
    get_bucket_start,
    to_time_bucket,
    to_utc_date,
)
from millrace.sources.scratch import materialize

_HOURS_PER_DAY = 24
_SATURDAY = 5
# Pseudocount that shrinks weekday and weekend factors towards 1, to stabilize low-volume topics.
_WEEKEND_PRIOR = 100


def batch_counts(envelopes: DataFrame, batch_seconds: int = LOAD_INTERVAL) -> DataFrame:
    """Count deliveries per publish-time interval. Those with no publish time get a null start."""
    batch_start = floor_time(parse_publish_time(), batch_seconds).alias("batch_start")
    return envelopes.groupBy(batch_start).agg(F.count("*").alias("n_records"))


def batch_interval_profile(
    envelopes: DataFrame,
    intervals: Sequence[int] = (LOAD_INTERVAL, MINUTE, 5 * MINUTE, HOUR),
) -> DataFrame:
    """Compute the number and size of batches for each candidate batch interval.

    Envelopes without a publish time belong to no interval and are excluded.
    """
    bucket_seconds = math.gcd(*intervals)
    sum_exprs = F.sum("n_records").alias("n_records"), F.sum("n_bytes").alias("n_bytes")
    buckets_df = envelopes.groupBy(
        floor_time(parse_publish_time(), bucket_seconds).alias("start")
    ).agg(
        F.count("*").alias("n_records"),
        F.sum(byte_length("record_data")).alias("n_bytes"),
    )
    batch_index = F.floor(F.unix_seconds("start") / F.col("interval_seconds"))
    batches_df = (
        buckets_df.filter(F.col("start").isNotNull())
        .withColumn("interval_seconds", F.explode(F.lit(sorted(set(intervals)))))
        .groupBy("interval_seconds", batch_index)
        .agg(*sum_exprs)
    )
    return batches_df.groupBy("interval_seconds").agg(
        F.count("*").alias("n_batches"),
        F.avg("n_records").alias("mean_records"),
        F.max("n_records").alias("max_records"),
        F.max("n_bytes").alias("max_bytes"),
    )


def traffic_anomalies(
    topic_records: DataFrame,
    spreads: float = 5,
    share: float = 0.5,
    min_records: int = 5,
) -> DataFrame:
    """Compare each topic's hourly counts with the median for that hour of day and flag anomalies.

    An hour is an anomaly if its deviation from the median exceeds all of: ``spreads`` times the
    median absolute deviation (MAD), ``share`` times the median, and ``min_records``.
    """
    # Each window partition has one row per date, regardless of record volume.
    hour_of_day_window = Window.partitionBy("topic", _hour_of_day())
    deviation = F.abs(F.col("n_records") - F.col("usual"))
    hourly_df = (
        _fill_missing_hours(_hourly_counts(topic_records))
        .withColumn("usual", F.median("n_records").over(hour_of_day_window))
        .withColumn("spread", F.median(deviation).over(hour_of_day_window))
    )
    threshold = F.greatest(
        spreads * F.col("spread"), share * F.col("usual"), F.lit(min_records)
    )
    is_anomaly = (deviation > threshold).alias("is_anomaly")
    return hourly_df.select(
        "topic", _sent_hour(), "n_records", "usual", "spread", is_anomaly
    )


def forecast_hourly_traffic(
    topic_records: DataFrame, horizon_hours: int = 72, hold_out: bool = True
) -> DataFrame:
    """Forecast each topic's records per hour as a daily profile times a weekend factor.

    With ``hold_out``, the last hours of the log are excluded from training and forecast alongside
    their ``actual`` counts. Otherwise, the forecast covers the hours after the end of the log.
    """
    counts_df = _hourly_counts(topic_records)
    first_hour, last_hour = counts_df.agg(F.min("hour"), F.max("hour")).first()
    start = (last_hour or 0) + 1 - (horizon_hours if hold_out else 0)
    is_history = F.col("hour").between(first_hour or 0, start - 1)
    profile_df, factors_df = _fit_seasonality(
        _fill_missing_hours(counts_df.filter(is_history)).filter(is_history)
    )

    horizon = F.explode(
        F.sequence(F.lit(start).cast("bigint"), F.lit(start + horizon_hours - 1))
    )
    horizon_df = _with_calendar_features(
        counts_df.select("topic").distinct().withColumn("hour", horizon)
    )
    predicted = F.coalesce("expected", F.lit(0)) * F.coalesce("factor", F.lit(1.0))
    return (
        horizon_df.join(counts_df, ["topic", "hour"], "left")
        .join(profile_df, ["topic", "hour_of_day"], "left")
        .join(factors_df, ["topic", "is_weekend"], "left")
        .select(
            "topic",
            _sent_hour(),
            F.coalesce("n_records", F.lit(0 if hold_out else None)).alias("actual"),
            predicted.alias("predicted"),
        )
    )


def _fit_seasonality(history_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit each topic's hour-of-day profile and its weekday and weekend factors."""
    # Use decimals so that the sums do not depend on row order.
    n_records = F.col("n_records").cast("decimal(20, 0)")
    mean = F.avg(n_records).over(Window.partitionBy("topic", "hour_of_day"))
    actual_total, expected_total = (
        F.sum(column).over(Window.partitionBy("topic", "is_weekend")).cast("double")
        for column in (n_records, "mean")
    )
    factor = (actual_total + _WEEKEND_PRIOR) / (expected_total + _WEEKEND_PRIOR)
    history_df = (
        _with_calendar_features(history_df)
        .withColumn("mean", mean)
        .withColumn("factor", factor)
    )
    history_df = materialize(history_df)

    # Smooth across adjacent hours with 1-2-1 weights. The median prevents a one-off spike or
    # outage from being forecast for every day.
    profile_df = (
        history_df.withColumn("shift", F.explode(F.lit([-1, 0, 0, 1])))
        .groupBy("topic", _hour_of_day(F.col("shift")))
        .agg(F.median(F.col("n_records") / F.col("factor")).alias("expected"))
    )
    return profile_df, history_df.select("topic", "is_weekend", "factor").distinct()


def _hourly_counts(topic_records: DataFrame) -> DataFrame:
    """Materialize record counts per topic and hour, so that the log is scanned only once."""
    grouped = topic_records.groupBy(
        "topic", to_time_bucket("sent_at", HOUR).alias("hour")
    )
    return materialize(grouped.agg(F.count("*").alias("n_records")))


def _fill_missing_hours(counts_df: DataFrame) -> DataFrame:
    """Zero-fill each topic's missing hours for every date on which any topic had records."""
    day_starts = counts_df.agg(F.collect_set(F.col("hour") - _hour_of_day())).scalar()
    day_hours = F.sequence("midnight", F.col("midnight") + (_HOURS_PER_DAY - 1))
    zeros_df = (
        counts_df.select("topic")
        .distinct()
        .withColumn("midnights", day_starts)
        .withColumn("midnight", F.explode("midnights"))
        .select(
            "topic", F.explode(day_hours).alias("hour"), F.lit(0).alias("n_records")
        )
    )
    return (
        counts_df.union(zeros_df)
        .groupBy("topic", "hour")
        .agg(F.sum("n_records").alias("n_records"))
    )


def _with_calendar_features(hourly_df: DataFrame) -> DataFrame:
    is_weekend = F.weekday(to_utc_date(_sent_hour())) >= _SATURDAY
    return hourly_df.select("*", _hour_of_day(), is_weekend.alias("is_weekend"))


def _hour_of_day(shift: Column | int = 0) -> Column:
    return F.pmod(F.col("hour") + shift, _HOURS_PER_DAY).alias("hour_of_day")


def _sent_hour() -> Column:
    return get_bucket_start(F.col("hour"), HOUR).alias("sent_hour")

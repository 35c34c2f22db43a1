"""Sessionize records into activity spans separated by inactivity gaps."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import MICROS_PER_SECOND, micros_between, to_time_bucket
from millrace.schemas import TIMESTAMP, LONG, columns

SPAN = columns(first_sent_at=TIMESTAMP, last_sent_at=TIMESTAMP, n_records=LONG)

_MICROSECOND = Decimal(1) / MICROS_PER_SECOND


def to_single_record_spans(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each record to a span that starts and ends at its ``sent_at``."""
    return records.select(
        *keys,
        F.col("sent_at").alias("first_sent_at"),
        F.col("sent_at").alias("last_sent_at"),
        F.lit(1).cast("bigint").alias("n_records"),
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap_seconds`` apart.

    Spans that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The rows left to sort per key are then bounded by the time range, not by record volume.
    """
    partial_spans = _aggregate_spans(
        spans, keys, to_time_bucket("first_sent_at", max_gap_seconds)
    )
    # Each partial span keeps its session window open for its own duration plus the maximum gap.
    duration = micros_between("first_sent_at", "last_sent_at") * F.lit(_MICROSECOND)
    session_gap = F.make_interval(secs=duration + max_gap_seconds)
    return _aggregate_spans(
        partial_spans, keys, F.session_window("first_sent_at", session_gap)
    )


def _aggregate_spans(
    spans: DataFrame, keys: Sequence[str], group_col: Column
) -> DataFrame:
    return (
        spans.groupBy(*keys, group_col.alias("part"))
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("n_records").alias("n_records"),
        )
        .drop("part")
    )

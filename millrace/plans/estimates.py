"""Approximate queries in bounded memory, using sketches built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.identifiers import is_usable_id, name_time
from millrace.functions.times import millis_between, parse_publish_time, to_utc_date
from millrace.operators.bloom import (
    BLOOM_FILTER,
    build_bloom_filter,
    with_might_contain,
)
from millrace.operators.layout import coalesce_for_sketching
from millrace.operators.parsing import with_fields
from millrace.schemas import BINARY, DATE, LONG, STRING, columns
from millrace.sources.tables import Batch
from millrace.sources.versioned import MergeTable, VersionedTable

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
# Counters per potential hot key. Keeps the count error below a tenth of the hot key threshold.
_COUNTERS_PER_HOT_KEY = 40


class EventSketches(MergeTable):
    """One HyperLogLog sketch of event ids per topic and day."""

    schema = columns(topic=STRING, sent_day=DATE, n_records=LONG, sketch=BINARY)
    keys = ("topic", "sent_day")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "sent_day").agg(
            F.sum("n_records").alias("n_records"),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    def distinct_events(self) -> DataFrame:
        """Estimate distinct events per topic and day, per topic and overall; null means "all"."""
        rollup = self.read().rollup("topic", "sent_day")
        return rollup.agg(
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_events"),
        )


def sketch_events(
    topic_records: DataFrame, sketches: EventSketches, load_name: str
) -> DataFrame:
    """Merge new records into the stored sketches and return the updated estimates.

    The merge is idempotent per ``load_name``, so the job is safe to retry.
    """
    by_topic_day = _filter_valid_event_ids(
        coalesce_for_sketching(topic_records), "value_bytes"
    ).groupBy("topic", to_utc_date("sent_at").alias("sent_day"))
    sketch = F.hll_sketch_agg("event_id", _SKETCH_BITS)
    new_sketches = by_topic_day.agg(
        F.count("*").alias("n_records"), sketch.alias("sketch")
    )
    sketches.merge(new_sketches, Batch(load_name, 0))
    return sketches.distinct_events()


def approx_delay_quantiles(
    envelopes: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate per-topic quantiles of the delay between message creation and publishing."""
    delay = millis_between(name_time(F.col("record_name")), parse_publish_time())
    parsed = with_fields(
        coalesce_for_sketching(envelopes), "record_data", {"record_name": "name"}
    )
    quantiles = F.percentile_approx(
        "delay", [pct / 100 for pct in percents], _QUANTILE_ACCURACY
    )
    pairs = F.arrays_zip(F.lit(list(percents)).alias("pct"), "delay_ms")
    return (
        parsed.withColumn("delay", delay)
        .groupBy("origin_topic")
        .agg(F.count("delay").alias("n_timed"), quantiles.alias("delay_ms"))
        .select("origin_topic", "n_timed", F.inline(pairs))
        .select("origin_topic", "pct", "n_timed", "delay_ms")
    )


def approx_hot_keys(topic_records: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Return every key that accounts for at least ``hot_share`` of its topic's keyed records.

    Keys below half that share are never returned; keys in between may be. A frequent-items sketch
    bounds the error of each count regardless of row order.
    """
    min_reported_share = 0.75 * hot_share
    top_k = int(2 / hot_share)
    n_counters = int(_COUNTERS_PER_HOT_KEY / hot_share)
    frequent_keys = F.call_function(
        "approx_top_k", F.hex("key_bytes"), F.lit(top_k), F.lit(n_counters)
    )
    return (
        coalesce_for_sketching(topic_records)
        .filter(F.col("key_bytes").isNotNull())
        .groupBy("topic")
        .agg(F.count("*").alias("n_keyed"), frequent_keys.alias("frequent"))
        .select(
            "topic", "n_keyed", F.inline("frequent").alias("key_hex", "approx_records")
        )
        .filter(F.col("approx_records") >= min_reported_share * F.col("n_keyed"))
        .select("topic", "key_hex", "n_keyed", "approx_records")
    )


class LoadedEventFilter(VersionedTable):
    """A Bloom filter of the event ids loaded into the warehouse."""

    schema = BLOOM_FILTER


def summarize_loaded_events(
    warehouse_rows: DataFrame, summary: LoadedEventFilter
) -> None:
    """Rebuild the stored Bloom filter from the current warehouse rows."""
    valid_rows = warehouse_rows.filter(is_usable_id(F.col("record_event")))
    summary.replace(summary.folders(), build_bloom_filter(valid_rows, "record_event"))


def screen_events(envelopes: DataFrame, summary: LoadedEventFilter) -> DataFrame:
    """Flag each delivered event that may already be loaded. There are no false negatives."""
    events = _filter_valid_event_ids(envelopes, "record_data").groupBy("event_id")
    events = events.agg(F.count("*").alias("n_deliveries"))
    return with_might_contain(events, "maybe_loaded", "event_id", summary.read())


def _filter_valid_event_ids(df: DataFrame, payload_col: str) -> DataFrame:
    parsed = with_fields(df, payload_col, {"event_id": "eventId"})
    return parsed.filter(is_usable_id(F.col("event_id")))

"""Tests for approximate summaries on inputs too large for them to represent exactly."""

from pyspark.sql import functions as F

from millrace.plans import estimates
from tests.support import collect_normalized_rows


def make_payload_column(event_id_expr: str):
    return F.expr(
        f"""CAST(format_string('{{"eventId":"%d"}}', {event_id_expr}) AS BINARY)"""
    )


def test_sketches_merge_overlapping_loads_without_double_counting(spark, new_table):
    sketches = new_table(estimates.EventSketches)
    for start_id in (0, 30_000, 0):
        records_df = spark.range(start_id, start_id + 60_000).select(
            F.lit("t").alias("topic"),
            make_payload_column("id").alias("value_bytes"),
            F.timestamp_seconds(F.col("id") + start_id).alias("sent_at"),
        )
        totals_df = estimates.sketch_events(
            records_df, sketches, load_name=f"from-{start_id}"
        )
    grand_total = totals_df.filter(F.col("topic").isNull()).first()
    assert grand_total.n_records == 120_000
    assert abs(grand_total.approx_events - 90_000) < 0.05 * 90_000
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_normalized_rows(sketches.read().select("sketch"))
    )


def test_detects_hot_keys_at_end_of_input(spark):
    key_expr = "CASE WHEN id >= 198000 THEN 'hot' WHEN id % 201 = 0 THEN 'warm' ELSE string(id) END"
    records_df = spark.range(200_000).selectExpr(
        "'t' AS topic", f"binary({key_expr}) AS key_bytes"
    )
    (hot_key,) = estimates.approx_hot_keys(records_df).collect()
    assert bytes.fromhex(hot_key.key_hex) == b"hot"
    assert abs(hot_key.approx_records - 2000) <= 0.005 * hot_key.n_keyed


def test_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, new_table
):
    n_loaded = 100_000
    event_filter = new_table(estimates.LoadedEventFilter)
    loaded_df = spark.range(2 * n_loaded).selectExpr("string(id DIV 2) AS record_event")
    estimates.summarize_loaded_events(loaded_df, event_filter)
    assert sum(folder.n_bytes for folder in event_filter.folders()) <= 4 * n_loaded

    envelopes_df = spark.range(0, 2 * n_loaded, 5).select(
        make_payload_column("id").alias("record_data")
    )
    screened_df = estimates.screen_events(envelopes_df, event_filter)
    is_loaded = F.col("event_id").cast("int") < n_loaded
    positive_rates = dict(
        screened_df.groupBy(is_loaded)
        .agg(F.avg(F.col("maybe_loaded").cast("int")))
        .collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01

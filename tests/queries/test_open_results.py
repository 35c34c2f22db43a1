"""Invariant checks for queries with random, time-dependent or approximate results."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from uuid import UUID

from millrace.conventions import KEY_SPACE
from millrace.queries.loading import appending, merging
from millrace.queries.reports import approximate, content, log
from millrace.queries.sending import publishing
from millrace.queries.workspace import FIXED_LOAD_TS
from tests.support import assert_rows_equal, fetch_duckdb_rows, collect_normalized_rows

_FIELDS = "record_name, record_event, record_ts"
_DELIVERIES_SQL = f"SELECT message_id, {_FIELDS} FROM parsed_deliveries"
_STAMPED_OUTBOX_SQL = "SELECT message_name, old_stamp FROM stamped_outbox"
_HAS_VALID_EVENT_ID = "record_event NOT IN ('', 'null')"


def format_utc_now() -> str:
    return f"{datetime.now(UTC):%F %T.%f}"[:-3]


def assert_distinct_uuids(ids: list[str]) -> None:
    assert len(set(ids)) == len(ids)
    assert all(str(UUID(event_id, version=4)) == event_id for event_id in ids)


def test_publish_messages(spark, data_dir):
    records = publishing.publish_messages(spark, data_dir)
    assert_rows_equal(
        records.select("message_name", "ingestion_ts"),
        fetch_duckdb_rows(_STAMPED_OUTBOX_SQL, data_dir),
    )
    assert_distinct_uuids(
        [
            event_id
            for (event_id,) in collect_normalized_rows(records.select("event_id"))
        ]
    )
    for topic, key, payload, name, event_id, ingestion_ts in collect_normalized_rows(
        records
    ):
        message = {"name": name, "eventId": event_id, "ingestionTs": ingestion_ts}
        assert payload == json.dumps(message, separators=(",", ":"))
        assert topic == "fast-messages" and 0 <= int(key) < KEY_SPACE


def test_publish_relay_ingest(spark, data_dir):
    result_df = publishing.publish_relay_ingest(spark, data_dir)
    expected = [
        (*row, FIXED_LOAD_TS)
        for row in fetch_duckdb_rows(_STAMPED_OUTBOX_SQL, data_dir)
    ]
    assert_rows_equal(result_df.drop("record_event"), expected)
    assert_distinct_uuids(
        [
            event_id
            for (event_id,) in collect_normalized_rows(result_df.select("record_event"))
        ]
    )


def test_ingest_subscription(spark, data_dir):
    started_at = format_utc_now()
    actual_rows = Counter(
        collect_normalized_rows(appending.ingest_subscription(spark, data_dir))
    )
    existing_rows = Counter(fetch_duckdb_rows("SELECT * FROM warehouse_rows", data_dir))
    new_rows = list((actual_rows - existing_rows).elements())
    assert existing_rows <= actual_rows
    assert Counter(row[:3] for row in new_rows) == Counter(
        r[1:] for r in fetch_duckdb_rows(_DELIVERIES_SQL, data_dir)
    )
    assert all(started_at <= row[3] <= format_utc_now() for row in new_rows)


def test_ingest_catalog_tables(spark, data_dir):
    started_at = format_utc_now()
    result_df = merging.ingest_catalog_tables(spark, data_dir)
    is_valid = "is_complete AND try(decode(record_data)) IS NOT NULL"
    rejects_sql = "SELECT 'rejects', NULL, NULL, NULL, NULL, message_id, hex(record_data) FROM messages"
    expected_rejects = fetch_duckdb_rows(
        f"{rejects_sql} WHERE NOT ({is_valid})", data_dir
    )
    assert_rows_equal(result_df.filter("stored_in <> 'target'"), expected_rejects)

    actual_rows = Counter(
        collect_normalized_rows(result_df.filter("stored_in = 'target'"))
    )
    existing_rows = Counter(
        fetch_duckdb_rows(
            "SELECT 'target', *, NULL, NULL FROM warehouse_rows", data_dir
        )
    )
    new_rows = list((actual_rows - existing_rows).elements())
    expected = fetch_duckdb_rows(
        f"SELECT {_FIELDS} FROM messages WHERE {is_valid}", data_dir
    )
    assert existing_rows <= actual_rows and Counter(
        row[1:4] for row in new_rows
    ) == Counter(expected)
    assert all(started_at <= row[4] <= format_utc_now() for row in new_rows)


def test_ingest_resume_after_stop(spark, data_dir):
    result_df = appending.ingest_resume_after_stop(spark, data_dir)
    expected = fetch_duckdb_rows(_DELIVERIES_SQL, data_dir)
    assert_rows_equal(result_df.drop("run_no"), expected)
    assert_rows_equal(
        result_df.select("run_no").distinct(), [(1,), (2,)] if expected else []
    )


def test_ingest_crash_recovery(spark, data_dir):
    result_df = appending.ingest_crash_recovery(spark, data_dir)
    expected = fetch_duckdb_rows(_DELIVERIES_SQL, data_dir)
    assert_rows_equal(result_df.drop("batch_id", "batch_rows", "load_ts"), expected)
    batches = collect_normalized_rows(
        result_df.groupBy("batch_id", "batch_rows", "load_ts").count()
    )
    assert len({batch[0] for batch in batches}) == len(batches) >= min(3, len(expected))
    for _, ledger_count, load_ts, table_count in batches:
        assert ledger_count == table_count
        assert re.fullmatch(r"[\d-]{10} [\d:]{8}\.\d{3}", load_ts)


def test_stream_dedupe_bounded_state(spark, data_dir):
    expected = fetch_duckdb_rows(
        f"SELECT message_id, publish_time, {_FIELDS} FROM messages", data_dir
    )
    assert_rows_equal(merging.stream_dedupe_bounded_state(spark, data_dir), expected)


def test_ingest_inferred_schema(spark, data_dir):
    column_stats = appending.ingest_inferred_schema(spark, data_dir).collect()
    row_counts_sql = "SELECT topic, count(*) FROM log GROUP BY ALL"
    assert {(column.topic, column.n_rows) for column in column_stats} == set(
        fetch_duckdb_rows(row_counts_sql, data_dir)
    )
    name_counts_sql = "SELECT topic, count(record_name) AS n FROM parsed_log GROUP BY ALL HAVING n > 0"
    non_null_counts = {
        c.topic: c.n_filled for c in column_stats if c.column_path == "payload.name"
    }
    assert non_null_counts == dict(fetch_duckdb_rows(name_counts_sql, data_dir))


def test_cluster_rejected_payloads(spark, data_dir):
    clusters_df = content.cluster_rejected_payloads(spark, data_dir)
    reject_counts_sql = """
        SELECT if(is_readable, 'incomplete', 'unreadable'), count(*)
        FROM messages WHERE NOT is_complete GROUP BY ALL
    """
    assert_rows_equal(
        clusters_df.groupBy("status").sum("n_messages"),
        fetch_duckdb_rows(reject_counts_sql, data_dir),
    )


def test_forecast_hourly_traffic(spark, data_dir):
    forecast_df = log.forecast_hourly_traffic(spark, data_dir)
    holdout_sql = """
        SELECT hours.topic, sent_hour, count(sent_at)
        FROM (
            SELECT topic, (SELECT date_trunc('hour', max(sent_at)) FROM log)
                - to_hours(unnest(range(72))) AS sent_hour
            FROM (SELECT DISTINCT topic FROM log)
        ) AS hours
        LEFT JOIN log ON log.topic = hours.topic AND date_trunc('hour', sent_at) = sent_hour
        GROUP BY ALL
    """
    assert_rows_equal(
        forecast_df.filter("predicted >= 0").drop("predicted"),
        fetch_duckdb_rows(holdout_sql, data_dir),
    )


def test_approx_distinct_events(spark, data_dir):
    estimates_df = approximate.approx_distinct_events(spark, data_dir)
    estimates = {row[:3]: row[3] for row in collect_normalized_rows(estimates_df)}
    counts_sql = f"""
        SELECT topic, sent_at::DATE AS sent_day, count(*) AS n, count(DISTINCT record_event)
        FROM parsed_log WHERE {_HAS_VALID_EVENT_ID} GROUP BY ROLLUP (topic, sent_day) HAVING n > 0
    """
    exact_counts = {row[:3]: row[3] for row in fetch_duckdb_rows(counts_sql, data_dir)}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - n) <= max(2, 0.05 * n)
        for group, n in exact_counts.items()
    )


def test_approx_delay_quantiles(spark, data_dir):
    delays_sql = """
        SELECT origin_topic, epoch_us(published_at) // 1000 - epoch_ms(named_at) AS delay
        FROM parsed_deliveries WHERE delay IS NOT NULL ORDER BY delay
    """
    delays = defaultdict(list)
    for topic, delay in fetch_duckdb_rows(delays_sql, data_dir):
        delays[topic].append(delay)
    quantiles = collect_normalized_rows(
        approximate.approx_delay_quantiles(spark, data_dir)
    )
    expected = [
        (topic, pct, len(delays[topic])) for topic in delays for pct in (50, 90, 95, 99)
    ]
    assert Counter(row[:3] for row in quantiles) == Counter(expected)
    for topic, pct, n, estimate in quantiles:
        ranks = (
            rank for rank, delay in enumerate(delays[topic], 1) if delay == estimate
        )
        assert any(abs(rank - n * pct / 100) <= 1 + n / 1000 for rank in ranks)


def test_approx_hot_keys(spark, data_dir):
    estimates = {
        row[:3]: row[3]
        for row in collect_normalized_rows(approximate.approx_hot_keys(spark, data_dir))
    }
    counts_sql = """
        SELECT topic, hex(key_bytes), sum(count(*)) OVER (PARTITION BY topic)::BIGINT, count(*)
        FROM log WHERE key_bytes IS NOT NULL GROUP BY topic, key_bytes
    """
    exact_counts = {row[:3]: row[3] for row in fetch_duckdb_rows(counts_sql, data_dir)}
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert abs(estimate - exact_counts[key]) <= 0.005 * key[2] <= exact_counts[key]


def test_approx_already_loaded(spark, data_dir):
    results = collect_normalized_rows(
        approximate.approx_already_loaded(spark, data_dir)
    )
    counts_sql = f"SELECT record_event, count(*) FROM parsed_deliveries WHERE {_HAS_VALID_EVENT_ID} GROUP BY 1"
    assert Counter(row[:2] for row in results) == Counter(
        fetch_duckdb_rows(counts_sql, data_dir)
    )
    loaded_ids = {
        event_id
        for (event_id,) in fetch_duckdb_rows(
            "SELECT record_event FROM warehouse_rows", data_dir
        )
    }
    assert all(
        maybe_loaded for event_id, _, maybe_loaded in results if event_id in loaded_ids
    )
    false_positive_flags = [
        maybe_loaded
        for event_id, _, maybe_loaded in results
        if event_id not in loaded_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5

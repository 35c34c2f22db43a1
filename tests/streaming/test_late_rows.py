"""Tests for how late-arriving rows affect tables populated by earlier batches."""

import pytest

from millrace.functions.times import HOUR, MINUTE
from millrace.schemas import ENVELOPE, INPUT_TABLES, TOPIC_RECORD
from millrace.streaming import activity, timeouts, upserts, windows
from tests.support import (
    BASE_TIME,
    FileStreamInput,
    make_timestamp,
    assert_rows_equal,
    envelope,
    payload,
    make_topic_record,
    make_dataframe,
)


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "log", TOPIC_RECORD)


@pytest.fixture
def subscription(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "subscription", ENVELOPE)


def test_late_row_merges_two_sessions(log, new_table, schedule):
    sessions = new_table(activity.KeySessions)

    def run_batch(*records):
        log.add(*records)
        activity.track_key_sessions(log.stream(), sessions, schedule).awaitTermination()
        return sessions.read().select("first_sent_at", "n_records")

    initial_sessions_df = run_batch(
        make_topic_record(1, 0),
        make_topic_record(2, 60),
        make_topic_record(3, 90.000001),
    )
    assert_rows_equal(
        initial_sessions_df,
        [(BASE_TIME, 1), (make_timestamp(60), 1), (make_timestamp(90.000001), 1)],
    )
    assert_rows_equal(
        run_batch(make_topic_record(4, 30)),
        [(BASE_TIME, 3), (make_timestamp(90.000001), 1)],
    )


def test_late_row_splits_or_removes_inactivity_gap(log, new_table, schedule):
    activity_spans = new_table(activity.TopicActivity)
    gaps = new_table(activity.Silences)

    def run_batch(*records):
        log.add(*records)
        activity.watch_silences(
            log.stream(), activity_spans, gaps, schedule
        ).awaitTermination()
        return gaps.read().drop("topic")

    one_hour_ts = make_timestamp(HOUR)
    two_hour_ts = make_timestamp(2 * HOUR)
    assert_rows_equal(
        run_batch(make_topic_record(1), make_topic_record(2, 2 * HOUR)),
        [(BASE_TIME, two_hour_ts)],
    )
    assert_rows_equal(
        run_batch(make_topic_record(3, HOUR)),
        [(BASE_TIME, one_hour_ts), (one_hour_ts, two_hour_ts)],
    )
    assert_rows_equal(
        run_batch(make_topic_record(4, 30 * MINUTE)), [(one_hour_ts, two_hour_ts)]
    )


def test_late_row_retracts_reject_alert(subscription, new_table, schedule):
    alerts = new_table(windows.RejectAlerts)

    def run_batch(*envelopes):
        subscription.add(*envelopes)
        windows.alert_on_rejects(
            subscription.stream(), alerts, schedule
        ).awaitTermination()
        return alerts.read().select("n_rows", "n_bad")

    invalid = envelope("bad", None)
    valid = envelope("good")
    assert_rows_equal(
        run_batch(*[invalid] * 5, *[valid] * 19, envelope("next", seconds=HOUR)),
        [(24, 5)],
    )
    assert_rows_equal(run_batch(valid), [])


def test_late_row_retracts_timeout_alert(spark, log, subscription, new_table, schedule):
    unmatched = new_table(timeouts.UnmatchedTable)
    routes = make_dataframe(
        spark, INPUT_TABLES["topic_routes"], [("t", "main", True, None)]
    )

    def run_job():
        streams = log.stream(), subscription.stream()
        timeouts.watch_deliveries(
            *streams, routes, unmatched, schedule
        ).awaitTermination()

    log.add(make_topic_record(1), make_topic_record(2, 1))
    run_job()
    assert_rows_equal(
        unmatched.alerts(as_of=make_timestamp(5 * MINUTE + 1)).select("log_offset"),
        [(1,)],
    )
    subscription.add(
        *(envelope(str(n), seconds=5 * MINUTE + 1, offset=n) for n in (1, 2))
    )
    assert unmatched.alerts().count() == 2
    run_job()
    assert_rows_equal(unmatched.alerts().select("log_offset"), [(1,)])


def test_late_row_does_not_restore_deleted_key(log, new_table, schedule):
    mirror = new_table(upserts.TopicMirror)

    def run_batch(*records):
        log.add(*records)
        upserts.mirror_topic(log.stream(), mirror, schedule, "t").awaitTermination()
        return mirror.current().select("value_bytes")

    assert_rows_equal(
        run_batch(make_topic_record(1, 0), make_topic_record(2, 20, value=None)), []
    )
    assert_rows_equal(run_batch(make_topic_record(3, 10)), [])
    assert_rows_equal(
        run_batch(make_topic_record(4, 30, value=payload("back"))), [(payload("back"),)]
    )

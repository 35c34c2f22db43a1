"""Tests for event IDs and names shared by distinct messages. All payloads are synthetic."""

from uuid import UUID

import pytest

from millrace.plans.payloads import identifier_conflicts
from millrace.schemas import TOPIC_RECORD
from tests.support import (
    assert_rows_equal,
    payload,
    make_topic_record,
    measure_shuffle_bytes,
    make_dataframe,
)


def make_topic_log(spark, payloads):
    records = [
        make_topic_record(offset, value=value) for offset, value in enumerate(payloads)
    ]
    return make_dataframe(spark, TOPIC_RECORD, records)


def message(name_index, event_index):
    name = f"FastMessage_{1_698_235_200_000 + name_index}"
    return payload(name, str(UUID(int=event_index)), "2023-10-25 12:00:00.000")


@pytest.mark.parametrize("n_copies", [1, 2])
def test_conflicts_count_null_variants_but_not_null_identifiers_or_retries(
    spark, n_copies
):
    field_values = [
        *[("retried", "same", "t")] * 3,
        ("restamped", "one", "t"),
        ("restamped", "one", None),
        ("x", "swapped", None),
        (None, "swapped", "x"),
        (None, "swapped", None),
        (None, "nameless", None),
        ("", "a", None),
        ("", "A", None),
        ("both", "both", "t"),
        ("Both", "both", "t"),
        ("both", "other", "t"),
        *[("retried", invalid_id, "t") for invalid_id in (None, "", "null")],
    ]
    payloads = [
        *(payload(*values) for values in field_values),
        None,
        b"",
        b'{"name":"x","eventId":"cut',
    ]
    expected = [
        ("event_id", "one", 2, 2 * n_copies),
        ("event_id", "swapped", 3, 3 * n_copies),
        ("event_id", "both", 2, 2 * n_copies),
        ("name", "both", 2, 2 * n_copies),
        ("name", "", 2, 2 * n_copies),
    ]
    assert_rows_equal(
        identifier_conflicts(make_topic_log(spark, payloads * n_copies)), expected
    )


def test_empty_log_has_no_conflicts(spark):
    assert identifier_conflicts(make_topic_log(spark, [])).isEmpty()


def test_shuffles_only_extracted_fields_and_counts(spark):
    conflicts_df = identifier_conflicts(
        make_topic_log(spark, [message(n // 2, n) for n in range(1_000)])
    )
    assert 0 < measure_shuffle_bytes(conflicts_df, compressed=False) / 1_000 < 400


def test_retries_are_aggregated_before_shuffle(spark):
    conflicts_df = identifier_conflicts(
        make_topic_log(spark, [message(0, 0), *[message(0, 1)] * 5_000])
    )
    assert 0 < measure_shuffle_bytes(conflicts_df, compressed=False) < 5_000

from datetime import UTC, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from millrace.conventions import LEGACY_TIMESTAMP_PATTERN
from millrace.functions import times
from tests.support import (
    BASE_TIME,
    make_timestamp,
    assert_column_mapping,
    assert_rows_equal,
    make_dataframe,
)


def at(*time_parts: int) -> datetime:
    return datetime(2023, 10, 25, *time_parts, tzinfo=UTC)


def test_legacy_timestamp_format_ends_with_minute_and_second(spark):
    cases = {
        at(10, 7, 5, 123_000): "2023-10-25 10:07:05.75",
        at(10, 42, 37, 999_000): "2023-10-25 10:42:37.4237",
        at(0, 0, 0): "2023-10-25 00:00:00.00",
        None: None,
    }
    assert_column_mapping(
        spark,
        partial(times.format_stamp, pattern=LEGACY_TIMESTAMP_PATTERN),
        "timestamp",
        cases,
    )


def test_default_timestamp_format_truncates_to_milliseconds(spark):
    cases = {at(23, 59, 59, 999_999): "2023-10-25 23:59:59.999"}
    assert_column_mapping(spark, times.format_stamp, "timestamp", cases)


def test_format_stamp_accepts_custom_timezone_and_pattern(spark):
    formatter = partial(
        times.format_stamp, pattern='d MMM, HH"mm', zone="Asia/Kathmandu"
    )
    assert_column_mapping(spark, formatter, "timestamp", {BASE_TIME: '25 Oct, 17"45'})


def test_stamp_time_ignores_suffix_and_returns_null_for_invalid_input(spark):
    out_of_range = ["2023-02-30 10:00:00", "2023-10-25 24:00:00", "2023-10-25 10:07:60"]
    malformed = [None, "", "2023-10-25", "2023-10-25T10:07:05", " 2023-10-25 10:07:05"]
    cases = {
        f"2023-10-25 10:07:05{suffix}": at(10, 7, 5) for suffix in ("", ".75", "+02:00")
    }
    assert_column_mapping(
        spark,
        times.stamp_time,
        "string",
        cases | dict.fromkeys(out_of_range + malformed),
    )


def test_iso_instant_requires_z_suffix(spark):
    invalid_suffixes = ["", "z", ".Z", ".1234567890Z", "+00:00", "Z\n"]
    cases = {
        "2023-10-25T10:07:05Z": at(10, 7, 5),
        "2023-10-25T10:07:05.1Z": at(10, 7, 5, 100_000),
        "2023-10-25T10:07:05.999999999Z": at(10, 7, 5, 999_999),
        "2023-02-30T10:07:05Z": None,
        **dict.fromkeys(f"2023-10-25T10:07:05{suffix}" for suffix in invalid_suffixes),
    }
    assert_column_mapping(spark, times.iso_instant, "string", cases)


def test_floor_and_ceil_handle_boundaries_and_pre_epoch_timestamps(spark):
    epoch = datetime.fromtimestamp(0, UTC)
    just_before_epoch, epoch_minus_10s = (
        datetime.fromtimestamp(-s, UTC) for s in (0.5, 10)
    )
    floor_cases = {
        BASE_TIME: BASE_TIME,
        make_timestamp(9.999999): BASE_TIME,
        just_before_epoch: epoch_minus_10s,
    }
    assert_column_mapping(
        spark, partial(times.floor_time, seconds=10), "timestamp", floor_cases
    )
    ceil_cases = {
        BASE_TIME: BASE_TIME,
        make_timestamp(0.000001): make_timestamp(10),
        just_before_epoch: epoch,
    }
    assert_column_mapping(
        spark, partial(times.ceil_time, micros=10_000_000), "timestamp", ceil_cases
    )


def test_timezone_conversion_applies_dst_and_returns_null_for_unknown_zones(spark):
    known_zones = ["Europe/Berlin", "Australia/Lord_Howe", "EST", "UTC"]
    unknown_zones = ["", "utc", "+01:00", "PST", "Nowhere/Base"]
    timestamps = [datetime(2023, 10, 29, hour, 30, tzinfo=UTC) for hour in (0, 1)]
    expected = [
        (ts, zone, ts.astimezone(ZoneInfo(zone or "UTC")).replace(tzinfo=UTC))
        for ts in timestamps
        for zone in [*known_zones, None]
    ] + [(BASE_TIME, zone, None) for zone in unknown_zones]
    df = make_dataframe(
        spark, "moment timestamp, zone string", (row[:2] for row in expected)
    )
    assert_rows_equal(
        df.select("*", times.convert_to_timezone(spark, F.col("moment"), "zone")),
        expected,
    )

"""Format, parse and bucket timestamps in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.conventions import TIMESTAMP_PATTERN

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
# UTC offsets are multiples of 15 minutes, up to 14 hours in either direction.
TZ_OFFSET_STEP = 15 * MINUTE
MAX_TZ_OFFSET = 14 * HOUR

_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_REGEX = r"\d\d:\d\d:\d\d"
_UNQUOTED_CSV_OPTIONS = {"sep": "\x01", "escapeQuotes": False}

# IANA time zone names missing from the JVM, mapped to their equivalents.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp column. Naive values are treated as UTC, not local time."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def to_time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``seconds`` from the epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def get_bucket_start(bucket: Column, seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`to_time_bucket`."""
    return F.timestamp_seconds(bucket * seconds)


def floor_time(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return get_bucket_start(to_time_bucket(instant, seconds), seconds)


def ceil_time(instant: Column | str, micros: Column | int) -> Column:
    """Round a timestamp up to a multiple of ``micros`` since the epoch."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, F.lit(micros)))


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_time_bucket(instant, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, truncating both to milliseconds first."""
    return F.unix_millis(end) - F.unix_millis(start)


def format_stamp(
    instant: Column, pattern: str = TIMESTAMP_PATTERN, zone: str = "UTC"
) -> Column:
    """Format a timestamp as a string, using the same time zone for all rows.

    ``date_format`` always uses the session time zone. The CSV writer supports the same patterns
    but takes the time zone as an option, so the output is consistent across clusters.
    """
    options = {"timestampFormat": pattern, "timeZone": zone, **_UNQUOTED_CSV_OPTIONS}
    return F.when(instant.isNotNull(), F.to_csv(F.struct(instant), options))


def parse_local_timestamp(stamp: Column) -> Column:
    """Parse a string's leading date and time as ``timestamp_ntz``; null if invalid."""
    return _truncate_to_seconds(stamp).try_cast("timestamp_ntz")


def stamp_time(stamp: Column) -> Column:
    """Parse a string's leading date and time as a UTC timestamp; null if invalid."""
    return F.concat(_truncate_to_seconds(stamp), F.lit("Z")).try_cast("timestamp_ltz")


def _truncate_to_seconds(stamp: Column) -> Column:
    # Ignore the suffix: in legacy timestamps it is minute and second, not fractional seconds.
    return F.when(
        stamp.rlike(rf"\A{_DATE_REGEX} {_TIME_REGEX}"), F.substring(stamp, 1, 19)
    )


def iso_instant(text: Column, *, allow_offset: bool = False) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` (or ``+hh:mm``, if allowed); otherwise null."""
    zone = r"(Z|[+-]\d\d:\d\d)" if allow_offset else "Z"
    is_well_formed = text.rlike(rf"\A{_DATE_REGEX}T{_TIME_REGEX}(\.\d{{1,9}})?{zone}\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ltz"))


def parse_publish_time() -> Column:
    """Parse an envelope's transport-assigned ``publish_time``; null if malformed."""
    return iso_instant(F.col("publish_time"))


def convert_to_timezone(
    spark: SparkSession, instant: Column, zone_column: str
) -> Column:
    """Shift a timestamp so that its UTC value is the local time in the row's IANA time zone.

    A null zone defaults to UTC. An unknown zone returns null, whereas Spark would fail the job.
    """
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zones_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    raw_zone = F.col(zone_column)
    zone = F.when(F.expr(f"`{zone_column}` IN ({zones_sql})"), raw_zone).when(
        raw_zone.isNull(), "UTC"
    )
    for alias, name in _ZONE_ALIASES.items():
        zone = zone.when(raw_zone == alias, name)
    return F.from_utc_timestamp(instant, zone)

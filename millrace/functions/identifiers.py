"""Generate and validate message names, event ids and record keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.conventions import KEY_SPACE, NAME_PREFIX, NULL_TEXT
from millrace.functions.payloads import encode_json

_UUID4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)

# The 32-bit MurmurHash2 multiplier and the seed used by Kafka producers.
_MURMUR_MULTIPLIER = 0x5BD1E995
_MURMUR_SEED = 0x9747B28C


def message_name(created_at: Column, prefix: str = NAME_PREFIX) -> Column:
    """Build a name from the prefix and creation time in epoch milliseconds. Names may repeat."""
    return F.concat(F.lit(prefix), F.unix_millis(created_at).cast("string"))


def name_time(name: Column, prefix: str = NAME_PREFIX) -> Column:
    """Parse a name's creation time; null unless it is exactly the prefix plus 1 to 13 digits."""
    digits = F.substring(name, len(prefix) + 1, 13)
    has_timestamp = name.rlike(rf"\A\Q{prefix}\E\d{{1,13}}\z")
    return F.timestamp_millis(F.when(has_timestamp, digits.try_cast("bigint")))


def event_id(identity_cols: Sequence[str] = ()) -> Column:
    """Generate a version-4 UUID: deterministic given identity columns, otherwise random."""
    if not identity_cols:
        return F.expr("uuid()")
    return F.regexp_replace(
        _hash_identity(identity_cols),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-4$3-8$4-$5",
    )


def record_key(identity_cols: Sequence[str] = ()) -> Column:
    """Generate a decimal key below 2**31: deterministic given identity columns, else random."""
    if not identity_cols:
        return F.floor(F.rand() * KEY_SPACE).cast("string")
    low_32_bits = F.conv(
        F.substring(_hash_identity(identity_cols), 25, 8), 16, 10
    ).cast("bigint")
    return (low_32_bits % KEY_SPACE).cast("string")


def _hash_identity(columns: Sequence[str]) -> Column:
    # JSON encoding distinguishes ("a", "bc") from ("ab", "c"), and a null from a missing column.
    serialized = (
        F.col(columns[0]).cast("string") if len(columns) == 1 else encode_json(*columns)
    )
    return F.md5(serialized)


def is_usable_id(event: Column) -> Column:
    """Check that an event id is not null, empty or the literal string ``null``."""
    return event.isNotNull() & ~event.isin("", NULL_TEXT)


def is_uuid4(text: Column) -> Column:
    """Check whether text is exactly a lowercase version-4 UUID; false for null."""
    return text.isNotNull() & text.rlike(_UUID4_PATTERN)


def or_null_text(column: str, null_text: str = NULL_TEXT) -> Column:
    """Fill nulls with the legacy loader's sentinel string, keeping the column name."""
    return F.coalesce(column, F.lit(null_text)).alias(column)


def build_offset_id(topic: str, partition: str, offset: str) -> Column:
    """Format a log position as ``topic-partition-offset``; null if any part is null."""
    dash = F.lit("-")
    return F.concat(
        topic, dash, F.col(partition).cast("string"), dash, F.col(offset).cast("string")
    )


def table_folder(name: Column) -> Column:
    """Build a safe directory name from a data-derived table name.

    Simple lowercase names are unchanged. Others are sanitized and suffixed with a hash to prevent
    path traversal, paths that Spark treats as hidden, and case-insensitive collisions.
    """
    sanitized = F.substring(F.regexp_replace(F.lower(name), r"[^a-z0-9-]", ""), 1, 64)
    disambiguated = F.concat(F.lit("t."), sanitized, F.lit("."), F.md5(name))
    return F.when(name.rlike(r"\A[a-z0-9][a-z0-9_-]{0,127}\z"), name).otherwise(
        disambiguated
    )


def key_number(key: Column) -> Column:
    """Compute the 31-bit MurmurHash2 value that producers partition by; null for a null key."""

    def multiply32(value: Column) -> Column:
        return (value * _MURMUR_MULTIPLIER).bitwiseAND(0xFFFFFFFF)

    def xor_shift(value: Column, bits: int) -> Column:
        return value.bitwiseXOR(F.shiftright(value, bits))

    def parse_little_endian(hex_word: Column) -> Column:
        swapped = F.concat(*(F.substring(hex_word, start, 2) for start in (7, 5, 3, 1)))
        return F.conv(swapped, 16, 10).cast("bigint")

    def update_hash(state: Column, hex_word: Column) -> Column:
        word = parse_little_endian(hex_word)
        block_hash = multiply32(state).bitwiseXOR(
            multiply32(xor_shift(multiply32(word), 24))
        )
        tail_hash = multiply32(state.bitwiseXOR(word))
        return F.when(F.length(hex_word) == 8, block_hash).otherwise(tail_hash)

    def finalize_hash(state: Column) -> Column:
        return xor_shift(multiply32(xor_shift(state, 13)), 15).bitwiseAND(0x7FFFFFFF)

    words = F.regexp_extract_all(F.hex(key), F.lit(".{1,8}"), 0)
    return F.aggregate(
        words, F.lit(_MURMUR_SEED).bitwiseXOR(F.length(key)), update_hash, finalize_hash
    )

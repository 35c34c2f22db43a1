"""Encode, decode and parse UTF-8 JSON payloads."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from millrace.conventions import MESSAGE_KEYS
from millrace.schemas import STRING

# Field of a parsed struct that is set when the input is malformed or does not match the schema.
CORRUPT_RECORD_COLUMN = "_rejected_text"
STRICT_NUMBER_OPTIONS = {"allowNonNumericNumbers": False}

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Printable ASCII that needs no escaping. The JVM matches enumerated characters faster than ranges.
_PLAIN_CHARACTERS = re.escape(
    "".join(sorted(set(map(chr, range(0x20, 0x7F))) - set('"\\')))
)
_PLAIN_MEMBERS = ",".join(f'"{key}":"[{_PLAIN_CHARACTERS}]*"' for key in MESSAGE_KEYS)


def encode_json(*fields: Column | str) -> Column:
    """Serialize columns to a compact JSON object, preserving order, nulls and microseconds."""
    return F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS)


def encode_utf8(value: Column) -> Column:
    """Cast a value to a string and encode it as UTF-8 bytes."""
    return value.cast("string").cast("binary")


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8, replacing invalid sequences with U+FFFD. Never fails, unlike ``decode``."""
    return F.make_valid_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    """Check whether bytes are valid UTF-8; null for null input."""
    return F.is_valid_utf8(data.cast("string"))


def byte_length(data: Column | str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("bigint")


def digest(data: Column | str) -> Column:
    """Return a 32-byte SHA-256 to compare and shuffle instead of the value; null for null input."""
    return F.unhex(F.sha2(data, 256))


def decode_if_json_object(data: Column) -> Column:
    """Decode a payload if it looks like a JSON object, otherwise return null.

    The parser throws an exception on malformed input, which costs more than parsing valid input.
    """
    raw = data.cast("string")
    return F.when(raw.contains("}") & raw.rlike(r"\A\s*\{"), decode_utf8(data))


def is_plain_message(data: Column) -> Column:
    """Check whether a payload exactly matches the publish job's format, in unescaped ASCII.

    Most payloads do, and splitting them on quotes costs about half as much as parsing them.
    """
    return F.coalesce(
        data.cast("string").rlike(rf"\A\{{{_PLAIN_MEMBERS}\}}\z"), F.lit(False)
    )


def split_on_quotes(data: Column) -> Column:
    """Split a plain message on double quotes into tokens for :func:`get_plain_field`."""
    return F.split(data.cast("string"), '"')


def get_plain_field(tokens: Column, key: str) -> Column:
    """Extract a field from a plain message's tokens; null for keys not in ``MESSAGE_KEYS``."""
    if key not in MESSAGE_KEYS:
        return F.lit(None).cast(STRING)
    # Each field spans four tokens: leading delimiter, key, colon and value.
    return F.get(tokens, 4 * MESSAGE_KEYS.index(key) + 3)


def get_top_level_keys(data: Column) -> Column:
    """Return the top-level keys of a parseable payload in order, including duplicates."""
    parsed_keys = F.json_object_keys(decode_utf8(data))
    return F.when(is_plain_message(data), F.lit(list(MESSAGE_KEYS))).otherwise(
        parsed_keys
    )


def parse_json(text: Column, schema: StructType) -> Column:
    """Parse a JSON object with a schema into a struct that :func:`is_valid_record` can check."""
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "timeZone": "UTC",
        # NaN and Infinity are not valid JSON, so allow them only if the schema has float types.
        "allowNonNumericNumbers": _contains_float_type(schema),
    }
    return F.from_json(
        text, StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, STRING)]), options
    )


def parse_text_fields(text: Column, keys: Iterable[str]) -> Column:
    """Parse top-level fields as text: strings are unescaped, other values become compact JSON."""
    fields = [StructField(key, STRING) for key in dict.fromkeys(keys)]
    return parse_json(text, StructType(fields))


def is_valid_record(parsed: Column) -> Column:
    """Check whether :func:`parse_json` parsed a complete object that matches the schema."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def _contains_float_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_float_type(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_float_type(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_float_type(data_type.valueType)
    return isinstance(data_type, (FloatType, DoubleType))

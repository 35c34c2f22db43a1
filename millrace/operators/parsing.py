"""Extract JSON payload fields into columns of batch and streaming DataFrames."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from millrace.functions.json_shapes import mask_string_values, json_type
from millrace.functions.payloads import (
    split_on_quotes,
    is_plain_message,
    decode_if_json_object,
    parse_json,
    parse_text_fields,
    is_valid_record,
    get_plain_field,
)
from millrace.functions.times import iso_instant
from millrace.schemas import TIMESTAMP, MESSAGE_FIELDS, STRING


def with_fields(
    df: DataFrame, payload_col: str, fields: Mapping[str, str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add ``is_readable`` and one string column per entry of ``fields`` (column -> payload key).

    A payload is readable if it starts with a complete JSON object. Keys are case-sensitive, and a
    field is null if it is missing, JSON null or in an unreadable payload. No rows are dropped.
    """
    payload, is_plain, parsed, tokens = map(
        F.col, (payload_col, "_is_plain", "_parsed", "_pieces")
    )
    parse_expr = parse_text_fields(decode_if_json_object(payload), fields.values())
    df = (
        df.withColumn("_is_plain", is_plain_message(payload))
        .withColumn("_parsed", F.when(~is_plain, parse_expr))
        .withColumn("_pieces", F.when(is_plain, split_on_quotes(payload)))
    )
    is_valid = is_valid_record(parsed)
    field_exprs = {
        name: F.when(is_plain, get_plain_field(tokens, key)).when(is_valid, parsed[key])
        for name, key in fields.items()
    }
    df = with_pushdown_barrier(df, {"is_readable": is_plain | is_valid, **field_exprs})
    return df.drop("_is_plain", "_parsed", "_pieces")


def is_complete() -> Column:
    """Return whether all three message fields added by :func:`with_fields` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in MESSAGE_FIELDS))


def parse_complete_messages(json_strings: Column) -> Column:
    """Parse an array of JSON strings into structs of ``item_no`` and the message fields.

    Malformed and incomplete messages are dropped.
    """

    def to_indexed_message(item: Column, index: Column) -> Column:
        fields = {name: item[key] for name, key in MESSAGE_FIELDS.items()}
        is_valid = reduce(
            and_, (f.isNotNull() for f in fields.values()), is_valid_record(item)
        )
        aliased_fields = (field.alias(name) for name, field in fields.items())
        return F.when(is_valid, F.struct(index.alias("item_no"), *aliased_fields))

    parsed = F.transform(
        json_strings, lambda text: parse_text_fields(text, MESSAGE_FIELDS.values())
    )
    return F.array_compact(F.transform(parsed, to_indexed_message))


def with_typed_fields(
    df: DataFrame,
    payload_col: str,
    schema: StructType,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the payload with ``schema`` and add ``is_readable`` and the typed field columns.

    ``paths`` maps column names to dotted paths such as ``plan.seats``; by default, every top-level
    field becomes a column. Missing values and type mismatches become null without affecting the
    other columns.
    """
    if paths is None:
        field_paths = {name: (name,) for name in schema.names}
    else:
        field_paths = {name: tuple(path.split(".")) for name, path in paths.items()}
    field_types = {path: _type_at(schema, path) for path in field_paths.values()}
    # Read timestamps as strings, since Spark would also accept a bare date or a number.
    timestamp_paths = [path for path, kind in field_types.items() if kind == TIMESTAMP]
    read_schema = reduce(_with_string_type_at, timestamp_paths, schema)

    text = decode_if_json_object(F.col(payload_col))
    parsed = F.col("_parsed")
    masked_json = F.col("_blanked")
    is_valid = is_valid_record(parsed)

    def extract_field(path: tuple[str, ...]) -> Column:
        value = reduce(lambda struct, key: struct[key], path, parsed)
        value = F.when(
            is_valid | _last_value_matches_type(masked_json, path, field_types[path]),
            value,
        )
        return (
            iso_instant(value, allow_offset=True) if path in timestamp_paths else value
        )

    # Nearly all payloads match the schema and are parsed once. Only the rest are parsed again.
    has_type_mismatch = ~is_valid & is_valid_record(parse_text_fields(text, []))
    df = with_pushdown_barrier(df, {"_parsed": parse_json(text, read_schema)})
    df = with_pushdown_barrier(
        df, {"_blanked": F.when(has_type_mismatch, mask_string_values(text))}
    )
    field_exprs = {name: extract_field(path) for name, path in field_paths.items()}
    is_readable = is_valid | masked_json.isNotNull()
    return df.withColumns({"is_readable": is_readable, **field_exprs}).drop(
        "_parsed", "_blanked"
    )


def with_pushdown_barrier(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the expression once per reference,
    but it cannot push a filter below a generator whose output it uses. The expressions are still
    evaluated in a projection, because that is the only place they benefit from code generation.
    """
    struct_expr = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    computed_df = df.withColumn("_computed", struct_expr).drop(*exprs)
    return computed_df.select("*", F.inline(F.array("_computed"))).drop("_computed")


def _last_value_matches_type(
    masked_json: Column, path: tuple[str, ...], kind: DataType
) -> Column:
    # If a duplicate key's last value has the wrong type, Spark keeps an earlier value. The field
    # must be null instead.
    value = reduce(
        lambda text, key: parse_text_fields(text, [key])[key], path, masked_json
    )
    if isinstance(kind, (StructType, MapType)):
        return json_type(value) == "object"
    if isinstance(kind, ArrayType):
        return json_type(value) == "array"
    if isinstance(kind, BooleanType):
        return json_type(value) == "boolean"
    if isinstance(kind, IntegralType):
        return value.try_cast(kind).isNotNull()
    return value.isNotNull()


def _type_at(schema: StructType, path: tuple[str, ...]) -> DataType:
    return reduce(lambda struct, key: struct[key].dataType, path, schema)


def _with_string_type_at(kind: DataType, path: tuple[str, ...]) -> DataType:
    if not path:
        return STRING
    updated_field = StructField(
        path[0], _with_string_type_at(kind[path[0]].dataType, path[1:])
    )
    return StructType(
        [updated_field if field.name == path[0] else field for field in kind]
    )

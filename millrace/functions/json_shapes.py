"""Inspect the structure of JSON text independently of its values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.conventions import MESSAGE_KEYS
from millrace.functions.payloads import is_plain_message

# String literals accepted by the JSON reader. Possessive quantifiers keep the regex engine from
# recursing, regardless of string length.
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u\p{XDigit}{4})"""
DOUBLE_QUOTED = rf'"(?:[^"\\\x00-\x1F]++|{_ESCAPE})*+"'
_SINGLE_QUOTED = rf"'(?:[^'\\\x00-\x1F]++|{_ESCAPE})*+'"
_STRING = f"(?:{DOUBLE_QUOTED}|{_SINGLE_QUOTED})"

_TIMESTAMP_PATTERN = r'"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(Z)"'
# Masked form of an ISO 8601 timestamp string. All other strings are masked to empty.
MASKED_TIMESTAMP = "Z"
_MASKED_PLAIN_MESSAGE = "{" + ",".join(f'"{key}":""' for key in MESSAGE_KEYS) + "}"

_NODES_SCHEMA = "array<struct<path:array<string>,text:string>>"


def mask_string_values(text: Column) -> Column:
    """Strip the contents of every string value in JSON text, preserving the keys.

    Parsing a value as a string makes ``"[1]"`` and ``[1]`` indistinguishable. After masking,
    a string cannot be mistaken for another type. Masking stops at the first malformed string.
    """
    value_prefix = rf"""\G((?:[^"']++|(?<!:){_STRING}\s*+:)*+)"""
    opening_quote = r"""(?=(["']))"""
    return F.regexp_replace(
        text,
        f"{value_prefix}{opening_quote}(?:{_TIMESTAMP_PATTERN}|{_STRING})",
        "$1$2$3$2",
    )


def outline(text: Column) -> Column:
    """Mask JSON string values and replace each run of up to 18 significant digits with ``1``.

    Payloads that differ only in their values share an outline, which is parseable if and only if
    they are. This allows grouping and counting payloads before parsing them.
    """
    digits_outside_strings = rf"""\G((?:[^"'1-9]++|{_STRING})*+)\d{{1,18}}"""
    normalized = F.regexp_replace(
        mask_string_values(text), digits_outside_strings, r"$1\1"
    )
    may_have_timestamp = text.contains(f'{MASKED_TIMESTAMP}"')
    return F.when(
        is_plain_message(text) & ~may_have_timestamp, _MASKED_PLAIN_MESSAGE
    ).otherwise(normalized)


def json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from masked JSON."""
    return (
        F.when(value.isNull(), "null")
        .when(value.isin("", MASKED_TIMESTAMP), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_path(path: Column) -> Column:
    """Format a path from :func:`extract_nested_values` as a string, e.g. ``$.hops[].via``."""
    segments = F.transform(
        path, lambda key: F.coalesce(F.concat(F.lit("."), key), F.lit("[]"))
    )
    return F.concat(F.lit("$"), F.array_join(segments, ""))


def extract_nested_values(masked_json: Column) -> Column:
    """Return the distinct values at any depth of a masked JSON object as (path, text) structs.

    A path lists the keys leading to the value, with null denoting an array element.
    """

    def visit_level(state: Column, _: Column) -> Column:
        children = F.array_distinct(
            F.flatten(F.transform(state["level"], _get_child_nodes))
        )
        next_state = _build_traversal_state(
            children, F.concat(state["visited"], state["level"])
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    root = _build_node(F.array(), F.regexp_replace(masked_json, r"\A\s+", ""))
    initial_state = _build_traversal_state(
        F.array(root).cast(_NODES_SCHEMA), F.array().cast(_NODES_SCHEMA)
    )
    depth_bound = F.regexp_count(masked_json, F.lit(r"[{\[]"))
    visited = F.aggregate(
        F.sequence(F.lit(0), depth_bound), initial_state, visit_level
    )["visited"]
    return F.filter(visited, lambda node: F.size(node["path"]) > 0)


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object into (key, value) string structs, keeping the last value per key."""

    def deduplicate_keys(members: Column) -> Column:
        def is_last_occurrence(member: Column, index: Column) -> Column:
            remaining_keys = F.slice(members["key"], index + 2, F.size(members))
            return ~F.array_contains(remaining_keys, member["key"])

        has_duplicates = F.size(F.array_distinct(members["key"])) < F.size(members)
        return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
            members
        )

    # Wrap the members in a single-element array so the JSON is parsed once, not once per reference.
    members = F.map_entries(F.from_json(text, "map<string,string>"))
    return F.transform(F.array(members), deduplicate_keys)[0]


def normalize_key(key: Column) -> Column:
    """Lowercase a key and strip dashes, underscores and spaces to match common misspellings."""
    return F.translate(F.lower(key), "-_ ", "")


def _get_child_nodes(node: Column) -> Column:
    def build_child(key: Column, text: Column) -> Column:
        return _build_node(F.concat(node["path"], F.array(key)), text)

    text = node["text"]
    members = F.transform(
        parse_object_members(text), lambda m: build_child(m["key"], m["value"])
    )
    elements = F.transform(
        F.from_json(text, "array<string>"), lambda e: build_child(F.lit(None), e)
    )
    children = F.when(text.startswith("{"), members).when(
        text.startswith("["), elements
    )
    return F.coalesce(children, F.array().cast(_NODES_SCHEMA))


def _build_node(path: Column, text: Column) -> Column:
    return F.struct(path.alias("path"), text.alias("text"))


def _build_traversal_state(level: Column, visited: Column) -> Column:
    return F.struct(level.alias("level"), visited.alias("visited"))

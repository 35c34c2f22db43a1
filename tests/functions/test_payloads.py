"""Tests for payload encoding, unwrapping and JSON outlines. Malformed payloads are synthetic."""

import json
from base64 import b64encode

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import json_shapes, payloads, wrappers
from millrace.operators.parsing import with_fields
from millrace.schemas import MESSAGE, PARSED_MESSAGE
from tests.support import (
    assert_column_mapping,
    assert_rows_equal,
    collect_normalized_rows,
    make_dataframe,
)

_FIELD_STRATEGY = st.none() | st.text() | st.text("ab\"'\\{}:, ")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(_FIELD_STRATEGY, _FIELD_STRATEGY, _FIELD_STRATEGY), min_size=30)
)
def test_messages_round_trip_through_encoding_and_parsing(spark, messages):
    data_col = payloads.encode_utf8(payloads.encode_json(*MESSAGE.names)).alias("data")
    encoded_df = make_dataframe(spark, MESSAGE, messages).select(data_col)
    assert [
        tuple(json.loads(payload).values())
        for (payload,) in collect_normalized_rows(encoded_df)
    ] == messages
    assert_rows_equal(
        with_fields(encoded_df, "data").select(*PARSED_MESSAGE.names), messages
    )


def test_decode_utf8_emits_one_replacement_char_per_invalid_sequence(spark):
    samples = [
        b"",
        b"a\xffb",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xef\xbb\xbf\x00",
    ]
    cases = {data: data.decode(errors="replace") for data in samples}
    assert_column_mapping(spark, payloads.decode_utf8, "binary", cases | {None: None})


def test_unwrap_decodes_nested_encodings_in_any_order(spark):
    def encode_base64(text: str) -> str:
        return b64encode(text.encode()).decode()

    payload = '{"name":"é"}'
    nested = payload
    for _ in range(12):
        nested = encode_base64(nested)
    wrapped = [
        f"\ufeff\ufeff{payload}",
        json.dumps(encode_base64("\ufeff" + json.dumps(payload))),
        nested,
    ]
    passthrough = [None, "", payload, "////", "e30", '"a" "b"', "'quoted'"]
    cases = dict.fromkeys(wrapped, payload) | {text: text for text in passthrough}
    assert_column_mapping(spark, wrappers.unwrap, "string", cases)


def test_payload_items_extracts_only_objects_from_well_formed_json(spark):
    cases = {
        '[{"a":1}, "{}", null, [{}], {}]': ('{"a":1}', None, None, None, "{}"),
        '{"a":1}': ('{"a":1}',),
        "[]": (),
        "[{}": None,
        "[{}] trailing": None,
    }
    assert_column_mapping(spark, wrappers.payload_items, "string", cases)


def test_outline_preserves_keys_and_types_and_masks_values(spark):
    cases = {
        '{"name":"a","eventId":"b","ingestionTs":"c"}': '{"name":"","eventId":"","ingestionTs":""}',
        '{"name":"a","eventId":"b","ingestionTs":"2023-10-25T12:00:00Z"}': (
            '{"name":"","eventId":"","ingestionTs":"Z"}'
        ),
        '{"k2" : "a\\":", "n":[725, -3.25, true]}': '{"k2" : "", "n":[1, -1.1, true]}',
        "{'k':'say \"hi\"'}": "{'k':''}",
    }
    assert_column_mapping(spark, json_shapes.outline, "string", cases)


def test_extract_nested_values_handles_deep_nesting_and_long_strings(spark):
    depth = 40
    text = (
        '{"long":"'
        + "x\\n" * 50_000
        + '","a":'
        + '[{"a":' * depth
        + "0"
        + "}]" * depth
        + "}"
    )
    values = json_shapes.extract_nested_values(json_shapes.outline(F.col("text")))
    values_df = make_dataframe(spark, "text string", [(text,)]).select(F.inline(values))
    types_df = values_df.select(
        json_shapes.json_path(values_df.path), json_shapes.json_type(values_df.text)
    )
    types_by_path = dict(collect_normalized_rows(types_df))
    assert len(types_by_path) == 2 * depth + 2
    assert types_by_path["$.long"] == "string"
    assert types_by_path["$.a" + "[].a" * depth] == "number"

"""Tests for extracting payload fields into columns. The malformed payloads are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace.functions.payloads import is_plain_message
from millrace.operators.parsing import with_fields, with_typed_fields
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    collect_normalized_rows,
    make_dataframe,
)

_VALID_PAYLOADS = {
    b'{"name":"a","eventId":"e","ingestionTs":"t"}': ("a", "e", "t"),
    b'{"name":"","eventId":"it\'s","ingestionTs":"{:,}"}': ("", "it's", "{:,}"),
    b' \n{"ingestionTs": "t", "name": "a", "x": 1}': ("a", None, "t"),
    b'{"name":"a","eventid":"e","ingestionTs":"t"}': ("a", None, "t"),
    b'{"name":12,"eventId":true,"ingestionTs":1.50}': ("12", "true", "1.5"),
    b'{"name":{"k": 1},"eventId":[1, 2],"ingestionTs":null}': (
        '{"k":1}',
        "[1,2]",
        None,
    ),
    b'{"name":"a\\"\\u00e9\\n","eventId":"e","ingestionTs":"t"}': ('a"é\n', "e", "t"),
    b'{"name":"F\xe4st","eventId":"e","ingestionTs":"t"}': ("F\ufffdst", "e", "t"),
    b'{"name":"a","eventId":"e","ingestionTs":"t","name":"b"}': ("b", "e", "t"),
    b'{"name":"a","name":null}': (None, None, None),
    b"{'name':'a'}": ("a", None, None),
    b'{"name":"a"} and more': ("a", None, None),
    b'{"inner":{"name":"a"}}': (None, None, None),
    b'{"name":"a","_rejected_text":"b"}': ("a", None, None),
    b"{}": (None, None, None),
}
_INVALID_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"12",
        b'"text"',
        b"not json",
        b'[{"name":"a"}]',
        b"[]",
    ),
    *(
        b'{"name":"a","eventId":',
        b'{"name":"a",}',
        b'\xef\xbb\xbf{"name":"a"}',
        b'{"name":NaN}',
    ),
    b'{"name":"a\n","eventId":"e","ingestionTs":"t"}',
]


def test_extracts_fields_from_edge_case_payloads(spark):
    expected = [(data, True, *fields) for data, fields in _VALID_PAYLOADS.items()]
    expected += [(data, False, None, None, None) for data in _INVALID_PAYLOADS]
    input_df = make_dataframe(spark, "data binary", (row[:1] for row in expected))
    assert_rows_equal(with_fields(input_df, "data"), expected)


def test_plain_message_fast_path_matches_json_parser(spark):
    base_payload = b'{"name":"n","eventId":"e","ingestionTs":"t"}'
    mutated_payloads = [
        base_payload[:index] + bytes([byte]) + base_payload[index + 1 :]
        for index in range(len(base_payload) + 1)
        for byte in range(256)
    ]
    input_df = make_dataframe(spark, "data binary", zip(mutated_payloads))
    padded_df = input_df.select(F.concat(F.lit(b" "), "data").alias("data"))
    is_plain = is_plain_message(F.col("data"))
    assert (
        input_df.filter(is_plain).count() > 250 and padded_df.filter(is_plain).isEmpty()
    )

    fields = {"a": "ingestionTs", "b": "name", "c": "eventId", "d": "nane"}
    fast_path_df, parsed_df = (
        with_fields(df, "data", fields).drop("data") for df in (input_df, padded_df)
    )
    assert collect_normalized_rows(fast_path_df) == collect_normalized_rows(parsed_df)


def test_type_mismatch_does_not_affect_other_columns(spark):
    schema = DataType.fromDDL(
        "id bigint, at timestamp, plan struct<tier:string,seats:bigint>"
    )
    paths = {"id": "id", "at": "at", "tier": "plan.tier", "seats": "plan.seats"}
    expected = [
        (
            '{"id":1,"at":"2023-10-25T14:00:00+02:00","plan":{"seats":2}}',
            True,
            1,
            BASE_TIME,
            None,
            2,
        ),
        ('{"id":"1","plan":{"seats":2.0,"tier":"a"}}', True, None, None, "a", None),
        ('{"plan":[],"at":"2023-10-25","id":3}', True, 3, None, None, None),
        ('{"id":9223372036854775808,"at":1698235200}', True, None, None, None, None),
        ('{"id":1,"id":"two"}', True, None, None, None, None),
        ('{"id":1,"plan":', False, None, None, None, None),
        (None, False, None, None, None, None),
    ]
    input_df = make_dataframe(spark, "data string", (row[:1] for row in expected))
    assert_rows_equal(with_typed_fields(input_df, "data", schema, paths), expected)

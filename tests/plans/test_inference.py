"""Tests for payload schema inference. The users and malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from millrace.plans.inference import describe_inferred, load_inferred
from millrace.schemas import TOPIC_RECORD
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    make_topic_record,
    make_dataframe,
)


@pytest.fixture
def load(spark, tmp_path):
    def load_topics(payloads_by_topic: dict[str, list], **options):
        records = [
            (
                make_topic_record(offset, topic=topic, value=json.dumps(value).encode())
                if isinstance(value, dict)
                else make_topic_record(offset, topic=topic, value=value)
            )
            for topic, values in payloads_by_topic.items()
            for offset, value in enumerate(values)
        ]
        return load_inferred(
            make_dataframe(spark, TOPIC_RECORD, records), str(tmp_path), **options
        )

    return load_topics


def create_topic_table(spark, table_groups, topic):
    (topic_df,) = (
        df for tables in table_groups if not (df := tables.read(spark, topic)).isEmpty()
    )
    return topic_df


def test_infers_typed_nested_schema_per_topic(spark, load):
    user = {
        "id": 1,
        "at": "2023-10-25T12:00:00Z",
        "plan": {"paid": True, "hops": [{"cost": 1}]},
    }
    other_user = {"id": 2, "big": 10**20, "plan": {"hops": [{"cost": 0.5}, None]}}
    table_groups = load(
        {"users": [user, other_user], "Users": [{"id": "a"}, {"id": 1}]}
    )
    schema_summary_df = describe_inferred(spark, table_groups)
    assert_rows_equal(
        schema_summary_df.select("topic", "column_path", "data_type", "n_filled"),
        [
            ("users", "payload.id", "bigint", 2),
            ("users", "payload.at", "timestamp", 1),
            ("users", "payload.big", "decimal(38,0)", 1),
            ("users", "payload.plan.paid", "boolean", 1),
            ("users", "payload.plan.hops", "array<struct<cost:double>>", 2),
            ("Users", "payload.id", "string", 2),
        ],
    )
    users_df = create_topic_table(spark, table_groups, "users")
    assert_rows_equal(
        users_df.select(
            "payload.at", "payload.big", "payload.plan.hops.cost", "rescued_bytes"
        ),
        [(BASE_TIME, None, (1.0,), None), (None, Decimal(10**20), (0.5, None), None)],
    )


def test_rare_types_widen_schema_without_data_loss(spark, load):
    payloads = [{"v": 1, "n": 1}] * 96 + [{"v": 1.5, "n": "many"}] * 4
    invalid_payloads = [b"not json", b"[1]"]
    (tables,) = load({"t": [*payloads, *invalid_payloads, None]})
    typed_rows = [(1.0, 1, "1", None)] * 96 + [(1.5, None, "many", None)] * 4
    rescued_rows = [
        (None, None, None, payload) for payload in [*invalid_payloads, None]
    ]
    actual_df = tables.read(spark).select(
        "payload.v", "payload.n", "payload.n_text", "rescued_bytes"
    )
    assert_rows_equal(actual_df, typed_rows + rescued_rows)


def test_mixed_type_fields_preserve_types_nesting_and_values(spark, load):
    base_payload = {"plan": {"hops": [{"cost": 1}]}, "plan_text": True}
    mismatched_payloads = [{"plan": "free"}, {"plan": {"hops": [{"cost": [2]}]}}]
    (tables,) = load({"t": [base_payload, base_payload, *mismatched_payloads]})
    plans_df = tables.read(spark).filter("rescued_bytes IS NULL").select("payload.*")
    assert_rows_equal(
        plans_df.select(
            "plan.hops.cost", "plan.hops.cost_text", "plan_text", "plan_text_"
        ),
        [((1,), ("1",), True, '{"hops":[{"cost":1}]}')] * 2
        + [
            (None, None, None, "free"),
            ((None,), ("[2]",), None, '{"hops":[{"cost":[2]}]}'),
        ],
    )


def test_edge_case_json_keys_map_to_distinct_columns(spark, load):
    (tables,) = load({"t": [{"id": 1, "ID": 2, "": 3, "a.b `c`": 4, "empty": {}}]})
    assert sorted(map(str, tables.read(spark).first().payload)) == [
        "1",
        "2",
        "3",
        "4",
        "{}",
    ]


def test_loads_wide_and_empty_schemas_without_data_loss(spark, load):
    table_groups = load(
        {"wide": [{f"key{n}": n} for n in range(600)], "binary": [b"\xff"], "": [None]}
    )
    wide_df = create_topic_table(spark, table_groups, "wide")
    assert len(wide_df.schema["payload"].dataType) == 600
    assert wide_df.filter("rescued_bytes IS NULL").count() == 600
    assert_rows_equal(
        create_topic_table(spark, table_groups, "binary").select("rescued_bytes"),
        [(b"\xff",)],
    )
    assert_rows_equal(
        create_topic_table(spark, table_groups, "").select("topic"), [("",)]
    )


def test_exceeding_field_limit_fails_before_any_write(load, tmp_path):
    with pytest.raises(ValueError, match="topic t has 3 fields"):
        load({"t": [{"a": 1, "b": 2, "c": 3}], "u": [{"a": 1}]}, max_fields=2)
    assert not any(tmp_path.iterdir())


def test_topics_with_same_schema_share_one_write(spark, load):
    (tables,) = load({f"t{n}": [{"id": n}] for n in range(200)})
    assert describe_inferred(spark, [tables]).count() == tables.n_topics == 200
    assert_rows_equal(
        spark.read.parquet(f"{tables.path}/folder=t7").select("payload.id"), [(7,)]
    )

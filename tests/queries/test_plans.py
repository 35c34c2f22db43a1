"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from millrace.operators.records import (
    MessageFormat,
    RowFormat,
    to_envelopes,
    to_published_records,
)
from millrace.queries.expected import expected_sql
from millrace.queries.loading import appending, merging
from millrace.queries.monitors import live
from millrace.queries.reports import content, delivery, log
from millrace.queries.upkeep import tables
from millrace.queries.workspace import Workspace
from tests.support import assert_matches_sql, get_physical_plan


def test_publish_relay_and_ingest_avoid_shuffles_and_python_udfs(spark, made_up_dir):
    workspace = Workspace(spark, made_up_dir)
    published_df = to_published_records(
        MessageFormat().messages(workspace.read("outbox")), "t", "name"
    )
    relayed_df = to_envelopes(workspace.read("topic_records"))
    ingested_df = RowFormat().rows(workspace.read("envelopes"))
    for df in (published_df, relayed_df, ingested_df):
        assert not re.search("Exchange|Python|Arrow", get_physical_plan(df))
    assert "ReadSchema: struct<created_at:timestamp>" in get_physical_plan(published_df)
    assert "ReadSchema: struct<record_data:binary>" in get_physical_plan(ingested_df)


@pytest.mark.parametrize(
    "query",
    [
        content.identifier_conflicts,
        content.producer_clock_offsets,
        content.payload_quality_daily,
    ],
)
def test_payload_is_parsed_only_once(spark, made_up_dir, query):
    plan = get_physical_plan(query(spark, made_up_dir))
    assert plan.count("from_json(") == plan.count("split(") == 1


@pytest.mark.parametrize(
    "query",
    [log.offset_gaps, log.lateness_profile, log.batch_counts, delivery.relay_backlog],
)
def test_offset_and_timing_reports_prune_payload_columns(spark, made_up_dir, query):
    assert not re.search(
        "value_bytes|record_data", get_physical_plan(query(spark, made_up_dir))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        appending.ingest_routed_topics,
        appending.ingest_from_committed_offsets,
        merging.ingest_two_transports,
        live.stream_delivery_timeouts,
        tables.archive_expired_records,
        delivery.reconcile_relay,
        delivery.verify_loaded_values,
        content.sample_payloads,
        content.suspected_duplicate_groups,
    ],
)
def test_results_match_with_broadcast_disabled(spark, made_up_dir, query):
    assert_matches_sql(query(spark, made_up_dir), expected_sql(query), made_up_dir)

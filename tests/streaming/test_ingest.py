import logging

import pytest
from pyspark.errors import StreamingQueryException

from millrace.operators.records import RowFormat
from millrace.plans.warehouse import WarehouseByLoadDay
from millrace.schemas import ENVELOPE, LONG, STRING, columns
from millrace.sources.tables import ParquetTable
from millrace.streaming import ingest
from tests.support import (
    BASE_TIME,
    FileStreamInput,
    assert_rows_equal,
    envelope,
    failing,
    payload,
    collect_normalized_rows,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "inbox", ENVELOPE)


@pytest.fixture
def target(new_table):
    return new_table(ingest.WarehouseTable).create()


def test_each_batch_logs_row_count_and_has_single_load_timestamp(
    inbox, target, schedule, caplog
):
    caplog.set_level(logging.INFO, "millrace")
    for n_records in (3, 2):
        for _ in range(n_records - 1):
            inbox.add(envelope("1"))
        inbox.add(envelope("2", b"not json"))
        ingest.ingest(inbox.stream(), target, schedule).awaitTermination()
    assert caplog.messages == ["batch 0: loaded 3 records", "batch 1: loaded 2 records"]
    assert_rows_equal(
        target.read().groupBy("load_ts").count().select("count"), [(3,), (2,)]
    )


def test_columns_are_resolved_by_position_not_by_name(inbox, new_table, schedule):
    schema = columns(load_ts=STRING, record_ts=STRING, b=STRING, a=STRING)
    target = new_table(ParquetTable, schema=schema).create()
    inbox.add(envelope("1", payload("name", "event", "stamp")))
    ingest.ingest(
        inbox.stream(), target, schedule, RowFormat(load_ts="now")
    ).awaitTermination()
    assert_rows_equal(target.read(), [("name", "event", "stamp", "now")])


def test_ingests_into_table_partitioned_by_load_day(inbox, new_table, schedule):
    target = new_table(WarehouseByLoadDay).create()
    inbox.add(envelope("1"))
    row_format = RowFormat(publish_batch_seconds=10)
    ingest.ingest(inbox.stream(), target, schedule, row_format).awaitTermination()
    assert_rows_equal(
        target.read(), [(BASE_TIME.date(), "n", "e", "t", "2023-10-25 12:00:10.000")]
    )


def test_rejects_missing_target_table(inbox, new_table, schedule):
    with pytest.raises(FileNotFoundError):
        ingest.ingest(inbox.stream(), new_table(ingest.WarehouseTable), schedule)


@pytest.mark.parametrize("kinds", [[STRING] * 3, [STRING] * 5, [STRING] * 3 + [LONG]])
def test_rejects_target_without_exactly_four_string_columns(
    inbox, new_table, schedule, kinds
):
    target = new_table(
        ParquetTable, schema=columns(**dict(zip("abcde", kinds)))
    ).create()
    with pytest.raises(ValueError, match="do not fit"):
        ingest.ingest(inbox.stream(), target, schedule)


def test_empty_batch_writes_no_data_files(inbox, target, schedule):
    files_before = target.storage.data_files()
    inbox.add()
    ingest.ingest(inbox.stream(), target, schedule).awaitTermination()
    assert target.storage.data_files() == files_before


def test_write_error_fails_job_without_data_loss(inbox, target, schedule):
    inbox.add(envelope("1"))
    with failing(target, "append"), pytest.raises(StreamingQueryException):
        ingest.ingest(inbox.stream(), target, schedule).awaitTermination()
    ingest.ingest(inbox.stream(), target, schedule).awaitTermination()
    assert target.read().count() == 1


@pytest.mark.parametrize("victim", ["target", "ledger"])
def test_replayed_batch_keeps_original_load_timestamp(
    inbox, new_table, schedule, victim
):
    tables = {
        "target": new_table(ingest.BatchedMessageTable),
        "ledger": new_table(ingest.Ledger),
    }
    inbox.add(envelope("1"), envelope("1"))
    with failing(tables[victim], "append"), pytest.raises(StreamingQueryException):
        ingest.ingest_with_ledger(
            inbox.stream(), **tables, schedule=schedule
        ).awaitTermination()
    restart_ts = RowFormat().stamp(inbox.read()).first().load_ts

    ingest.ingest_with_ledger(
        inbox.stream(), **tables, schedule=schedule
    ).awaitTermination()
    (first_load_ts,), (second_load_ts,) = collect_normalized_rows(
        tables["target"].read().select("load_ts")
    )
    assert first_load_ts == second_load_ts < restart_ts
    assert_rows_equal(tables["ledger"].read(), [(0, 2)])

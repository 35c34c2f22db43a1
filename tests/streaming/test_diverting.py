"""Tests for routing on-time and late log records to separate tables."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.times import HOUR, MINUTE
from millrace.operators.ordered import BLOCK_BITS
from millrace.schemas import TOPIC_RECORD
from millrace.streaming.routing import (
    HighMarks,
    LatenessSplitTables,
    divert_late_records,
)
from tests.support import (
    BASE_TIME,
    FileStreamInput,
    make_timestamp,
    assert_rows_equal,
    failing,
    get_physical_plan,
    make_topic_record,
)


@pytest.fixture
def tables(new_table):
    return new_table(LatenessSplitTables)


@pytest.fixture
def marks(new_table):
    return new_table(HighMarks)


@pytest.fixture
def divert(spark, tmp_path, tables, marks, schedule):
    """Return a function that adds records as one batch and restarts the job to process it."""
    log = FileStreamInput(spark, tmp_path / "log", TOPIC_RECORD)

    def run_batch(*records):
        log.add(*records)
        divert_late_records(log.stream(), tables, marks, schedule).awaitTermination()

    return run_batch


def test_append_scans_batch_once_and_watermark_merge_does_not_rescan(
    divert, tables, marks, monkeypatch
):
    scan_counts = {}

    def count_scans(table, method_name):
        original_write = getattr(table, method_name)

        def count_and_write(df, batch):
            scan_counts[method_name] = get_physical_plan(df).count("InMemoryTableScan")
            return original_write(df, batch)

        monkeypatch.setattr(table, method_name, count_and_write)

    count_scans(tables, "append")
    count_scans(marks, "merge")
    divert(make_topic_record(1, HOUR), make_topic_record(2))
    assert scan_counts == {"append": 1, "merge": 0}


def test_watermarks_propagate_across_blocks_and_batches_with_nulls_and_duplicates(
    divert, tables, marks
):
    block_size = 2**BLOCK_BITS
    watermark = make_timestamp(HOUR)
    first_record = make_topic_record(1, HOUR)
    null_ts_record = (*make_topic_record(block_size)[:-1], None)
    duplicate = make_topic_record(3 * block_size, key=None, value=None)
    boundary_record = make_topic_record(4 * block_size, 50 * MINUTE)
    null_topic_records = [
        make_topic_record(n, seconds, topic=None, partition=None)
        for n, seconds in [(1, HOUR), (2, 0)]
    ]
    other_partition_record = make_topic_record(5 * block_size, partition=1)

    divert(duplicate, null_ts_record, first_record, duplicate, null_topic_records[0])
    divert()
    divert(boundary_record, null_topic_records[1], other_partition_record)

    assert_rows_equal(
        tables.table("late").read(),
        [(*row, watermark) for row in (duplicate, duplicate, null_topic_records[1])],
    )
    rows_without_watermark = [
        (*row, None)
        for row in (first_record, null_topic_records[0], other_partition_record)
    ]
    assert_rows_equal(
        tables.table("main").read(),
        [
            *rows_without_watermark,
            (*null_ts_record, watermark),
            (*boundary_record, watermark),
        ],
    )
    assert_rows_equal(
        marks.read(),
        [("t", 0, watermark), ("t", 1, BASE_TIME), (None, None, watermark)],
    )


def test_batch_summary_is_cleaned_up_on_failure_and_success(divert, tables, marks):
    with failing(tables, "append"), pytest.raises(StreamingQueryException):
        divert(make_topic_record(1, HOUR))
    divert(make_topic_record(2))
    assert_rows_equal(
        tables.table("late").read(), [(*make_topic_record(2), make_timestamp(HOUR))]
    )
    assert all(
        file.match("write_id=*/*") for file in Path(marks.path).rglob("*.parquet")
    )

"""Erasing deleted users, who are made up for the tests."""

import shutil

import pytest

from millrace.functions.times import DAY
from millrace.plans.erasure import (
    ErasureIncompleteError,
    ErasureReceipts,
    erase_deleted_users,
)
from millrace.plans.log_upkeep import LogByDay, LogByTopic
from millrace.schemas import TOPIC_RECORD
from tests.support import (
    BASE_TIME,
    InjectedFailure,
    assert_rows_equal,
    failing,
    make_topic_record,
    make_dataframe,
)

ERASED_RECORDS = [
    make_topic_record(1, -DAY, b"user-1"),
    make_topic_record(2, -1, b"user-1", b"not json", partition=5),
    make_topic_record(3, -1, None, b'{"id":1}'),
    make_topic_record(9, 0, b"user-1", b""),
    make_topic_record(4, -1, b""),
]
RETAINED_RECORDS = [
    make_topic_record(5, -2, b"user-1", None),
    make_topic_record(6, 0, b"user-1", None, partition=1),
    make_topic_record(7, 0, b"user-1", partition=1),
    make_topic_record(8, 0, b"", None),
    make_topic_record(10, -1, None, b'{"id":null}'),
    make_topic_record(11, 1, None, None),
    make_topic_record(12, -1, b"user-2"),
    make_topic_record(13, 1, b"user-2", b""),
    make_topic_record(14, -1, b"user-1", topic="other"),
]
EXPECTED_RECEIPTS = [(b"user-1", BASE_TIME, 4), (b"", BASE_TIME, 1)]


@pytest.fixture(params=[LogByTopic, LogByDay])
def log(request, spark, new_table):
    log = new_table(request.param)
    log.append(make_dataframe(spark, TOPIC_RECORD, ERASED_RECORDS + RETAINED_RECORDS))
    return log


def assert_erased_records_purged(spark, log):
    stored_df = spark.read.parquet(log.path, recursiveFileLookup=True)
    assert_rows_equal(
        stored_df.select("log_offset").distinct(),
        [(record[2],) for record in RETAINED_RECORDS],
    )


def test_erasure_purges_all_versions_and_preserves_other_topics(spark, log, new_table):
    receipts = new_table(ErasureReceipts)
    log.replace(log.folders(), log.read())
    other_topic_folders = log.of_topic("other", log.folders())
    with failing(log.storage, "create_text"), pytest.raises(InjectedFailure):
        erase_deleted_users(log, receipts, "t")
    assert log.read().count() == len(ERASED_RECORDS + RETAINED_RECORDS)

    for _ in range(2):
        erase_deleted_users(log, receipts, "t")
    assert_rows_equal(log.read().select(TOPIC_RECORD.names), RETAINED_RECORDS)
    assert_rows_equal(receipts.read(), EXPECTED_RECEIPTS)
    assert_erased_records_purged(spark, log)
    assert log.of_topic("other", log.folders()) == other_topic_folders


def test_folders_from_previous_run_are_reported_but_not_deleted(spark, log, new_table):
    reopened_log = type(log)(spark, log.path)
    receipts = new_table(ErasureReceipts)
    for _ in range(2):
        with pytest.raises(ErasureIncompleteError) as exc_info:
            erase_deleted_users(reopened_log, receipts, "t")
    assert_rows_equal(reopened_log.read().select(TOPIC_RECORD.names), RETAINED_RECORDS)

    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    erase_deleted_users(reopened_log, receipts, "t")
    assert_rows_equal(receipts.read(), EXPECTED_RECEIPTS)
    assert_erased_records_purged(spark, log)

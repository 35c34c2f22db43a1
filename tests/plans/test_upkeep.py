"""Idempotency and failure recovery tests for jobs that rewrite or append to tables."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from millrace.functions.times import DAY, HOUR
from millrace.plans import loads, log_upkeep, reconciliation, recovery, warehouse
from millrace.schemas import ENVELOPE, INPUT_TABLES, TOPIC_RECORD, WAREHOUSE_ROW
from millrace.sources.transport import SubscriptionFolder
from millrace.streaming.ingest import RejectTable, WarehouseTable
from tests.support import (
    BASE_TIME,
    InjectedFailure,
    make_timestamp,
    assert_rows_equal,
    envelope,
    failing,
    payload,
    make_topic_record,
    collect_normalized_rows,
    make_dataframe,
)


@pytest.fixture
def routes(spark):
    return make_dataframe(spark, INPUT_TABLES["topic_routes"], [("t", "main", True, 1)])


def make_message_name(day_offset: int) -> str:
    return f"FastMessage_{round(make_timestamp(day_offset * DAY).timestamp() * 1000)}"


def test_reload_overwrites_or_clears_only_partitions_in_date_range(spark, new_table):
    target = new_table(warehouse.WarehouseByEventDay)
    names = [
        make_message_name(-1),
        make_message_name(0),
        make_message_name(1),
        "no time",
    ]
    target.append(
        make_dataframe(
            spark, WAREHOUSE_ROW, [(name, "e", "t", "old") for name in names]
        )
    )
    unaffected_folders = {
        f
        for f in target.folders()
        if f.partition_value("event_day") in ("2023-10-24", None)
    }
    envelopes = [
        envelope(str(day), payload(make_message_name(day))) for day in (-1, 0, 0)
    ]
    envelopes_df = make_dataframe(spark, ENVELOPE, envelopes)
    for _ in range(2):
        warehouse.reload_days(
            envelopes_df, target, date(2023, 10, 25), date(2023, 10, 26), "new"
        )
    expected = [
        (make_message_name(-1), "old"),
        (make_message_name(0), "new"),
        ("no time", "old"),
    ]
    assert_rows_equal(target.read().select("record_name", "load_ts"), expected)
    assert len(unaffected_folders) == 2 and unaffected_folders < set(target.folders())


def test_compaction_scales_file_count_with_partition_size(spark, new_table):
    target = new_table(warehouse.WarehouseByLoadDay)
    load_ts = F.expr(
        "CASE id % 500 WHEN 0 THEN '' WHEN 1 THEN '2023-10-24 08:00:00' END"
    )
    input_df = spark.range(12_000, numPartitions=6).select(
        *(
            F.md5(F.col("id").cast("string")).alias(name)
            for name in WAREHOUSE_ROW.names[:3]
        ),
        F.coalesce(load_ts, F.lit("2023-10-25 08:00:00")).alias("load_ts"),
    )
    target.replace([], input_df, keep_layout=True)
    original_rows = collect_normalized_rows(target.read())
    original_folders = target.folders()
    target_file_bytes = math.ceil(
        max(folder.n_bytes for folder in original_folders) / 2.5
    )

    with failing(target.storage, "create_text"), pytest.raises(InjectedFailure):
        warehouse.compact_files(target, target_file_bytes)
    assert target.folders() == original_folders

    warehouse.compact_files(target, target_file_bytes)
    compacted_folders = target.folders()
    n_files = {
        folder.partition_value("load_day"): folder.n_files
        for folder in compacted_folders
    }
    assert n_files == {None: 1, "2023-10-24": 1, "2023-10-25": 3}
    assert_rows_equal(target.read(), original_rows)

    warehouse.compact_files(target, target_file_bytes)
    assert target.folders() == compacted_folders


def test_repeated_deduplication_preserves_counts(spark, new_table):
    target = new_table(warehouse.CountedWarehouse)
    duplicate_rows = [("n", "e", "t", load_ts, 1) for load_ts in ("b", None, "a")]
    missing_id_rows = [("n", "null", "t", "a", 1)] * 2
    target.append(
        make_dataframe(spark, target.schema, duplicate_rows + missing_id_rows)
    )
    for _ in range(2):
        warehouse.dedupe_warehouse(target)
    assert_rows_equal(target.read(), [("n", "e", "t", "a", 3), *missing_id_rows])


def test_in_place_log_compaction_is_idempotent(spark, new_table):
    retained = [
        make_topic_record(2, seconds=-9, value=b""),
        make_topic_record(3, key=None, value=None),
        make_topic_record(0, topic=""),
    ]
    dropped = [
        make_topic_record(1),
        make_topic_record(4, key=b"gone"),
        make_topic_record(5, key=b"gone", value=None),
    ]
    log = new_table(log_upkeep.LogByTopic)
    log.append(make_dataframe(spark, TOPIC_RECORD, retained + dropped))
    for _ in range(2):
        log_upkeep.compact_topics(log)
        assert_rows_equal(log.read(), retained)


@pytest.mark.parametrize("victim", ["archive", "live"])
def test_interrupted_retention_recovers_without_data_loss_or_duplicates(
    spark, new_table, routes, victim
):
    expired = [make_topic_record(1, -HOUR - 1), make_topic_record(2, -2 * DAY)]
    unexpired = [make_topic_record(3, -HOUR)]
    tables = {name: new_table(log_upkeep.LogByDay) for name in ("live", "archive")}
    live, archive = tables.values()
    live.append(make_dataframe(spark, TOPIC_RECORD, expired + unexpired))
    with failing(tables[victim].storage, "create_text"), pytest.raises(InjectedFailure):
        log_upkeep.apply_retention(live, archive, routes, BASE_TIME)
    assert live.read().count() == 3
    for _ in range(2):
        log_upkeep.apply_retention(live, archive, routes, BASE_TIME)
    assert_rows_equal(archive.read().drop("sent_day"), expired)
    assert_rows_equal(live.read().drop("sent_day"), unexpired)


def test_retention_rewrites_only_folders_with_expired_records(spark, new_table, routes):
    live = new_table(log_upkeep.LogByDay)
    archive = new_table(log_upkeep.LogByDay)
    unexpired = [
        make_topic_record(1),
        make_topic_record(2, DAY),
        make_topic_record(3, -9 * DAY, topic="without route"),
    ]
    live.append(make_dataframe(spark, TOPIC_RECORD, unexpired))
    unaffected_folders = live.folders()
    live.append(
        make_dataframe(
            spark,
            TOPIC_RECORD,
            [
                make_topic_record(4, -2 * HOUR),
                make_topic_record(5),
                make_topic_record(6, -DAY),
            ],
        )
    )

    log_upkeep.apply_retention(live, archive, routes, BASE_TIME)
    assert live.folders()[:-1] == unaffected_folders
    assert_rows_equal(archive.read().select("log_offset"), zip([4, 6]))
    files_before_rerun = live.storage.data_files(), archive.storage.data_files()
    log_upkeep.apply_retention(live, archive, routes, BASE_TIME)
    assert (
        live.storage.data_files(),
        archive.storage.data_files(),
    ) == files_before_rerun


@pytest.mark.parametrize("job", ["compaction", "retention"])
def test_maintenance_preserves_concurrent_appends(
    spark, new_table, routes, monkeypatch, job
):
    log = new_table(log_upkeep.LogByDay)
    archive = new_table(log_upkeep.LogByDay)
    log.append(
        make_dataframe(
            spark, TOPIC_RECORD, [make_topic_record(0, -2 * HOUR), make_topic_record(1)]
        )
    )
    original_read = log.read

    def read_with_concurrent_append(folders):
        snapshot_df = original_read(folders)
        log.append(make_dataframe(spark, TOPIC_RECORD, [make_topic_record(2)]))
        return snapshot_df

    monkeypatch.setattr(log, "read", read_with_concurrent_append)
    if job == "compaction":
        log_upkeep.compact_topics(log)
    else:
        log_upkeep.apply_retention(log, archive, routes, BASE_TIME)
    assert_rows_equal(original_read().select("log_offset"), [(1,), (2,)])


def test_migration_raises_on_rerun(spark, new_table):
    target = new_table(warehouse.TypedWarehouse)
    input_df = make_dataframe(spark, WAREHOUSE_ROW, [("n", "e", "t", None)])
    warehouse.migrate_to_typed(input_df, target)
    with pytest.raises(FileExistsError):
        warehouse.migrate_to_typed(input_df, target)
    assert target.read().count() == 1


def test_lost_records_are_republished_once(spark, new_table, routes):
    records_df = make_dataframe(
        spark,
        TOPIC_RECORD,
        [make_topic_record(1, -1), make_topic_record(2, -1), make_topic_record(3)],
    )
    subscription = new_table(SubscriptionFolder)
    subscription.append(make_dataframe(spark, ENVELOPE, [envelope("a", offset=1)]))
    for expected in (["t-0-2"], []):
        republished_df = reconciliation.republish_lost_records(
            records_df, routes, subscription, BASE_TIME
        )
        assert_rows_equal(republished_df.select("message_id"), zip(expected))
    assert_rows_equal(subscription.read().select("origin_offset"), [(1,), (2,)])


def test_new_events_are_inserted_once(spark, new_table):
    target = new_table(WarehouseTable)
    envelopes_df = make_dataframe(
        spark, ENVELOPE, [envelope("1", payload("late"), 5), envelope("2")]
    )
    for load_ts in ("first", "second"):
        loads.insert_new_events(envelopes_df, target, load_ts)
    assert_rows_equal(target.read(), [("n", "e", "t", "first")])


def test_rejects_are_recovered_once(spark, new_table):
    # These payloads are intentionally malformed.
    malformed_payloads = [
        b"[%s,%s]" % (payload(), payload()),
        b"hopeless!",
        payload().replace(b"Id", b"_id"),
    ]
    envelopes_df = make_dataframe(
        spark, ENVELOPE, map(envelope, "abcabc", malformed_payloads * 2)
    )
    table_classes = recovery.RecoveredTable, RejectTable, recovery.RepairedTable
    recovered, rejects, repaired = tables = [
        new_table(table_class) for table_class in table_classes
    ]
    for _ in range(2):
        recovery.redrive_rejects(envelopes_df, recovered, rejects)
        recovery.mend_incomplete_messages(envelopes_df, repaired)
    message_counts = [
        Counter(row[0] for row in collect_normalized_rows(table.read()))
        for table in tables
    ]
    assert message_counts == [{"a": 2}, {"b": 1}, {"c": 1}]


def test_backfill_returns_row_count_and_fails_on_corrupt_archive(
    spark, new_table, tmp_path
):
    archive_dir = tmp_path / "archive"
    target = new_table(WarehouseTable)
    envelopes_df = make_dataframe(
        spark, ENVELOPE, [envelope("1"), envelope("1"), envelope("2", None)]
    )
    loads.archive_envelopes(envelopes_df, str(archive_dir), compression="gzip")
    assert loads.backfill(spark, str(archive_dir), target) == 3
    (archive_dir / "cut.json").write_text('{"message_id":"3","record_da')
    with pytest.raises(Exception, match="cut.json"):
        loads.backfill(spark, str(archive_dir), target)
    assert target.read().count() == 3

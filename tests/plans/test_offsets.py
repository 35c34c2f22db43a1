import re

import pytest

from millrace.functions.times import DAY
from millrace.plans import offsets
from millrace.schemas import INPUT_TABLES, OFFSET_COMMIT, TOPIC_RECORD
from tests.support import (
    BASE_TIME,
    InjectedFailure,
    make_timestamp,
    assert_rows_equal,
    failing,
    get_physical_plan,
    make_topic_record,
    make_dataframe,
)


@pytest.fixture
def commits(spark, new_table):
    """Return a commit table where the loader's next offset is 2, timestamped 100 years ahead."""
    commits = new_table(offsets.CommitTable)
    commits.append(
        make_dataframe(
            spark, OFFSET_COMMIT, [("loader", "t", 0, 2, make_timestamp(36_500 * DAY))]
        )
    )
    return commits


@pytest.fixture
def target(new_table):
    return new_table(offsets.PositionedMessageTable)


def make_topic_log_up_to(spark, end_offset: int):
    return make_dataframe(
        spark,
        TOPIC_RECORD,
        [make_topic_record(offset, offset - 3) for offset in range(end_offset)],
    )


def test_load_resumes_from_last_committed_offsets(spark, commits, target):
    for end_offset in (4, 4, 6):
        offsets.load_from_commits(
            make_topic_log_up_to(spark, end_offset), commits, target, "loader"
        )
    assert_rows_equal(target.read().select("log_offset"), zip([2, 3, 4, 5]))
    assert_rows_equal(commits.read().select("next_offset"), zip([2, 4, 6]))


@pytest.mark.parametrize("step", ["rows", "positions"])
def test_loads_exactly_once_when_log_grows_after_crash(spark, commits, target, step):
    failing_table = target if step == "rows" else commits
    with failing(failing_table, "append"), pytest.raises(InjectedFailure):
        offsets.load_from_commits(
            make_topic_log_up_to(spark, 4), commits, target, "loader"
        )
    assert commits.read().count() == 1
    for _ in range(2):
        offsets.load_from_commits(
            make_topic_log_up_to(spark, 6), commits, target, "loader"
        )
    assert_rows_equal(target.read().select("log_offset"), zip([2, 3, 4, 5]))


def test_resets_consumer_group_offsets_to_timestamp(spark, commits, target):
    log_df = make_topic_log_up_to(spark, 5)
    offsets.rewind_to_time(log_df, commits, "loader", since=BASE_TIME)
    offsets.load_from_commits(log_df, commits, target, "loader")
    assert_rows_equal(target.read().select("log_offset"), zip([3, 4]))


@pytest.mark.parametrize("n_partitions", [3, 200])
def test_scan_bounds_include_all_unread_records(spark, n_partitions):
    topic_partitions = [
        (topic, partition) for topic in "tu" for partition in range(n_partitions)
    ]
    committed_offsets = {
        tp: index % 5 or None for index, tp in enumerate(topic_partitions[1:])
    }
    records = [
        make_topic_record(offset, topic=t, partition=p)
        for t, p in topic_partitions
        for offset in range(4)
    ]
    commits_df = make_dataframe(
        spark,
        OFFSET_COMMIT,
        [("g", *tp, n, BASE_TIME) for tp, n in committed_offsets.items()],
    )
    unread_df = offsets.get_unread_records(
        make_dataframe(spark, TOPIC_RECORD, records), commits_df, "g"
    )
    assert_rows_equal(
        unread_df,
        [
            record
            for record in records
            if record[2] >= (committed_offsets.get(record[:2]) or 0)
        ],
    )


def test_offset_filters_are_pushed_down_to_scan(
    spark, commits, target, tmp_path, set_conf, monkeypatch
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    make_topic_log_up_to(spark, 5).write.parquet(f"{tmp_path}/log")
    log_df = spark.read.parquet(f"{tmp_path}/log")
    original_append = target.append
    captured_dfs = []
    monkeypatch.setattr(
        target,
        "append",
        lambda *args: captured_dfs.append(args[0]) or original_append(*args),
    )

    offsets.load_from_commits(log_df, commits, target, "loader")
    offsets.rewind_to_time(log_df, commits, "loader", since=BASE_TIME)
    offsets.load_from_commits(log_df, commits, target, "loader")
    routes_df = make_dataframe(spark, INPUT_TABLES["topic_routes"], [])
    captured_dfs.append(
        offsets.retention_risk(log_df, commits.read(), routes_df, "loader", BASE_TIME)
    )
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(log_offset,(\d)\)"
    assert [
        re.search(pushdown_pattern, get_physical_plan(df))[1] for df in captured_dfs
    ] == ["2", "3", "5"]

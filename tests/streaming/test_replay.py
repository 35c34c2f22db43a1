import pytest

from millrace.streaming.replay import StreamReplay, backlog_stream, drain_with_restart
from millrace.streaming.runner import start
from tests.support import FileStreamInput


class BatchRecorder:
    """Batch handler that records the sorted IDs of each non-empty micro-batch."""

    def __init__(self):
        self.batches = []

    def __call__(self, batch_df, _):
        if ids := sorted(row.id for row in batch_df.collect()):
            self.batches.append(ids)


@pytest.mark.parametrize(
    ("n_rows", "n_files"), [(3, 1), (4, 1), (50, 2), (50, 4), (50, 11)]
)
def test_backlog_streams_all_rows_in_multiple_batches(
    spark, tmp_path, schedule, n_rows, n_files
):
    df = spark.range(n_rows, numPartitions=n_files)
    path = f"{tmp_path}/t"
    recorder = BatchRecorder()
    df.write.parquet(path)
    query = start(backlog_stream(spark, path, df.schema, 3), recorder, schedule)
    query.awaitTermination()
    assert len(recorder.batches) in (3, 4)
    assert sorted(sum(recorder.batches, [])) == list(range(n_rows))
    is_read_in_place = path in query.lastProgress.sources[0].description
    assert is_read_in_place == (n_files >= 3)


@pytest.mark.parametrize(
    ("n_rows", "n_files"), [(30, 3), (300, 30), (300, 4), (300, 1)]
)
def test_backlog_stream_respects_max_batch_rows(
    spark, tmp_path, schedule, n_rows, n_files
):
    df = spark.range(n_rows, numPartitions=n_files)
    path = f"{tmp_path}/t"
    recorder = BatchRecorder()
    df.write.parquet(path)
    backlog_df = backlog_stream(spark, path, df.schema, 3, max_batch_rows=40)
    start(backlog_df, recorder, schedule).awaitTermination()
    assert max(map(len, recorder.batches)) <= 40
    assert sorted(sum(recorder.batches, [])) == list(range(n_rows))


def test_restart_occurs_after_first_batch(spark, tmp_path, schedule):
    df = spark.range(6, numPartitions=3)
    path = f"{tmp_path}/t"
    recorders = []
    df.write.parquet(path)

    def start_job(schedule):
        recorders.append(BatchRecorder())
        return start(backlog_stream(spark, path, df.schema, 3), recorders[-1], schedule)

    drain_with_restart(start_job, schedule)
    assert [len(recorder.batches) for recorder in recorders] == [1, 2]


def test_restart_does_not_block_on_empty_input(spark, tmp_path, schedule):
    source = FileStreamInput(spark, tmp_path / "inbox", spark.range(0).schema)
    recorder = BatchRecorder()
    drain_with_restart(
        lambda schedule: start(source.stream(), recorder, schedule), schedule
    )
    assert recorder.batches == []


def test_replay_batches_follow_order_by_column(spark, schedule):
    recorder = BatchRecorder()
    replay = StreamReplay(spark.range(8, -1, -1), n_shares=3, order_by="id")
    replay.run(lambda stream: start(stream, recorder, schedule))
    assert recorder.batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


@pytest.mark.parametrize("n_shares", [2, 3])
def test_replay_has_no_empty_splits_given_enough_rows(spark, n_shares):
    duplicates_df = spark.range(n_shares).selectExpr("0 AS id")
    assert len(StreamReplay(duplicates_df, n_shares).waiting) == n_shares

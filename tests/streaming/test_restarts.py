"""Test that streaming job output is unaffected by batch boundaries, failures and restarts."""

import inspect
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from millrace.plans import log_upkeep
from millrace.schemas import INPUT_TABLES, POSITION_COLUMNS
from millrace.sources.tables import ParquetTable, Sink
from millrace.streaming import (
    activity,
    ingest,
    redeliveries,
    routing,
    timeouts,
    upserts,
    windows,
)
from millrace.streaming.runner import Schedule
from tests import made_up_tables
from tests.support import (
    FileStreamInput,
    assert_rows_equal,
    failing,
    delete_last_commit,
    collect_normalized_rows,
    make_dataframe,
)

_INPUT_ROWS = made_up_tables.generate_tables(seed=1)
_INPUT_ROWS["topic_records"].sort(key=lambda record: record[2])

_JOBS = [
    ingest.ingest_with_quarantine,
    redeliveries.ingest_once,
    redeliveries.ingest_once_within,
    upserts.upsert_latest,
    upserts.mirror_topic,
    upserts.merge_transports,
    routing.route_topics,
    routing.divert_late_records,
    windows.count_by_event_time,
    windows.watch_throughput,
    windows.alert_on_rejects,
    activity.track_key_sessions,
    activity.watch_silences,
    timeouts.watch_deliveries,
    log_upkeep.store_log,
]


class JobHarness:
    """Runs a job with a file source for each input stream and a new table for each sink."""

    def __init__(self, spark: SparkSession, job: Callable, folder: Path):
        folder.mkdir()
        self.job = job
        self.inboxes = {}
        self.tables = {}
        self.others = {}
        self.schedule = Schedule(
            str(folder / "checkpoint"), drain=True, state_partitions=2
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "topic":
                self.others[name] = "user-records"
            elif name == "topic_routes":
                self.others[name] = make_dataframe(
                    spark, INPUT_TABLES[name], _INPUT_ROWS[name]
                )
            elif name in INPUT_TABLES:
                self.inboxes[name] = FileStreamInput(
                    spark, folder / name, INPUT_TABLES[name]
                )
            elif inspect.isclass(param_type := parameter.annotation) and issubclass(
                param_type, Sink
            ):
                table_cls = ParquetTable if param_type is Sink else param_type
                self.tables[name] = table_cls(spark, str(folder / name))

    def deliver(self, row_slice: slice) -> None:
        for name, source in self.inboxes.items():
            source.add(*_INPUT_ROWS[name][row_slice])

    def drain(self) -> int:
        """Run the job on all available input and return the number of source rows read."""
        streams = {name: source.stream() for name, source in self.inboxes.items()}
        query = self.job(
            **streams, **self.tables, **self.others, schedule=self.schedule
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.mark.parametrize("job", _JOBS)
def test_output_is_unaffected_by_batching_failures_and_restarts(spark, tmp_path, job):
    baseline = JobHarness(spark, job, tmp_path / "calm")
    baseline.deliver(slice(None))
    baseline.drain()

    restarted = JobHarness(spark, job, tmp_path / "troubled")
    restarted.deliver(slice(250))
    last_sink = list(restarted.tables.values())[-1]
    with failing(last_sink.storage, "create_text"), pytest.raises(
        StreamingQueryException
    ):
        restarted.drain()
    restarted.deliver(slice(250, 450))
    restarted.drain()
    delete_last_commit(restarted.schedule)
    restarted.deliver(slice(450, None))
    restarted.drain()

    for name, table in baseline.tables.items():
        expected = collect_normalized_rows(table.read())
        actual_df = restarted.tables[name].read()
        if isinstance(table, timeouts.UnmatchedTable):
            # The table may contain extra deliveries, but never alerts, for evicted records.
            matched_df = actual_df.join(
                baseline.inboxes["topic_records"].read(), POSITION_COLUMNS, "semi"
            )
            actual_df = actual_df.exceptAll(matched_df.filter("sent_at IS NULL"))
        assert expected
        assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("job", [routing.route_topics, routing.divert_late_records])
def test_multi_sink_job_reads_each_batch_once(spark, tmp_path, job):
    harness = JobHarness(spark, job, tmp_path / "job")
    harness.deliver(slice(200))
    assert harness.drain() == 200

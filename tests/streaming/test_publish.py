import json

import pytest
from pyspark.errors import StreamingQueryException

from millrace.operators.records import MessageFormat
from millrace.schemas import TIMESTAMP, LONG, columns
from millrace.sources.locations import Location
from millrace.sources.transport import SubscriptionFolder, TopicFolder
from millrace.streaming.ingest import WarehouseTable, ingest
from millrace.streaming.publish import publish, relay
from millrace.streaming.runner import Schedule
from tests.support import (
    BASE_TIME,
    FileStreamInput,
    assert_rows_equal,
    failing,
    delete_last_commit,
    collect_normalized_rows,
)


@pytest.fixture
def outbox(spark, tmp_path):
    outbox = FileStreamInput(
        spark, tmp_path / "outbox", columns(id=LONG, created_at=TIMESTAMP)
    )
    outbox.add((1, BASE_TIME), (2, BASE_TIME), (3, None))
    return outbox


@pytest.fixture
def topic(new_table):
    return new_table(TopicFolder)


def read_messages(topic: TopicFolder) -> list[tuple]:
    return [
        tuple(json.loads(text).values())
        for _, _, text in collect_normalized_rows(topic.read_text())
    ]


def test_random_ids_are_ingested_exactly_once_despite_crashes(
    outbox, topic, new_table, tmp_path
):
    subscription = new_table(SubscriptionFolder)
    target = new_table(WarehouseTable).create()
    stages = [outbox, topic, subscription, target]
    for job, source, sink in zip([publish, relay, ingest], stages, stages[1:]):
        schedule = Schedule(str(tmp_path / job.__name__), drain=True)
        job(source.stream(), sink, schedule).awaitTermination()
        delete_last_commit(schedule)
        job(source.stream(), sink, schedule).awaitTermination()
    assert len(set(read_messages(topic))) == 3
    assert_rows_equal(target.read().drop("load_ts"), read_messages(topic))


def test_uses_publish_time_when_no_timestamp_column_is_configured(
    outbox, topic, schedule
):
    message_format = MessageFormat(clock="", name_prefix="Row_", stamp_pattern="yyyy")
    publish(outbox.stream(), topic, schedule, "rows", message_format).awaitTermination()
    (sent_at,) = collect_normalized_rows(topic.read().select("timestamp"))[0]
    for name, _, ingestion_ts in read_messages(topic):
        assert int(name.removeprefix("Row_")) == round(sent_at.timestamp() * 1000)
        assert ingestion_ts == str(sent_at.year)


def test_rate_source_can_be_published_as_heartbeat(spark, topic, schedule):
    rate_stream = Location(
        format="rate-micro-batch", options={"rowsPerBatch": 1}
    ).stream(spark)
    interval_schedule = Schedule(schedule.checkpoint, interval_seconds=0.1)
    query = publish(
        rate_stream, topic, interval_schedule, message_format=MessageFormat(clock="")
    )
    while len(query.recentProgress) < 3:
        query.awaitTermination(0.05)
    query.stop()
    names = [name for name, _, _ in read_messages(topic)]
    assert len(set(names)) == len(names) >= 3


def test_unreachable_sink_fails_before_first_batch(spark, outbox, tmp_path, schedule):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="not a directory"):
        publish(
            outbox.stream(), TopicFolder(spark, str(tmp_path / "file/topic")), schedule
        )


def test_write_error_fails_job(outbox, topic, schedule):
    with failing(topic, "append"), pytest.raises(StreamingQueryException):
        publish(outbox.stream(), topic, schedule).awaitTermination()

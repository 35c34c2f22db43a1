import pytest

from millrace.plans.table_changes import PublishedRows, publish_changes
from millrace.sources.transport import TopicFolder
from tests.support import InjectedFailure, assert_rows_equal, failing, make_dataframe


@pytest.fixture
def topic(new_table):
    return new_table(TopicFolder)


@pytest.fixture
def published(new_table):
    return new_table(PublishedRows)


@pytest.fixture
def publish(spark, topic, published):
    def publish_snapshot(*rows):
        snapshot_df = make_dataframe(spark, "id long, name string, ignored long", rows)
        return publish_changes(snapshot_df, topic, published, "t", "id", ["name"])

    return publish_snapshot


def test_publishes_only_inserts_updates_and_deletes(publish, topic):
    publish((1, "a", 0), (2, None, 0), (3, None, 0), (4, "d", 0))
    snapshot_rows = [(1, "a", 9), (2, None, 0), (3, "", 0), (5, "e", 0)]
    changes_df = topic.read_batch(publish(*snapshot_rows)).select("key", "value")
    assert_rows_equal(
        changes_df, [(b"3", b'{"name":""}'), (b"4", None), (b"5", b'{"name":"e"}')]
    )
    assert publish(*snapshot_rows) is None
    assert_rows_equal(
        topic.read_batch(publish(*snapshot_rows, (4, "d", 0))).select("key"), [(b"4",)]
    )


@pytest.mark.parametrize("step", ["records", "memory"])
def test_publishes_both_update_and_revert_after_crash(publish, topic, published, step):
    publish((1, "a", 0))
    failure_point = (topic, "append") if step == "records" else (published, "merge")
    with failing(*failure_point), pytest.raises(InjectedFailure):
        publish((1, "b", 0))
    last_batch = publish((1, "a", 0))
    assert_rows_equal(
        topic.read_batch(last_batch).select("value"), [(b'{"name":"a"}',)]
    )
    assert topic.read().count() == last_batch.number == 3


@pytest.mark.parametrize("other_id", [1, None])
def test_null_or_duplicate_key_fails_without_publishing(publish, topic, other_id):
    with pytest.raises(Exception, match="id is null or repeated"):
        publish((1, "a", 0), (other_id, "b", 0))
    assert topic.read().isEmpty()

from millrace.functions.times import DAY, HOUR, MINUTE
from millrace.schemas import ENVELOPE, TIMESTAMP, columns
from millrace.streaming.redeliveries import DeliveryTable, ingest_once_within
from tests.support import FileStreamInput, make_timestamp, assert_rows_equal, envelope


def test_first_delivery_is_not_dropped_regardless_of_publish_time(
    spark, tmp_path, new_table, schedule
):
    inbox = FileStreamInput(spark, tmp_path / "inbox", ENVELOPE)
    target = new_table(DeliveryTable)
    future_dated = envelope("ahead", seconds=4000 * DAY)
    past_dated = envelope("behind", seconds=-4000 * DAY)
    malformed = ("garbled", None, "soon", None, None, None)
    for batch in (
        [future_dated, future_dated],
        [past_dated, malformed, future_dated],
        [malformed, past_dated],
    ):
        inbox.add(*batch)
        ingest_once_within(inbox.stream(), target, schedule).awaitTermination()
    assert_rows_equal(
        target.read().select("message_id"), zip(["ahead", "behind", "garbled"])
    )


def test_deduplication_state_expires_after_ten_minutes(
    spark, tmp_path, new_table, schedule, set_conf
):
    set_conf({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    inbox = FileStreamInput(
        spark, tmp_path / "inbox", columns(ENVELOPE, appended_at=TIMESTAMP)
    )
    target = new_table(DeliveryTable)

    def ingest_and_count_state_rows(arrival_seconds: int, message_ids: str) -> int:
        inbox.add(
            *(
                (*envelope(message_id), make_timestamp(arrival_seconds))
                for message_id in message_ids
            )
        )
        query = ingest_once_within(
            inbox.stream(), target, schedule, arrival_column="appended_at"
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert ingest_and_count_state_rows(0, "abca") == 3
    assert ingest_and_count_state_rows(9 * MINUTE, "ad") == 4
    assert ingest_and_count_state_rows(HOUR, "e") == 1
    assert ingest_and_count_state_rows(HOUR + 1, "be") == 2
    assert_rows_equal(target.read().select("message_id"), zip("abcdeb"))

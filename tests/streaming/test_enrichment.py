"""Tests for point-in-time enrichment as of each row's creation time, using synthetic users."""

import random

import pytest

from millrace.schemas import TIMESTAMP, LONG, TOPIC_RECORD, columns
from millrace.streaming.enrichment import EnrichedOutbox, enrich_as_of
from tests.support import (
    FileStreamInput,
    make_timestamp,
    assert_rows_equal,
    delete_last_commit,
    make_topic_record,
)

_RNG = random.Random(0)
_OUTBOX_ROWS = [
    (n, _RNG.choice([1, 1, 2, 3, None]), make_timestamp(_RNG.randrange(40) * 20))
    for n in range(150)
]
_OUTBOX_ROWS.append((150, 1, None))
_CHANGE_RECORDS = [
    make_topic_record(
        offset,
        _RNG.randrange(5, 40) * 20,
        _RNG.choice([b"user-1", b"user-2", b"user-01", None]),
        _RNG.choice([b'{"plan":"%d"}' % offset] * 3 + [None, b"cut {"]),
        partition=_RNG.randrange(2),
    )
    for offset in range(90)
]


def compute_expected_enrichment(outbox_id, producer_id, created_at):
    join_key = f"user-{producer_id}".encode()
    latest_change = max(
        (
            (sent_at, partition, offset, value)
            for _, partition, offset, record_key, value, sent_at in _CHANGE_RECORDS
            if record_key == join_key
            and value != b"cut {"
            and created_at
            and sent_at <= created_at
        ),
        default=None,
    )
    if latest_change is None:
        return outbox_id, producer_id, created_at, "unknown", None, None
    sent_at, _, offset, value = latest_change
    state, plan = ("found", str(offset)) if value else ("deleted", None)
    return outbox_id, producer_id, created_at, state, sent_at, plan


@pytest.mark.parametrize(
    "arrivals",
    [
        [(_OUTBOX_ROWS, []), ([], _CHANGE_RECORDS[:40]), ([], _CHANGE_RECORDS[40:])],
        [
            (_OUTBOX_ROWS[:50], _CHANGE_RECORDS[30:]),
            (_OUTBOX_ROWS[50:99], _CHANGE_RECORDS[:30]),
            (_OUTBOX_ROWS[99:], []),
        ],
    ],
)
def test_enrichment_is_unaffected_by_arrival_order_and_batch_replay(
    spark, tmp_path, new_table, schedule, arrivals
):
    outbox_schema = columns(outbox_id=LONG, producer_id=LONG, created_at=TIMESTAMP)
    outbox = FileStreamInput(spark, tmp_path / "outbox", outbox_schema)
    log = FileStreamInput(spark, tmp_path / "log", TOPIC_RECORD)
    target = new_table(EnrichedOutbox, fields=["plan"])
    for batch_index, (rows, changes) in enumerate(arrivals):
        if batch_index == 2:
            delete_last_commit(schedule)
        outbox.add(*rows)
        log.add(*changes)
        enrich_as_of(
            outbox.stream(), log.stream(), target, schedule, "t"
        ).awaitTermination()
    assert_rows_equal(
        target.current(), [compute_expected_enrichment(*row) for row in _OUTBOX_ROWS]
    )

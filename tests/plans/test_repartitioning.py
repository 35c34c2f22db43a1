from millrace.functions.identifiers import key_number
from millrace.plans.log_upkeep import LogByTopic
from millrace.plans.repartitioning import PositionMap, repartition_topics
from millrace.schemas import TOPIC_RECORD
from tests.support import (
    assert_column_mapping,
    assert_rows_equal,
    make_topic_record,
    make_dataframe,
)


def test_key_hash_matches_producer_partitioner(spark):
    cases = {b"abc": 479470107, b"foobar": 1357151166, b"21": 1173551340, None: None}
    assert_column_mapping(spark, key_number, "binary", cases)


def test_preserves_source_partition_order_with_out_of_order_timestamps(
    spark, new_table
):
    source_records = [
        make_topic_record(1, 5, b"abc"),
        make_topic_record(2, 1, b"abc"),
        make_topic_record(1, 3, b"abc", partition=1),
    ]
    source_records += [
        make_topic_record(14, 9, None),
        make_topic_record(1, topic="not asked for"),
    ]
    log = new_table(LogByTopic)
    position_map = new_table(PositionMap)
    partition_counts_df = make_dataframe(
        spark, "topic string, n_partitions int", [("t", 10)]
    )
    for _ in range(2):
        repartition_topics(
            make_dataframe(spark, TOPIC_RECORD, source_records),
            partition_counts_df,
            log,
            position_map,
        )
    keyed_records = [
        make_topic_record(offset, seconds, b"abc", partition=7)
        for offset, seconds in enumerate([3, 5, 1])
    ]
    assert_rows_equal(
        log.read(), [*keyed_records, make_topic_record(0, 9, None, partition=4)]
    )
    expected = [(0, 1, 7, 1), (0, 2, 7, 2), (1, 1, 7, 0), (0, 14, 4, 0)]
    assert_rows_equal(position_map.read().drop("topic"), expected)

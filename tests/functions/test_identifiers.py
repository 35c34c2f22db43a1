from datetime import UTC, datetime
from uuid import UUID

from pyspark.sql import functions as F

from millrace.conventions import KEY_SPACE
from millrace.functions import identifiers
from tests.support import assert_column_mapping, collect_normalized_rows, make_dataframe


def test_message_name_contains_epoch_milliseconds_rounded_down(spark):
    cases = {
        datetime(2023, 10, 23, 7, 5, 9, 120_999, UTC): "FastMessage_1698044709120",
        datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC): "FastMessage_-1",
        None: None,
    }
    assert_column_mapping(spark, identifiers.message_name, "timestamp", cases)


def test_name_time_parses_only_well_formed_names(spark):
    invalid_suffixes = ["", "-1", "+1", "1 ", "1\n", "1.5", "1" * 14, "٣"]
    cases = {
        "FastMessage_7": datetime(1970, 1, 1, 0, 0, 0, 7000, UTC),
        "FastMessage_1698044709120": datetime(2023, 10, 23, 7, 5, 9, 120_000, UTC),
        **dict.fromkeys(f"FastMessage_{suffix}" for suffix in invalid_suffixes),
        **dict.fromkeys([None, " FastMessage_1", "fastmessage_1"]),
    }
    assert_column_mapping(spark, identifiers.name_time, "string", cases)


def test_is_usable_id_rejects_null_empty_and_literal_null(spark):
    cases = {None: False, "": False, "null": False, "NULL": True, " ": True}
    assert_column_mapping(spark, identifiers.is_usable_id, "string", cases)


def test_random_ids_are_distinct_version_4_uuids(spark):
    ids = [
        event_id
        for (event_id,) in collect_normalized_rows(
            spark.range(2000).select(identifiers.event_id())
        )
    ]
    assert len(set(ids)) == 2000
    assert all(str(UUID(event_id, version=4)) == event_id for event_id in ids)


def test_random_keys_are_uniformly_distributed(spark):
    keys = [
        int(key)
        for (key,) in collect_normalized_rows(
            spark.range(8000).select(identifiers.record_key())
        )
    ]
    buckets = [key * 4 // KEY_SPACE for key in keys]
    assert set(buckets) == {0, 1, 2, 3}
    assert all(1700 < buckets.count(bucket) < 2300 for bucket in range(4))


def test_derived_ids_are_deterministic_and_distinct(spark):
    pairs = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc"), ("abc", "")]
    df = make_dataframe(spark, "first string, second string", pairs)
    id_columns = identifiers.event_id(df.columns), identifiers.record_key(df.columns)
    derived_ids = set(collect_normalized_rows(df.select(*id_columns)))
    assert derived_ids == set(
        collect_normalized_rows(df.repartition(3).select(*id_columns))
    )
    assert len({event_id for event_id, _ in derived_ids}) == len(pairs)


def test_table_folders_are_path_safe_and_distinct(spark):
    names = ["main", "Main", "../main", "_main", "a=b", "", "é"]
    df = make_dataframe(spark, "name string", zip(names))
    folders = dict(
        collect_normalized_rows(
            df.select("name", identifiers.table_folder(F.col("name")))
        )
    )
    assert folders["main"] == "main"
    assert len({folder.lower() for folder in folders.values()}) == len(names)
    assert all(
        folder[0].isalnum() and not set(folder) & set("/=")
        for folder in folders.values()
    )

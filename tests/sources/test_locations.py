from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from millrace.schemas import (
    ENVELOPE,
    LONG,
    POSITION_COLUMNS,
    PUBLISHED_RECORD,
    TOPIC_RECORD,
    columns,
)
from millrace.sources.locations import Location
from millrace.sources.scratch import materialize, shared_storage
from millrace.sources.tables import ParquetTable
from millrace.sources.transport import TopicFolder
from millrace.sources.versioned import VersionedTable
from millrace.streaming.ingest import ingest
from tests.support import (
    BASE_TIME,
    FileStreamInput,
    assert_rows_equal,
    envelope,
    get_physical_plan,
    collect_normalized_rows,
    make_dataframe,
)


def test_select_maps_source_columns_to_target_schema(spark, tmp_path):
    (tmp_path / "part.json").write_text('{"id": 7, "data": "e30=", "other": 1}\n')
    column_mapping = {
        "message_id": "CAST(id AS STRING)",
        "record_data": "unbase64(data)",
    }
    location = Location(
        str(tmp_path),
        format="json",
        schema="id long, data string",
        select=column_mapping,
    )
    assert_rows_equal(location.read(spark, ENVELOPE), [("7", b"{}")])


def test_kafka_rows_are_converted_to_topic_records(spark, monkeypatch):
    # The Kafka connector is not installed, so stub the reader with a row in its schema.
    position_ddl = "topic string, partition int, offset long"
    schema = f"key binary, value binary, {position_ddl}, timestamp timestamp, timestampType int"
    kafka_df = make_dataframe(spark, schema, [(b"k", b"v", "t", 3, 7, BASE_TIME, 0)])
    monkeypatch.setattr(DataFrameReader, "load", lambda *_, **__: kafka_df)
    records = Location(format="kafka", options={"subscribe": "t"}).read(
        spark, TOPIC_RECORD
    )
    assert records.schema == TOPIC_RECORD
    assert_rows_equal(records, [("t", 3, 7, b"k", b"v", BASE_TIME)])


def test_topic_folder_assigns_unique_stable_positions_to_duplicate_records(
    spark, tmp_path
):
    topic = TopicFolder(spark, str(tmp_path))
    location = Location(str(tmp_path), format="topic")
    records = make_dataframe(
        spark, PUBLISHED_RECORD, [("t", b"k", b"v", BASE_TIME)] * 9
    )
    topic.append(records)
    initial_positions = set(
        collect_normalized_rows(location.read(spark).select(*POSITION_COLUMNS))
    )
    topic.append(records)
    all_positions = set(
        collect_normalized_rows(location.read(spark).select(*POSITION_COLUMNS))
    )
    assert location.read(spark).columns == TOPIC_RECORD.names
    assert len(all_positions) == 18 and initial_positions < all_positions


def test_versioned_table_reads_latest_snapshot_and_rejects_streaming(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), columns(id=LONG))
    table.append(spark.range(5))
    table.replace(table.folders(), spark.range(1))
    assert_rows_equal(Location(table.path).read(spark), [(0,)])
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        Location(table.path).stream(spark)


def test_only_single_unsplittable_file_is_repartitioned(spark, tmp_path):
    spark.range(50_000, numPartitions=1).write.parquet(str(tmp_path / "table"))
    (file,) = tmp_path.glob("table/*.parquet")
    assert "Exchange" in get_physical_plan(Location(str(file), spread=True).read(spark))
    assert "Exchange" not in get_physical_plan(
        Location(str(file.parent), spread=True).read(spark)
    )


def test_generic_data_source_can_be_used_as_sink(spark, tmp_path):
    location = Location(str(tmp_path / "table"), format="orc")
    assert location.sink(spark, ParquetTable).append_counted(spark.range(3)) == 3
    assert_rows_equal(location.read(spark), zip(range(3)))


def test_catalog_table_insert_resolves_columns_by_position(spark, tmp_path, schedule):
    spark.sql(
        "CREATE TABLE loaded (a STRING, b STRING, c STRING, d STRING) "
        f"USING parquet LOCATION '{tmp_path}/loaded'"
    )
    inbox = FileStreamInput(spark, tmp_path / "inbox", ENVELOPE)
    inbox.add(envelope("1"))
    target = Location(table="default.loaded").sink(spark, ParquetTable)
    ingest(inbox.stream(), target, schedule).awaitTermination()
    assert_rows_equal(spark.table("loaded").drop("d"), [("n", "e", "t")])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_shared_storage_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_storage(spark)

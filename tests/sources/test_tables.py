from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.schemas import LONG, STRING, columns
from millrace.sources.storage import Storage
from millrace.sources.tables import Batch, ParquetTable, TableSet
from millrace.sources.versioned import (
    ConcurrentRewriteError,
    MergeTable,
    VersionedTable,
    unused_folders,
)
from tests.support import InjectedFailure, assert_rows_equal, failing, make_dataframe

ID_SCHEMA = columns(id=LONG)


@pytest.fixture(params=[ParquetTable, VersionedTable])
def table(request, spark, tmp_path):
    return request.param(spark, str(tmp_path / "table"), ID_SCHEMA).create()


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), ID_SCHEMA)


def test_replayed_batch_is_written_once_but_still_counted(spark, table):
    assert table.append_counted(spark.range(3), Batch("a", 0)) == 3
    assert table.append_counted(spark.range(3), Batch("a", 0)) == 3
    assert table.append(spark.range(1), Batch("b", 0))
    assert_rows_equal(table.read(), zip([0, 1, 2, 0]))


def test_failed_write_commits_no_rows_and_can_be_retried(spark, table):
    failing_expr = F.when(F.col("id") == 7, F.raise_error("planned")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="planned"):
        table.append(spark.range(8).withColumn("id", failing_expr), Batch("a", 0))
    assert table.read().isEmpty()
    assert table.append(spark.range(8), Batch("a", 0))
    assert_rows_equal(table.read(), zip(range(8)))


def test_task_retry_does_not_duplicate_rows_or_inflate_count(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned")

    df = spark.range(100).mapInArrow(fail_on_first_attempt, ID_SCHEMA)
    assert table.append_counted(df, Batch("a", 0)) == 100
    assert_rows_equal(table.read(), zip(range(100)))


def test_retry_completes_commit_interrupted_during_file_moves(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ID_SCHEMA)
    with failing(Storage, "move", on_call=3), pytest.raises(InjectedFailure):
        table.append(spark.range(8), Batch("a", 0))
    assert 0 < table.read().count() < 8
    assert not table.append(spark.range(100, 108), Batch("a", 0))
    assert_rows_equal(spark.read.parquet(table.path), zip(range(8)))


class DayPartitionedTable(VersionedTable):
    schema = columns(id=LONG, day=LONG)
    partition_by = ("day",)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, new_table, set_conf, adaptive
):
    set_conf(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    table = new_table(DayPartitionedTable)
    table.append(spark.range(100_000).withColumn("day", F.least("id", F.lit(1))))
    small_partition, skewed_partition = table.folders()
    assert small_partition.n_files == 1 and skewed_partition.n_files >= 4


def test_added_columns_are_null_in_existing_rows(spark, tmp_path):
    ParquetTable(spark, str(tmp_path)).append(spark.range(1))
    for _ in range(2):
        ParquetTable(spark, str(tmp_path)).add_columns(columns(note=STRING))
    assert_rows_equal(ParquetTable(spark, str(tmp_path)).read(), [(0, None)])


def test_append_rejects_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="belongs to a file sink"):
        ParquetTable(spark, str(tmp_path)).append(spark.range(1))


def test_replace_rejects_schema_mismatch(spark, versioned):
    versioned.append(spark.range(1))
    mismatched_table = VersionedTable(spark, versioned.path, "note string")
    with pytest.raises(ValueError, match="another kind of table"):
        mismatched_table.replace(
            versioned.folders(), make_dataframe(spark, "note string", [("a",)])
        )
    assert_rows_equal(versioned.read(), [(0,)])


class NotesTable(TableSet):
    schema = columns(name=STRING, id=LONG)
    table_column = "name"


def test_table_set_stores_each_table_in_separate_subdirectory(spark, tmp_path):
    rows = [("main", 1), ("main", 2), ("Main", 3), ("../outside", 4)]
    tables = NotesTable(spark, str(tmp_path / "set"))
    tables.append(make_dataframe(spark, NotesTable.schema, rows))
    assert_rows_equal(tables.read(), rows)
    assert_rows_equal(tables.table("main").read(), rows[:2])
    assert [folder.name for folder in tmp_path.iterdir()] == ["set"]


def test_interrupted_replace_leaves_table_unchanged(spark, versioned):
    versioned.append(spark.range(3))
    with failing(Storage, "create_text"), pytest.raises(InjectedFailure):
        versioned.replace(versioned.folders(), spark.range(9))
    assert_rows_equal(versioned.read(), zip(range(3)))
    assert len(unused_folders(versioned)) == 1


def test_replace_preserves_concurrent_appends_and_reader_snapshots(spark, versioned):
    versioned.append(spark.range(2))
    folders = versioned.folders()
    snapshot = versioned.read()
    versioned.append(spark.range(5, 6))
    versioned.replace(folders, snapshot.selectExpr("id + 10 AS id"))
    assert_rows_equal(versioned.read(), zip([5, 10, 11]))
    assert_rows_equal(snapshot, zip([0, 1]))
    assert unused_folders(versioned) == [str(Path(versioned.path, folders[0].path))]


def append_each(spark, path, ids):
    table = VersionedTable(spark, path, ID_SCHEMA)
    for row_id in ids:
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))


def test_concurrent_writers_preserve_all_committed_rows(spark, versioned):
    id_ranges = [range(start, 100, 4) for start in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda ids: append_each(spark, versioned.path, ids), id_ranges))
    assert_rows_equal(versioned.read(), zip(range(100)))


def test_compaction_preserves_concurrent_appends(spark, versioned):
    with ThreadPoolExecutor(2) as pool:
        writers = [
            pool.submit(append_each, spark, versioned.path, range(n, 30, 2))
            for n in (0, 1)
        ]
        while not all(writer.done() for writer in writers):
            folders = versioned.folders()
            versioned.replace(folders, versioned.read(folders).coalesce(1))
    assert_rows_equal(versioned.read(), zip(range(30)))


def test_conflicting_replace_raises_concurrent_rewrite_error(spark, versioned):
    versioned.append(spark.range(2))
    folders = versioned.folders()
    versioned.replace(folders, spark.range(1))
    with pytest.raises(ConcurrentRewriteError):
        versioned.replace(folders, spark.range(1))
    assert versioned.read().count() == 1


def test_writer_deletes_only_its_own_replaced_folders(spark, versioned):
    VersionedTable(spark, versioned.path, ID_SCHEMA).append(spark.range(1))
    (other_writer_folder,) = versioned.folders()
    versioned.keep_replaced_seconds = 0
    for n_rows in range(2, 6):
        previous_snapshot = versioned.read()
        versioned.replace(versioned.folders(), spark.range(n_rows))
    assert (previous_snapshot.count(), versioned.read().count()) == (4, 5)
    assert len(unused_folders(versioned)) == 2
    with pytest.raises(PermissionError):
        versioned.storage.remove_own(other_writer_folder.path)
    assert versioned.storage.exists(other_writer_folder.path)


class TotalsTable(MergeTable):
    schema = columns(id=LONG, n=LONG)
    keys = ("id",)

    def combine(self, df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    totals = TotalsTable(spark, str(tmp_path))
    totals.merge(spark.range(20_000).withColumn("n", F.lit(1)))
    base_folders = totals.folders()
    for batch_id in (0, 1, 1, 2, 3, 4):
        totals.merge(spark.range(2).withColumn("n", F.lit(1)), Batch("a", batch_id))
    assert totals.folders()[:1] == base_folders and len(totals.folders()) <= 3
    assert_rows_equal(totals.read().filter("id < 3"), [(0, 6), (1, 6), (2, 1)])


def test_read_reaggregates_only_keys_in_newer_folders(spark, tmp_path, monkeypatch):
    totals = TotalsTable(spark, str(tmp_path))
    for n_rows in (20_000, 2):
        totals.merge(
            spark.range(n_rows)
            .select(F.nullif("id", F.lit(0)), F.lit(1))
            .toDF("id", "n")
        )
    assert_rows_equal(totals.read().filter("n > 1"), [(None, 2), (1, 2)])
    combine_input_counts = []
    monkeypatch.setattr(
        totals, "combine", lambda df: combine_input_counts.append(df.count()) or df
    )
    totals.read()
    assert combine_input_counts == [4]

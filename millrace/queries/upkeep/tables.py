"""Maintenance queries that rewrite the warehouse table and the stored log."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, stamp_time, to_time_bucket
from millrace.operators.layout import repartition_by_group
from millrace.operators.records import staged_as_warehouse_rows
from millrace.plans import erasure, load_files, log_upkeep, repartitioning, warehouse
from millrace.queries.workspace import FIXED_LOAD_TS, USER_TOPIC, Workspace
from millrace.schemas import POSITION_COLUMNS


def reload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three days of the warehouse table from the subscription and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy("warehouse_rows", warehouse.WarehouseByEventDay)
    envelopes_df = workspace.read("envelopes", spread=True)
    warehouse.reload_days(
        envelopes_df, target, date(2023, 10, 25), date(2023, 10, 27), FIXED_LOAD_TS
    )
    return target.read()


def migrate_typed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the warehouse table to native nulls and timestamps, partitioned by load day."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(warehouse.TypedWarehouse)
    warehouse.migrate_to_typed(workspace.read("warehouse_rows"), target)
    return target.read()


def dedupe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the warehouse table, recording each message's occurrence count."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(warehouse.CountedWarehouse)
    target.append(workspace.read("warehouse_rows").withColumn("n_copies", F.lit(1)))
    warehouse.dedupe_warehouse(target)
    return target.read()


def compact_warehouse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse table as separate files per load hour, then compact each day."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(warehouse.WarehouseByLoadDay)
    target.replace(
        [],
        _repartition_by_load_hour(workspace.read("warehouse_rows")),
        keep_layout=True,
    )
    warehouse.compact_files(target)
    return target.read()


def export_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged messages as CSV and JSON Lines, then read both back."""
    workspace = Workspace(spark, data_dir)
    export_dir = workspace.path("export")
    warehouse_df = staged_as_warehouse_rows(
        workspace.read("staged_messages"), FIXED_LOAD_TS
    )
    load_files.export_load_files(warehouse_df, export_dir)

    def read_export(file_format: str) -> DataFrame:
        exported_df = load_files.read_load_files(spark, export_dir, file_format)
        return exported_df.select(F.lit(file_format).alias("file_format"), "*")

    return read_export("csv").union(read_export("json"))


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest record per key and return it with hex keys and values."""
    workspace = Workspace(spark, data_dir)
    log = workspace.table(log_upkeep.LogByTopic)
    log_upkeep.compact_topics(log, workspace.read("topic_records"))
    return log.read().select(*POSITION_COLUMNS, *_hex_content_columns())


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the earlier records of deleted users and return the remaining log."""
    workspace = Workspace(spark, data_dir)
    log = workspace.copy("topic_records", log_upkeep.LogByTopic)
    erasure.erase_deleted_users(
        log, workspace.table(erasure.ErasureReceipts, "receipts"), USER_TOPIC
    )
    return log.read().select(*POSITION_COLUMNS, *_hex_content_columns())


def repartition_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each topic's partition count and return the new log with the original positions."""
    workspace = Workspace(spark, data_dir)
    log = workspace.table(log_upkeep.LogByTopic)
    position_map = workspace.table(repartitioning.PositionMap, "moves")
    records_df = workspace.read("topic_records")
    n_partitions = (2 * F.count_distinct("partition_no")).alias("n_partitions")
    repartitioning.repartition_topics(
        records_df, records_df.groupBy("topic").agg(n_partitions), log, position_map
    )
    column_renames = {"log_offset": "new_offset", "partition_no": "new_partition"}
    repartitioned_df = log.read().withColumnsRenamed(column_renames)
    joined_df = repartitioned_df.join(
        position_map.read(), [*column_renames.values(), "topic"]
    )
    return joined_df.select(*position_map.schema.names, *_hex_content_columns())


def archive_expired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each topic's retention policy and return daily sizes of the archive and live log."""
    workspace = Workspace(spark, data_dir)
    live_log = workspace.copy("topic_records", log_upkeep.LogByDay)
    archive = workspace.table(log_upkeep.LogByDay, "archive")
    routes_df = workspace.read("topic_routes")
    log_upkeep.apply_retention(
        live_log, archive, routes_df, datetime(2023, 11, 6, tzinfo=UTC)
    )
    archive_sizes_df = archive.daily_sizes().select(
        F.lit("archive").alias("store"), "*"
    )
    return archive_sizes_df.union(live_log.daily_sizes().select(F.lit("live"), "*"))


def _hex_content_columns() -> list[Column | str]:
    return [
        F.hex("key_bytes").alias("key_hex"),
        F.hex("value_bytes").alias("value_hex"),
        "sent_at",
    ]


def _repartition_by_load_hour(df: DataFrame) -> DataFrame:
    """Repartition by load hour of day so that no file mixes hours, mimicking streaming output."""
    hour = F.coalesce(
        F.pmod(to_time_bucket(stamp_time(F.col("load_ts")), HOUR), 24), F.lit(0)
    )
    row_counts = dict(df.groupBy(hour).count().collect())
    if not row_counts:
        return df
    rows_per_task = (
        sum(row_counts.values()) / df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_by_group(
        df, hour, {h: math.ceil(n / rows_per_task) for h, n in row_counts.items()}
    )

"""Warehouse table maintenance: creation, reloads, type migration, deduplication and compaction."""

import math
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.conventions import NULL_TEXT
from millrace.functions.identifiers import is_usable_id, name_time
from millrace.functions.times import stamp_time, parse_local_timestamp, to_utc_date
from millrace.operators.layout import repartition_by_group
from millrace.operators.records import RowFormat
from millrace.schemas import (
    DATE,
    TIMESTAMP,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    WAREHOUSE_ROW,
    columns,
)
from millrace.sources.tables import FolderTable, ParquetTable
from millrace.sources.versioned import Folder, VersionedTable


def create_warehouse(target: FolderTable) -> None:
    """Create an empty warehouse table for the ingest job, which never creates its own target."""
    target.create()


class WarehouseByEventDay(VersionedTable):
    """Warehouse rows partitioned by the UTC event date parsed from ``record_name``."""

    schema = columns(columns(event_day=DATE), WAREHOUSE_ROW)
    partition_by = ("event_day",)

    def derived_columns(self) -> dict[str, Column]:
        return {"event_day": to_utc_date(name_time(F.col("record_name")))}


def reload_days(
    envelopes: DataFrame,
    target: WarehouseByEventDay,
    first_day: date,
    last_day: date,
    load_ts: str | None = None,
) -> None:
    """Atomically overwrite a range of event-day partitions with those days' subscription messages.

    A day without messages ends up empty. Files in other partitions are never opened.
    """
    replacement_df = (
        RowFormat(keep=["message_id"], load_ts=load_ts)
        .rows(envelopes)
        .filter(target.derived_columns()["event_day"].between(first_day, last_day))
        .distinct()
    )

    def is_in_range(folder: Folder) -> bool:
        day = folder.partition_value("event_day")
        return day is not None and first_day <= date.fromisoformat(day) <= last_day

    target.replace(
        [folder for folder in target.folders() if is_in_range(folder)], replacement_df
    )


class TypedWarehouse(ParquetTable):
    """Warehouse rows with SQL nulls and typed timestamps, partitioned by load date."""

    schema = columns(
        message_name=STRING,
        event_id=STRING,
        event_time=TIMESTAMP,
        producer_time=TIMESTAMP_NTZ,
        loaded_at=TIMESTAMP,
        load_day=DATE,
    )
    partition_by = ("load_day",)

    def derived_columns(self) -> dict[str, Column]:
        return {"load_day": to_utc_date("loaded_at")}


def migrate_to_typed(warehouse_rows: DataFrame, target: TypedWarehouse) -> None:
    """Migrate all-string rows to a new typed table. Unparseable values become null."""
    if target.storage.data_files():
        raise FileExistsError(f"{target.path} already holds rows")
    target.append(
        warehouse_rows.select(
            F.nullif("record_name", F.lit(NULL_TEXT)).alias("message_name"),
            F.nullif("record_event", F.lit(NULL_TEXT)).alias("event_id"),
            name_time(F.col("record_name")).alias("event_time"),
            parse_local_timestamp(F.col("record_ts")).alias("producer_time"),
            stamp_time(F.col("load_ts")).alias("loaded_at"),
        )
    )


class CountedWarehouse(VersionedTable):
    """Warehouse rows, each with the number of loaded copies that it represents."""

    schema = columns(WAREHOUSE_ROW, n_copies=LONG)


def dedupe_warehouse(target: VersionedTable) -> None:
    """Deduplicate a warehouse table to one row per message, keeping the earliest load timestamp.

    Rows without a usable event id cannot be identified, so all of them are kept. If the table has
    an ``n_copies`` column, it is summed across duplicates.
    """
    folders = target.folders()
    df = target.read(folders)
    count_exprs = (
        [F.sum("n_copies").alias("n_copies")] if "n_copies" in df.columns else []
    )
    has_usable_id = is_usable_id(F.col("record_event"))
    deduped_df = (
        df.filter(has_usable_id)
        .groupBy("record_event", "record_name", "record_ts")
        .agg(F.min("load_ts").alias("load_ts"), *count_exprs)
    )
    target.replace(
        folders, deduped_df.union(df.filter(~has_usable_id).select(deduped_df.columns))
    )


class WarehouseByLoadDay(VersionedTable):
    """Warehouse rows partitioned by the date of their load timestamp."""

    schema = columns(columns(load_day=DATE), WAREHOUSE_ROW)
    partition_by = ("load_day",)

    def derived_columns(self) -> dict[str, Column]:
        return {"load_day": to_utc_date(stamp_time(F.col("load_ts")))}


def compact_files(target: WarehouseByLoadDay, file_bytes: int = 128 * 2**20) -> None:
    """Compact each day's small files to a target size of ``file_bytes``, leaving rows unchanged.

    Partitions that are already compact are skipped, and a stream may append concurrently.
    """
    folders_by_day = defaultdict(list)
    for folder in target.folders():
        folders_by_day[folder.partition_value("load_day") or ""].append(folder)
    target_file_counts = {
        day: n_files
        for day, folders in folders_by_day.items()
        if (n_files := math.ceil(sum(f.n_bytes for f in folders) / file_bytes))
        < sum(f.n_files for f in folders)
    }
    if not target_file_counts:
        return

    folders = [folder for day in target_file_counts for folder in folders_by_day[day]]
    load_day = F.coalesce(F.col("load_day").cast("string"), F.lit(""))
    target.replace(
        folders,
        repartition_by_group(target.scan(folders), load_day, target_file_counts),
        keep_layout=True,
    )

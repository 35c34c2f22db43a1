"""Topic log storage and maintenance: key-based compaction and time-based retention."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.payloads import byte_length
from millrace.functions.times import to_utc_date
from millrace.operators.routes import with_expiry
from millrace.schemas import (
    DATE,
    PARTITION_COLUMNS,
    POSITION_JOIN_KEYS,
    TOPIC_RECORD,
    columns,
)
from millrace.sources.versioned import Folder, VersionedTable
from millrace.streaming.runner import Schedule, start


class LogByTopic(VersionedTable):
    """Topic records partitioned by topic."""

    schema = TOPIC_RECORD
    partition_by = ("topic",)

    def read(self, folders: Sequence[Folder] | None = None) -> DataFrame:
        # Spark writes empty strings to the null partition. Topics are never null, so restore "".
        return super().read(folders).fillna({"topic": ""})

    def of_topic(self, topic: str, folders: Sequence[Folder]) -> list[Folder]:
        return [
            folder
            for folder in folders
            if (folder.partition_value("topic") or "") == topic
        ]

    def folders_with(
        self, filter_fn: Callable[[DataFrame], DataFrame], folders: Sequence[Folder]
    ) -> list[Folder]:
        """Return the folders containing at least one record that passes ``filter_fn``."""
        if not folders:
            return []
        folder_cols = ("write_id", *self.partition_by)
        matched = filter_fn(self.scan(folders).fillna({"topic": ""}))
        folder_keys = matched.select(
            *(F.col(name).cast("string") for name in folder_cols)
        ).fillna("")
        matched_keys = set(folder_keys.distinct().collect())
        return [
            folder
            for folder in folders
            if tuple(folder.partition_value(name) or "" for name in folder_cols)
            in matched_keys
        ]


def compact_topics(log: VersionedTable, topic_records: DataFrame | None = None) -> None:
    """Compact a stored log to the latest record per key and partition.

    Keys whose latest record is a tombstone are removed. Records with a null key and concurrent
    appends are preserved. If ``topic_records`` is provided, the log is rebuilt from it instead.
    """
    folders_to_replace = log.folders()
    records = log.read(folders_to_replace) if topic_records is None else topic_records
    has_key = F.col("key_bytes").isNotNull()
    latest = (
        records.filter(has_key)
        .groupBy("key_bytes", *PARTITION_COLUMNS)
        .agg(F.max(F.struct("log_offset", "value_bytes", "sent_at")).alias("last"))
        .select(*PARTITION_COLUMNS, "key_bytes", "last.*")
        .filter(F.col("value_bytes").isNotNull())
    )
    # The aggregation already distributes the keys evenly, so avoid shuffling the payloads again.
    compacted = latest.union(records.filter(~has_key).select(latest.columns))
    log.replace(folders_to_replace, compacted, keep_layout=True)


class LogByDay(LogByTopic):
    """Topic records partitioned by topic and UTC send date."""

    schema = columns(TOPIC_RECORD, sent_day=DATE)
    partition_by = ("topic", "sent_day")

    def derived_columns(self) -> dict[str, Column]:
        return {"sent_day": to_utc_date("sent_at")}

    def daily_sizes(self) -> DataFrame:
        """Return the record count and total key and value bytes per topic and day."""
        n_bytes = F.sum(byte_length("key_bytes") + byte_length("value_bytes"))
        by_topic_day = self.read().groupBy("topic", "sent_day")
        return by_topic_day.agg(
            F.count("*").alias("n_records"), n_bytes.alias("n_bytes")
        )


def store_log(
    topic_records: DataFrame, log: LogByDay, schedule: Schedule
) -> StreamingQuery:
    """Stream records into a log partitioned by topic and day for reports and maintenance."""
    return start(topic_records, log.append, schedule)


def apply_retention(
    live: LogByDay,
    archive: LogByDay,
    topic_routes: DataFrame,
    as_of: datetime,
    topic_records: DataFrame | None = None,
) -> None:
    """Move records past their topic's retention period from the live log to the archive.

    Only folders with expired records are read in full and rewritten. The archive is written first
    and skips existing records, so an interrupted or repeated run causes no data loss or
    duplicates. If ``topic_records`` is provided, the live log is rebuilt from it instead.
    """

    def filter_expired(records: DataFrame) -> DataFrame:
        return with_expiry(records, topic_routes, as_of).filter("has_expired")

    if topic_records is not None:
        folders_to_replace = live.folders()
    elif folders_to_replace := live.folders_with(filter_expired, live.folders()):
        topic_records = live.read(folders_to_replace)
    else:
        return
    flagged = with_expiry(topic_records, topic_routes, as_of)
    archive.append(_exclude_archived(flagged.filter("has_expired"), archive))
    live.replace(folders_to_replace, flagged.filter("NOT has_expired"))


def _exclude_archived(expired: DataFrame, archive: LogByDay) -> DataFrame:
    if not archive.folders():
        return expired
    first_day = expired.agg(F.unix_date(to_utc_date(F.min("sent_at")))).first()[0]
    archived = archive.read().filter(F.unix_date("sent_day") >= F.lit(first_day))
    return expired.join(archived, POSITION_JOIN_KEYS, "left_anti")

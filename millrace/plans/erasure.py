"""Erase deleted users' earlier records from the stored log."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.payloads import encode_utf8
from millrace.operators.joins import LookupTable
from millrace.operators.parsing import with_fields
from millrace.plans.log_upkeep import LogByTopic
from millrace.schemas import BINARY, TIMESTAMP, LONG, columns
from millrace.sources.scratch import materialize
from millrace.sources.tables import Batch, ParquetTable


class ErasureReceipts(ParquetTable):
    """Audit table of each user's deletion time and erased record count, per erasure run."""

    schema = columns(user_key=BINARY, deleted_at=TIMESTAMP, n_erased=LONG)


class ErasureIncompleteError(RuntimeError):
    """Records were erased from the log but remain in ``folders`` that this run did not create."""

    def __init__(self, folders: list[str]):
        # Any of these folders could be another job's uncommitted write.
        hint = "stop the log's writers and delete those that unused_folders still lists"
        super().__init__(f"erased records remain in {' '.join(folders)}; {hint}")
        self.folders = folders


def erase_deleted_users(
    log: LogByTopic,
    receipts: ErasureReceipts,
    topic: str,
    key_prefix: str = "user-",
    id_field: str = "id",
) -> None:
    """Erase every value in a topic that precedes its user's latest tombstone, across partitions.

    Users are identified by record key, falling back to ``key_prefix`` plus the payload's
    ``id_field``. Receipts are written first, then only affected folders are rewritten atomically.

    Superseded folders that contain erased values, including those from older versions, must also
    be deleted. Like every job, this one deletes only folders written by the current run. If others
    remain, it raises :class:`ErasureIncompleteError` with their paths until they are removed.
    """
    current_folders = log.of_topic(topic, log.folders())
    sort_key = F.struct("sent_at", "partition_no", "log_offset")
    tombstones = log.read(current_folders).filter(
        "key_bytes IS NOT NULL AND value_bytes IS NULL"
    )
    latest = tombstones.groupBy(F.col("key_bytes").alias("user_key")).agg(
        F.max(sort_key).alias("last")
    )
    deletions = LookupTable(materialize(latest), ["user_key"])

    def flag_erased(records: DataFrame) -> DataFrame:
        keyless = F.when(F.col("key_bytes").isNull(), F.col("value_bytes"))
        parsed = with_fields(
            records.withColumn("keyless", keyless), "keyless", {"id": id_field}
        )
        user_key = F.coalesce(
            "key_bytes", encode_utf8(F.concat(F.lit(key_prefix), "id"))
        )
        joined = deletions.join(
            parsed.withColumn("user_key", user_key), spread_by=["log_offset"]
        )
        is_erased = F.col("value_bytes").isNotNull() & (sort_key < F.col("last"))
        return joined.withColumn("is_erased", F.coalesce(is_erased, F.lit(False)))

    def filter_erased(records: DataFrame) -> DataFrame:
        return flag_erased(records).filter("is_erased")

    affected = log.folders_with(
        filter_erased, current_folders + log.of_topic(topic, log.former_folders())
    )
    if to_rewrite := sorted(set(affected) & set(current_folders)):
        records = flag_erased(log.read(to_rewrite))
        erased_counts = (
            records.filter("is_erased").groupBy("user_key", "last.sent_at").count()
        )
        batch_name = hashlib.sha256(repr(to_rewrite).encode()).hexdigest()
        receipts.append(
            erased_counts.toDF(*receipts.schema.names), Batch(batch_name, 0)
        )
        log.replace(to_rewrite, records.filter("NOT is_erased"))

    unowned = [folder for folder in affected if not log.storage.is_own(folder.path)]
    for folder in set(affected) - set(unowned):
        log.storage.remove_own(folder.path)
    if unowned:
        raise ErasureIncompleteError(
            [log.storage.locate(folder.path) for folder in unowned]
        )

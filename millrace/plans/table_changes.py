"""Snapshot-based change data capture: sync a keyed topic with a table that has no change log."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.records import to_published_records
from millrace.schemas import BINARY, INT, PUBLISHED_RECORD, columns
from millrace.sources.tables import Batch, Sink, empty_dataframe, quoted
from millrace.sources.versioned import MergeTable, VersionedTable


class PublishedRows(MergeTable):
    """The digest of the latest value published for each key, or null after a tombstone."""

    schema = columns(key=BINARY, run_no=INT, digest=BINARY)
    keys = ("key",)

    def combine(self, rows: DataFrame) -> DataFrame:
        latest_df = rows.groupBy("key").agg(
            F.max(F.struct("run_no", "digest")).alias("last")
        )
        return latest_df.select("key", "last.*")

    def pending(self) -> VersionedTable:
        """Return the table that stages a run's changes until they are published and merged."""
        schema = columns(PUBLISHED_RECORD, run_no=INT, digest=BINARY)
        return VersionedTable(self.spark, self.storage.locate("pending"), schema)


def publish_changes(
    rows: DataFrame,
    destination: Sink,
    published: PublishedRows,
    topic: str,
    key: str,
    compared_columns: Sequence[str],
) -> Batch | None:
    """Publish inserted and updated rows as JSON records, and tombstones for deleted rows.

    Returns the batch identifier, or None if nothing changed. A null or duplicate key fails the run
    before it publishes anything. An interrupted run is completed by the next one, so no change is
    lost even if the table has been modified in between.
    """
    destination.prepare()
    _deliver_pending(destination, published)

    records_df = to_published_records(
        rows, topic, quoted(key), list(map(quoted, compared_columns))
    )
    is_unique = (F.count("*") == 1) & F.col("key").isNotNull()
    value = F.when(is_unique, F.max("value")).otherwise(
        F.raise_error(f"{key} is null or repeated")
    )
    current_df = records_df.groupBy("key").agg(value.alias("value"))

    published_df = published.read()
    (last_run_no,) = published.scan(published.folders()).agg(F.max("run_no")).first()
    changes_df = (
        current_df.join(
            published_df.select("key", F.col("digest").alias("known")), "key", "full"
        )
        .withColumn("digest", F.unhex(F.sha2("value", 256)))
        .filter("NOT digest <=> known")
        .withColumns({"topic": F.lit(topic), "timestamp": F.current_timestamp()})
    )
    published.pending().append(
        changes_df.withColumn("run_no", F.lit((last_run_no or 0) + 1))
    )
    return _deliver_pending(destination, published)


def _deliver_pending(destination: Sink, published: PublishedRows) -> Batch | None:
    pending = published.pending()
    folders = pending.folders()
    changes_df = pending.read(folders)
    if (first_row := changes_df.select("run_no").first()) is None:
        return None
    batch = Batch(
        hashlib.sha256(published.path.encode()).hexdigest()[:32], first_row.run_no
    )
    destination.append(changes_df.select(PUBLISHED_RECORD.names), batch)
    published.merge(changes_df, batch)
    pending.replace(folders, empty_dataframe(pending.spark, pending.schema))
    return batch

"""Point-in-time enrichment of outbox rows with their producer's attributes from a keyed topic.

A stream-stream join would need a watermark to bound its state, but a change stays in effect
indefinitely and may arrive after the rows it applies to. Both sides are therefore stored in
tables, and each micro-batch reprocesses only the producer keys that it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.payloads import encode_utf8
from millrace.functions.times import MINUTE, to_time_bucket
from millrace.operators.joins import LookupTable
from millrace.operators.ordered import with_preceding_max
from millrace.operators.parsing import with_fields
from millrace.schemas import BINARY, TIMESTAMP, LONG, STRING, columns
from millrace.sources.scratch import cached
from millrace.sources.tables import Batch, ParquetTable, quoted
from millrace.sources.versioned import MergeTable
from millrace.streaming.runner import Schedule, start

_ROW = columns(outbox_id=LONG, producer_id=LONG, created_at=TIMESTAMP)
# The first three fields define the sort order of a key's changes.
_CHANGE = columns(
    changed_at=TIMESTAMP, partition_no=LONG, log_offset=LONG, user_state=STRING
)


class EnrichedOutbox(MergeTable):
    """Outbox rows, each with the change in effect at its creation and that change's ``fields``."""

    keys = ("outbox_id",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[str] = ("company", "country"),
    ):
        self.fields = list(fields)
        change_schema = columns(_CHANGE, **dict.fromkeys(fields, STRING))
        super().__init__(spark, path, columns(_ROW, change=change_schema))
        history_schema = columns(key_bytes=BINARY, change=change_schema)
        self.changes = ParquetTable(
            spark, self.storage.locate("changes"), history_schema
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_ROW.names).agg(F.max("change").alias("change"))

    def current(self) -> DataFrame:
        """Return one flat row per outbox row, with ``user_state`` found, deleted or unknown."""
        change = F.col("change")
        return self.read().select(
            *_ROW.names,
            F.coalesce(change["user_state"], F.lit("unknown")).alias("user_state"),
            *(change[name].alias(name) for name in ["changed_at", *self.fields]),
        )


def enrich_as_of(
    outbox: DataFrame,
    topic_records: DataFrame,
    target: EnrichedOutbox,
    schedule: Schedule,
    topic: str,
    key_prefix: str = "user-",
) -> StreamingQuery:
    """Enrich each outbox row with its producer's latest change as of the row's creation time.

    Late changes correct stored rows. Records with a null key or an unparseable value are ignored.
    """
    keyed_df = topic_records.filter(
        (F.col("topic") == topic) & F.col("key_bytes").isNotNull()
    )
    state = F.when(F.col("value_bytes").isNull(), "deleted").when(
        F.col("is_readable"), "found"
    )
    changes_df = (
        with_fields(keyed_df, "value_bytes", {name: name for name in target.fields})
        .withColumns({"changed_at": F.col("sent_at"), "user_state": state})
        .filter(F.col("user_state").isNotNull())
        .select(
            "key_bytes",
            F.struct(*_CHANGE.names, *map(quoted, target.fields)).alias("change"),
        )
    )
    join_key = encode_utf8(F.concat(F.lit(key_prefix), "producer_id")).alias(
        "key_bytes"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        min_changed_at = F.min("change.changed_at").alias("since")
        with cached(batch_df), cached(
            batch_df.groupBy("key_bytes").agg(min_changed_at)
        ) as keys_df:
            lookup = LookupTable(keys_df, ["key_bytes"])
            target.changes.append(batch_df.filter("change IS NOT NULL"), batch)
            history_df = lookup.join(
                target.changes.read(), spread_by=["change"], how="left_semi"
            )

            stored_df = target.scan(target.folders()).select("*", join_key)
            stale_df = lookup.join(stored_df, spread_by=["outbox_id"]).filter(
                "since <= created_at"
            )
            pending_df = stale_df.select(batch_df.columns).union(
                batch_df.filter("change IS NULL")
            )
            target.merge(_join_changes_as_of(pending_df, history_df), batch)

    rows_df = outbox.select(*_ROW.names, join_key)
    return start(
        rows_df.unionByName(changes_df, allowMissingColumns=True),
        process_batch,
        schedule,
    )


def _join_changes_as_of(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """As-of join each row to its key's latest change, omitting rows that already have it."""
    df = df.withColumnRenamed("change", "known").withColumn("is_row", F.lit(True))
    is_joinable = F.col("key_bytes").isNotNull() & F.col("created_at").isNotNull()
    # Break timestamp ties by sorting changes before outbox rows.
    sort_key = 2 * F.unix_micros("instant") + F.col("is_row").isNotNull().cast("int")
    timeline_df = (
        df.filter(is_joinable)
        .unionByName(history_df, allowMissingColumns=True)
        .withColumn("instant", F.coalesce("created_at", "change.changed_at"))
        .withColumn("place", sort_key)
    )
    time_bucket = to_time_bucket("instant", MINUTE)
    enriched_df = with_preceding_max(
        timeline_df,
        "change",
        F.col("change"),
        keys=["key_bytes"],
        order="place",
        block=time_bucket,
    )
    updates_df = enriched_df.filter("is_row AND (known IS NULL OR change > known)")
    return updates_df.unionByName(df.filter(~is_joinable), allowMissingColumns=True)

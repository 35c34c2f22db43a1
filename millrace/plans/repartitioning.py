"""Repartition topics to a new partition count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.identifiers import key_number
from millrace.operators.joins import LookupTable
from millrace.operators.ordered import with_high_watermark, with_row_index
from millrace.plans.log_upkeep import LogByTopic
from millrace.schemas import (
    LOG_POSITION,
    LONG,
    POSITION_COLUMNS,
    POSITION_JOIN_KEYS,
    columns,
)
from millrace.sources.scratch import materialize
from millrace.sources.versioned import VersionedTable


class PositionMap(VersionedTable):
    """Mapping from each record's old log position to its new one, to migrate consumer offsets."""

    schema = columns(LOG_POSITION, new_partition=LONG, new_offset=LONG)


def repartition_topics(
    topic_records: DataFrame,
    partition_counts: DataFrame,
    new_log: LogByTopic,
    moves: PositionMap,
) -> None:
    """Copy the topics listed in ``(topic, n_partitions)``, partitioning by key as producers do.

    Records without a key are assigned round-robin by offset. Each new partition is sorted by the
    send-time high watermark of the source partitions, which preserves the order within each one.
    Both tables are overwritten. Positions are computed without payloads, so those shuffle once.
    """
    lookup = LookupTable(
        materialize(partition_counts.select("topic", "n_partitions")), ["topic"]
    )
    routing_key = F.coalesce(key_number(F.col("key_bytes")), "log_offset")
    assigned_df = lookup.join(
        topic_records, spread_by=["log_offset"], how="inner"
    ).select(
        *POSITION_COLUMNS,
        "sent_at",
        F.pmod(routing_key, "n_partitions").alias("new_partition")
    )
    watermarked_df = with_high_watermark(assigned_df).withColumn(
        "high_mark", F.greatest("high_mark", "sent_at")
    )
    positions_df = with_row_index(
        watermarked_df.drop("sent_at"),
        "new_offset",
        keys=["topic", "new_partition"],
        order=["high_mark", "partition_no", "log_offset"],
    )
    moves.replace(moves.folders(), positions_df)

    repartitioned_df = topic_records.join(moves.read(), POSITION_JOIN_KEYS).withColumns(
        {"partition_no": F.col("new_partition"), "log_offset": F.col("new_offset")}
    )
    new_log.replace(new_log.folders(), repartitioned_df, keep_layout=True)

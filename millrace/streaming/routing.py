"""Jobs that send each record of the log to exactly one of several tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from millrace.operators.joins import LookupTable
from millrace.operators.ordered import compute_block_watermarks, with_high_watermark
from millrace.operators.parsing import with_fields
from millrace.schemas import (
    TIMESTAMP,
    LOG_POSITION,
    LONG,
    PARSED_MESSAGE,
    PARTITION_COLUMNS,
    STRING,
    TOPIC_RECORD,
    columns,
)
from millrace.sources.scratch import cached, stored
from millrace.sources.tables import Batch, ParquetTable, TableSet
from millrace.sources.versioned import MergeTable
from millrace.streaming.runner import Schedule, start


class RoutedTables(TableSet):
    """One table of parsed messages for each target that a route names."""

    schema = columns(LOG_POSITION, columns(target_table=STRING), PARSED_MESSAGE)
    table_column = "target_table"


class UnroutedTable(ParquetTable):
    """Whole records that no active route takes, with the reason as their ``outcome``."""

    schema = columns(TOPIC_RECORD, outcome=STRING)


def route_topics(
    topic_records: DataFrame,
    topic_routes: DataFrame,
    targets: RoutedTables,
    held: UnroutedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Load many topics in one job, each into the table that its route names."""
    outcome = (
        F.when(~F.coalesce("enabled", F.lit(False)), "disabled")
        .when(F.col("target_table").isNull(), "no_target")
        .otherwise("loaded")
    )
    decided = topic_routes.select("topic", "target_table", outcome.alias("outcome"))
    routes = LookupTable(decided, ["topic"])

    def load(records: DataFrame, batch: Batch) -> None:
        is_loaded = F.col("outcome") == "loaded"
        with cached(records):
            routed = routes.join(records, spread_by=["log_offset"]).fillna(
                {"outcome": "no_route"}
            )
            targets.append(with_fields(routed.filter(is_loaded), "value_bytes"), batch)
            held.append(routed.filter(~is_loaded), batch)

    return start(topic_records, load, schedule)


class LatenessSplitTables(TableSet):
    """The tables ``main`` and ``late``: whole records, each with the mark it was judged by."""

    schema = columns(TOPIC_RECORD, high_mark=TIMESTAMP)
    table_column = "lane"


class HighMarks(MergeTable):
    """The latest send time seen so far in each partition."""

    schema = columns(topic=STRING, partition_no=LONG, high_mark=TIMESTAMP)
    keys = PARTITION_COLUMNS

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*PARTITION_COLUMNS).agg(
            F.max("high_mark").alias("high_mark")
        )


def divert_late_records(
    topic_records: DataFrame,
    tables: LatenessSplitTables,
    marks: HighMarks,
    schedule: Schedule,
    allowed_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Set aside records sent long before an earlier offset of their partition, dropping none.

    Batches must follow each partition's offset order, as a broker's do. Unlike with a watermark,
    where they begin and end does not change the result.
    """
    behind = micros_between("sent_at", "high_mark")
    lane = F.when(behind > allowed_seconds * MICROS_PER_SECOND, "late").otherwise(
        "main"
    )

    def divert(records: DataFrame, batch: Batch) -> None:
        # One pass fetches the batch and sums it up, both for judging it and for the new marks.
        with cached(records), stored(
            compute_block_watermarks(records), marks.storage
        ) as tops:
            marked = with_high_watermark(records, marks.read(), tops)
            tables.append(marked.withColumn("lane", lane), batch)
            # The marks move last, so a repeated batch is judged by the same marks as before.
            marks.merge(tops, batch)

    return start(topic_records, divert, schedule)

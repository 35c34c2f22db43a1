"""Individual ingest steps from a subscription to a warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.conventions import LOAD_INTERVAL, NULL_TEXT
from millrace.functions.payloads import decode_utf8
from millrace.operators.parsing import with_fields, with_typed_fields
from millrace.operators.product import distinct_batch_product
from millrace.operators.records import RowFormat, staged_as_warehouse_rows
from millrace.queries.workspace import FIXED_LOAD_TS, Workspace
from millrace.schemas import MESSAGE, PARSED_MESSAGE, POSITION_COLUMNS
from millrace.sources.tables import Batch
from millrace.sources.transport import SubscriptionFolder, envelopes_as_text
from millrace.streaming.ingest import MessageTable, WarehouseTable
from millrace.streaming.replay import StreamReplay
from millrace.streaming.runner import start

MICRO_BATCH_ROWS_PER_CORE = 2_500


def drained_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscription as a stream and return all delivered envelopes."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(SubscriptionFolder)
    start(
        workspace.stream("envelopes"), target.append, workspace.schedule()
    ).awaitTermination()
    return envelopes_as_text(target.read())


def micro_batched_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process an envelope backlog in micro-batches whose size limit is independent of the backlog."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(SubscriptionFolder)
    max_rows = MICRO_BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    envelopes_df = workspace.backlog("envelopes", max_rows=max_rows)
    start(envelopes_df, target.append, workspace.schedule()).awaitTermination()
    return envelopes_as_text(target.read())


def resumed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the envelopes in two runs that share a checkpoint."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(SubscriptionFolder)
    replay = StreamReplay(workspace.read("envelopes"), n_shares=2)
    replay.run(lambda stream_df: start(stream_df, target.append, workspace.schedule()))
    return envelopes_as_text(target.read())


def messages_parsed_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each micro-batch as a static DataFrame and pass it to a batch writer."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(MessageTable)

    def write_batch(envelopes_df: DataFrame, batch: Batch) -> None:
        target.append(with_fields(envelopes_df, "record_data"), batch)

    start(
        workspace.stream("envelopes", spread=True), write_batch, workspace.schedule()
    ).awaitTermination()
    return target.read()


def record_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log record's key and payload as UTF-8."""
    records_df = Workspace(spark, data_dir).read("topic_records")
    return records_df.select(
        *POSITION_COLUMNS,
        decode_utf8(F.col("key_bytes")).alias("record_key"),
        decode_utf8(F.col("value_bytes")).alias("payload"),
    )


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record as a message and flag whether parsing succeeded."""
    records_df = Workspace(spark, data_dir).read("topic_records", spread=True)
    parsed_df = with_fields(records_df, "value_bytes")
    return parsed_df.select(*POSITION_COLUMNS, "is_readable", *PARSED_MESSAGE.names)


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each envelope's payload fields into columns, keeping the original field names."""
    envelopes_df = Workspace(spark, data_dir).read("envelopes", spread=True)
    return with_typed_fields(envelopes_df, "record_data", MESSAGE).select(
        "message_id", *MESSAGE.names
    )


def load_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each envelope the load timestamp of its 10-second batch."""
    row_format = RowFormat(keep=["message_id"], publish_batch_seconds=LOAD_INTERVAL)
    return row_format.stamp(Workspace(spark, data_dir).read("envelopes")).drop(
        "record_data"
    )


def null_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert envelopes to warehouse rows, filling missing values with the string ``null``."""
    envelopes_df = Workspace(spark, data_dir).read("envelopes", spread=True)
    return RowFormat(null_text=NULL_TEXT, load_ts=FIXED_LOAD_TS).rows(envelopes_df)


def appended_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged messages to a copy of the warehouse table and return the result."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy("warehouse_rows", WarehouseTable)
    target.append(
        staged_as_warehouse_rows(workspace.read("staged_messages"), FIXED_LOAD_TS)
    )
    return target.read()


def staged_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each staged batch."""
    grouped_by_batch = (
        Workspace(spark, data_dir).read("staged_messages").groupBy("batch_id")
    )
    return grouped_by_batch.agg(F.count("*").alias("n_records"))


def counted_batch_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows the legacy loader wrote per staged batch, with their counts."""
    return distinct_batch_product(Workspace(spark, data_dir).read("staged_messages"))

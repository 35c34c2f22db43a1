"""Start streaming queries with a trigger, a checkpoint and stable micro-batch identifiers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.conventions import LOAD_INTERVAL
from millrace.session import session_settings
from millrace.sources.tables import Batch

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint configuration for a streaming query.

    With ``drain``, the job processes all available data and stops; otherwise it runs a batch every
    ``interval_seconds``. ``state_partitions`` sets the number of state store partitions for
    stateful jobs and is fixed by a checkpoint's first run. It defaults to the session's shuffle
    partitions.
    """

    checkpoint: str
    interval_seconds: float = LOAD_INTERVAL
    drain: bool = False
    state_partitions: int | None = None


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its identifier.

    The identifier is stable across retries and includes the checkpoint's query ID, so multiple
    streams, or one restarted from batch 0 with a new checkpoint, can write to the same table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, Batch(query_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if schedule.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    return writer.option("checkpointLocation", schedule.checkpoint).start()


def start_stateful(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], bool],
    schedule: Schedule,
    output_mode: str = "append",
    *,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Like :func:`start`, for stateful queries. ``write_batch`` returns whether it read the batch.

    Set ``state_on_disk`` for state that grows with traffic, to keep it in RocksDB rather than on
    the executor heap. State store settings already configured on the session are not overridden.
    """

    def write_and_update_state(batch_df: DataFrame, batch: Batch) -> None:
        # State only updates when a batch is evaluated, so force that even if it is already written.
        if not write_batch(batch_df, batch):
            batch_df.write.format("noop").mode("append").save()

    spark = stream.sparkSession
    defaults = _ROCKSDB_STATE_SETTINGS if state_on_disk else {}
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if schedule.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
    # A query copies the session's settings as it starts, so they can be restored right after.
    with session_settings(spark, settings):
        return start(stream, write_and_update_state, schedule, output_mode)

"""Replay a stored table as a stream, to process a backlog or test a job's restart behavior."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import DAY
from millrace.sources.scratch import write_scratch
from millrace.sources.storage import Storage
from millrace.streaming.runner import Schedule

MAX_BATCH_ROWS = 50_000_000

_MIN_FILE_ROWS = 8_000


def backlog_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    n_batches: int,
    condition: Column | str = "true",
    max_batch_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Read a Parquet table, optionally filtered by ``condition``, as a stream of micro-batches.

    The batch count is raised above ``n_batches`` as needed to keep each batch within
    ``max_batch_rows``. Batches consume whole files, so the table is read in place unless its files
    are too few or too large, in which case it is first rewritten to scratch storage.
    """
    df = spark.read.schema(schema).parquet(path)
    file_row_counts = df.groupBy("_metadata.file_path").count()
    n_files, rows_per_file = file_row_counts.agg(F.count("*"), F.max("count")).first()
    if n_files < n_batches or rows_per_file > max_batch_rows:
        filtered_df = df.filter(condition)
        n_rows = filtered_df.count()
        n_batches = max(n_batches, math.ceil(n_rows / max_batch_rows))
        rows_per_file = _rows_per_file(spark, n_rows, n_batches)
        path = write_scratch(
            spark, filtered_df.write.option("maxRecordsPerFile", rows_per_file)
        )
        n_files = math.ceil(n_rows / rows_per_file)
    files_per_batch = min(
        _chunk_size(n_files, n_batches), max_batch_rows // rows_per_file
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(path).filter(condition)


def drain_with_restart(
    start_job: Callable[[Schedule], StreamingQuery], schedule: Schedule
) -> None:
    """Stop a job after its first batch, then restart it from its checkpoint to drain the rest."""
    first_run = start_job(replace(schedule, drain=False, interval_seconds=365 * DAY))
    while first_run.isActive and not _has_triggered(first_run):
        first_run.awaitTermination(0.02)
    first_run.stop()
    first_run.awaitTermination()
    start_job(replace(schedule, drain=True)).awaitTermination()


def _has_triggered(query: StreamingQuery) -> bool:
    # A trigger with no input reports no progress, so check the status message too.
    return query.lastProgress is not None or query.status["message"].startswith(
        "Waiting"
    )


class StreamReplay:
    """Replay a DataFrame by moving it into a stream's source directory one chunk at a time.

    Rows are split into ``n_shares`` roughly equal chunks by the numeric column ``order_by``, or by
    storage order if it is omitted. Every row is delivered exactly once, unchanged.
    """

    def __init__(self, df: DataFrame, n_shares: int, order_by: str | None = None):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._storage = Storage(self._spark, _write_chunks(df, n_shares, order_by))
        self._storage.make_folder("delivered")
        chunk_dirs = (f"share={n}" for n in range(n_shares))
        self.waiting = [
            chunk_dir for chunk_dir in chunk_dirs if self._storage.exists(chunk_dir)
        ]

    def stream(self) -> DataFrame:
        """Return the delivered rows as a stream in which each batch reads all new files."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(
            self._storage.locate("delivered"), recursiveFileLookup=True
        )

    def deliver(self, n_shares: int | None = None) -> None:
        """Deliver the next ``n_shares`` chunks, or all remaining chunks by default."""
        for chunk_dir in self.waiting[:n_shares]:
            self._storage.move(chunk_dir, f"delivered/{chunk_dir}")
            self.waiting.remove(chunk_dir)

    def run(self, start_job: Callable[[DataFrame], StreamingQuery]) -> None:
        """Deliver and process one chunk at a time, restarting the job from its checkpoint."""
        while self.waiting:
            self.deliver(1)
            start_job(self.stream()).awaitTermination()


def _write_chunks(df: DataFrame, n_shares: int, order_by: str | None) -> str:
    sort_key = F.col(order_by) if order_by else F.monotonically_increasing_id()
    keyed_df = df.withColumn("share", sort_key)
    quantiles = [n / n_shares for n in range(1, n_shares + 1)]
    n_rows, bounds = keyed_df.agg(
        F.count("*"), F.percentile_approx("share", quantiles)
    ).first()
    chunk_id = sum(
        ((F.col("share") > bound).cast("int") for bound in (bounds or [])[:-1]),
        F.lit(0),
    )

    rows_per_file = _rows_per_file(df.sparkSession, n_rows, n_shares)
    writer = keyed_df.withColumn("share", chunk_id).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    return write_scratch(df.sparkSession, writer.partitionBy("share"))


def _rows_per_file(spark: SparkSession, n_rows: int, n_batches: int) -> int:
    # Each batch needs one file per core to avoid leaving cores idle.
    max_files = max(1, n_rows // (n_batches * _MIN_FILE_ROWS))
    return _chunk_size(
        n_rows, n_batches * min(max_files, spark.sparkContext.defaultParallelism)
    )


def _chunk_size(n_items: int, n_chunks: int) -> int:
    """Return a size that splits the items into ``n_chunks`` nearly equal chunks, or a few more."""
    size = math.ceil(n_items / n_chunks)
    return max(1, size if size * (n_chunks - 1) < n_items else size - 1)

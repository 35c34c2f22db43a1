"""Caching and materialization of intermediate results, tolerant of executor loss."""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from millrace.session import session_settings
from millrace.sources.storage import Storage

# Skip the _SUCCESS marker that Spark adds to every write, since nothing reads it.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Shuffle files are not needed after materialization, but would remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# On a mounted file system, Hadoop writes a checksum file per data file and, without its native
# library, spawns a process for each. Parquet page checksums give the same protection.
_PAGE_CHECKSUMS_ONLY = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}
_VERIFY_PAGE_CHECKSUMS = {"parquet.page.verify-checksum.enabled": "true"}


def shared_storage(spark: SparkSession) -> Storage:
    """Our folder below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        checkpoint_dir = context.getCheckpointDir()
    return Storage(spark, posixpath.join(checkpoint_dir, "millrace"))


def write_scratch(spark: SparkSession, writer: DataFrameWriter) -> str:
    """Write Parquet files to a new shared directory that is deleted on application exit."""
    storage = shared_storage(spark)
    scratch_dir = storage.new_folder("step-")
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.options(**NO_SUCCESS_MARKER).parquet(storage.locate(scratch_dir))
    # On an object store, an empty write does not create the directory.
    storage.make_folder(scratch_dir)
    storage.remove_own(scratch_dir, at_exit=True)
    return storage.locate(scratch_dir)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This avoids recomputation and truncates the lineage in a way that survives executor loss.
    Unlike ``checkpoint()``, it preserves column pruning and size statistics.
    """
    spark = rows.sparkSession
    writer = rows.write.options(**_PAGE_CHECKSUMS_ONLY).partitionBy(*partition_by)
    path = write_scratch(spark, writer)
    return (
        spark.read.schema(rows.schema).options(**_VERIFY_PAGE_CHECKSUMS).parquet(path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def stored(rows: DataFrame, storage: Storage) -> Iterator[DataFrame]:
    """Eagerly write a DataFrame to a hidden directory that is deleted when the context exits.

    Unlike :func:`materialize`, this does not accumulate files when called for every micro-batch.
    """
    scratch_dir = storage.new_folder("_steps/")
    try:
        rows.write.options(**NO_SUCCESS_MARKER).parquet(storage.locate(scratch_dir))
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            storage.locate(scratch_dir)
        )
    finally:
        storage.remove_own(scratch_dir)

"""DataFrame helpers and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small

_MAX_ID = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_key() -> Column:
    """Build a ``doc_key`` to identify and sort documents even if ``doc_id`` is null or duplicated.

    Rows with the same id and text are treated as one document. Null ids sort last.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash")).alias(
        "doc_key"
    )


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join documents to a materialized results table on ``doc_key``.

    Each input row is packed into a ``row`` struct to avoid column name collisions with the results.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), doc_key())
    return keyed_docs.join(broadcast_if_small(results), "doc_key", "left")


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by consecutive ids, partitioning round-robin to avoid skew from hash partitioning."""
    keyed_df = df.withColumn(id_col, F.col(id_col).cast("int"))
    return keyed_df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark's default is 16 times as large. Both the JVM and the Python worker buffer a few batches
    off-heap and do not release that memory afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2**22)

"""Reproduce the legacy loader's per-batch Cartesian product of names, ids and timestamps.

No ingest job uses this. It exists for comparison with tables written by the legacy loader.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.identifiers import or_null_text
from millrace.operators.records import STAGED_FIELDS
from millrace.schemas import PARSED_MESSAGE

# A tile cross joins three chunks of this many rows, so it produces at most 32,768 rows.
_CHUNK_ROWS = 32


def batch_product(
    staged_messages: DataFrame, max_batch_rows: int | None = None
) -> DataFrame:
    """Return the n^3 field combinations for each batch of n rows, with ``null`` as a string.

    Each batch is split into chunks, and each triple of chunks forms a tile that one task explodes.
    This distributes the output of a single large batch across the cluster.
    """
    if max_batch_rows is not None:
        _validate_batch_sizes(staged_messages, max_batch_rows)
    return _cross_join_fields(_cast_to_strings(staged_messages))


def distinct_batch_product(staged_messages: DataFrame) -> DataFrame:
    """Return the distinct rows of :func:`batch_product` with their counts in ``n_copies``.

    Avoids generating duplicates by cross joining each field's distinct values and multiplying
    their counts.
    """
    fields = PARSED_MESSAGE.names
    values = _cast_to_strings(staged_messages).unpivot(
        "batch_id", fields, "field", "value"
    )
    value_counts = values.groupBy("batch_id", "field", "value").count()
    rank = F.row_number().over(Window.partitionBy("batch_id", "field").orderBy("value"))
    pivoted = (
        value_counts.withColumn("rank", rank)
        .groupBy("batch_id", "rank")
        .pivot("field", fields)
        .agg(F.max(F.struct("value", "count")))
    )
    return _cross_join_fields(pivoted).select(
        "batch_id",
        *(F.col(field)["value"].alias(field) for field in fields),
        math.prod(F.col(field)["count"] for field in fields).alias("n_copies"),
    )


def _cast_to_strings(staged_messages: DataFrame) -> DataFrame:
    strings = staged_messages.select("batch_id", *map(or_null_text, STAGED_FIELDS))
    return strings.toDF("batch_id", *PARSED_MESSAGE.names)


def _cross_join_fields(messages: DataFrame) -> DataFrame:
    """Cross join the non-null values of the three fields within each batch."""
    chunks = _chunk_messages(messages)
    first_field, *other_fields = PARSED_MESSAGE.names

    tiles = chunks.select(
        "batch_id", "n_chunks", F.col("chunk").alias("tile"), first_field
    )
    for field in other_fields:
        tiles = (
            tiles.withColumn("chunk", F.explode(F.sequence(F.lit(1), "n_chunks")))
            .join(chunks.select("batch_id", "chunk", field), ["batch_id", "chunk"])
            .withColumn("tile", F.col("tile") * F.col("n_chunks") + F.col("chunk"))
        )

    # Tiles are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    n_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = tiles.repartition(n_partitions, "batch_id", "tile").select(
        "batch_id", *PARSED_MESSAGE.names
    )
    for field in PARSED_MESSAGE.names:
        df = df.withColumn(field, F.explode(field))
    return df


def _chunk_messages(messages: DataFrame) -> DataFrame:
    # The window puts each batch in one task, but a batch is only the cube root of its output size.
    window = Window.partitionBy("batch_id")
    fields = PARSED_MESSAGE.names
    numbered = messages.select(
        "batch_id",
        F.ceil(F.count("*").over(window) / _CHUNK_ROWS).alias("n_chunks"),
        F.ceil(F.row_number().over(window.orderBy(*fields)) / _CHUNK_ROWS).alias(
            "chunk"
        ),
        *fields,
    )
    return numbered.groupBy("batch_id", "n_chunks", "chunk").agg(
        *(F.collect_list(field).alias(field) for field in fields)
    )


def _validate_batch_sizes(staged_messages: DataFrame, limit: int) -> None:
    oversized = (
        staged_messages.groupBy("batch_id")
        .count()
        .filter(F.col("count") > limit)
        .first()
    )
    if oversized is not None:
        raise ValueError(
            f"batch {oversized.batch_id} has {oversized['count']} rows, more than {limit}"
        )

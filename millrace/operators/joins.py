"""Many-to-one joins that stay parallel when a single key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.operators.layout import coalesce_for_sketching

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
# A key is split into parts of about this share of all rows, which bounds the number of hot keys.
_SALT_BUCKET_FRACTION = 1 / 4096
_MIN_SALT_BUCKET_ROWS = 1_000


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table is small enough to broadcast. Only one of few rows is read for its bytes."""
    if (n_rows := table.count()) > MAX_BROADCAST_ROWS:
        return False
    if all(isinstance(field.dataType, NumericType) for field in table.schema):
        return 16 * len(table.columns) * n_rows <= MAX_BROADCAST_BYTES
    (n_bytes,) = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcasting if its measured size allows that."""
    return F.broadcast(table) if fits_broadcast(table) else table


class LookupTable:
    """A table with one or a few rows per key, to be joined to many rows.

    Its size is measured once. A small table is broadcast; a larger one is joined by
    :func:`salted_join`, so that neither its growth nor a hot key can overload a task. Measuring
    computes the table, so a costly one should be stored first.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.is_small = fits_broadcast(table)

    def join(
        self, rows: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table to rows whose ``spread_by`` columns vary within a key."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join a table with few rows per key, splitting each hot key by a hash of ``spread_by``.

    A first pass over the rows' keys finds the hot ones, and only their table rows are copied.
    That pass decides how the work is spread, never what the result is.
    """
    n_parts = _salt_buckets_per_key(rows, keys)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), n_parts))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def _salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """The number of parts that a key is split into, from a frequent-items sketch of the rows."""
    # As text, equal keys hash alike even where the two sides type them differently.
    key = F.xxhash64(*(F.col(name).cast("string") for name in keys))
    n_hot = round(1 / _SALT_BUCKET_FRACTION)
    sketch = F.call_function("approx_top_k", key, F.lit(n_hot), F.lit(4 * n_hot))
    n_rows, frequent = coalesce_for_sketching(rows).agg(F.count("*"), sketch).first()

    part_rows = max(n_rows * _SALT_BUCKET_FRACTION, _MIN_SALT_BUCKET_ROWS)
    hot = {
        item: math.ceil(count / part_rows)
        for item, count in frequent
        if count > part_rows
    }
    if not hot:
        return F.lit(1)
    parts = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    return F.when(key.isin(list(hot)), parts[key]).otherwise(1)

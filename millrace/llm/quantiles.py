"""Mergeable quantile sketches with a relative error bound (DDSketch: Masson et al., VLDB 2019).

A sketch is a histogram with logarithmic bins, stored as a table. Sketches merge by summing counts,
so they can be persisted, updated incrementally and rolled up, and the result is independent of
partitioning. The number of bins depends on the value range, not the row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold fall into bin 0, which represents zero.
_MIN_INDEXABLE_VALUE = 1e-6


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch ``(*keys, bin, n)`` of a non-negative column, ignoring nulls."""
    log_index = F.log(
        F.greatest(F.col(value_col) / _MIN_INDEXABLE_VALUE, F.lit(1.0))
    ) / math.log(_BUCKET_GROWTH_FACTOR)
    non_null_rows = df.filter(F.col(value_col).isNotNull())
    return non_null_rows.groupBy(*keys, F.ceil(log_index).alias("bin")).agg(
        F.count("*").alias("n")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained or unioned sketches into one sketch per ``keys`` group."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and one column per named quantile for each ``keys`` group."""
    window = Window.partitionBy(*keys)
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("bin")),
            "total": F.sum("n").over(window),
        }
    )
    bin_center = (
        _MIN_INDEXABLE_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, "bin")
        * (1 - RELATIVE_ERROR)
    )
    bin_value = F.when(F.col("bin") > 0, bin_center).otherwise(0.0)
    quantile_cols = (
        F.min(F.when(F.col("so_far") >= probability * F.col("total"), bin_value)).alias(
            name
        )
        for name, probability in probabilities.items()
    )
    return cumulative_counts.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)

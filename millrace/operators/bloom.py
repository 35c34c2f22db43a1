"""A Bloom filter stored as a table, so it can exceed the memory of a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a value sets one bit in each of
the eight words of a single row. It is built by aggregation and probed by join, both on a hash key.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.layout import coalesce_for_sketching
from millrace.schemas import LONG, columns

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# 16 bits per value (about 2.3 bytes in storage) gives a false positive rate of about 0.1%.
_VALUES_PER_BLOCK = 32
_BLOCKS_PER_FILE = 1_000_000

BLOOM_FILTER = columns(n_blocks=LONG, block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter for a column, sized by its approximate distinct count."""
    n_distinct = (
        coalesce_for_sketching(df)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value_col)))
        .first()[0]
    )
    n_blocks = max(1, math.ceil(n_distinct / _VALUES_PER_BLOCK))
    blocks_df = df.groupBy(
        F.lit(n_blocks).alias("n_blocks"), _block(value_col, n_blocks)
    ).agg(
        *(
            F.bit_or(_bit_mask(value_col, word_col)).alias(word_col)
            for word_col in _WORD_COLUMNS
        )
    )
    return blocks_df.repartition(math.ceil(n_blocks / _BLOCKS_PER_FILE), "block")


def with_might_contain(
    df: DataFrame, output_col: str, value_col: str, bloom_df: DataFrame
) -> DataFrame:
    """Flag rows whose value might be in the Bloom filter. Input values should be distinct."""
    first_block = bloom_df.select("n_blocks").first()
    if first_block is None:
        return df.withColumn(output_col, F.lit(False))
    joined_df = df.select("*", _block(value_col, first_block.n_blocks)).join(
        bloom_df, "block", "left"
    )
    all_bits_set = F.least(
        *(F.col(c).bitwiseAND(_bit_mask(value_col, c)) != 0 for c in _WORD_COLUMNS)
    )
    return joined_df.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _block(value_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(n_blocks)).alias("block")


def _bit_mask(value_col: str, word_col: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash(F.lit(word_col), value_col)
    )

"""Extract the main text of web pages using shallow text features (Kohlschütter, WSDM 2010).

Each page is flattened into text blocks. A decision tree classifies each block by its word count
and link density, those of its two neighbours, and its page region. Only the flattening runs in
Python; the features and the tree are Spark expressions, and no shuffle is needed.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.batches import iter_chunk_slices
from millrace.llm.decision_tree import Tree, classify, fit_tree
from millrace.llm.documents import null_to_empty, limit_arrow_batch_size
from millrace.llm.html_blocks import BLOCKS_SCHEMA, extract_text_blocks

_FLAG_FEATURES = ("is_heading", "in_article", "in_furniture", "beside_article")


def train_block_classifier(
    labelled_pages: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_leaf: int = 8,
) -> Tree:
    """Fit a tree to ``html`` pages labelled with ``main_text`` (blocks separated by blank lines).

    Inputs with more than ``max_blocks`` blocks are downsampled to that size by hash. Nulls are
    treated as empty strings, and an input with no blocks produces a tree that keeps every block.
    """
    main_blocks = F.split(null_to_empty("main_text"), "\n\n").alias("wanted")
    pages = labelled_pages.select(
        _extract_blocks(F.col("html")).alias("blocks"), main_blocks
    )

    def build_example(block: Column, features: dict[str, Column]) -> Column:
        return F.struct(
            F.xxhash64(block, *features.values()).alias("draw"),
            F.array_contains("wanted", block["text"]).alias("is_main"),
            *(value.alias(name) for name, value in features.items()),
        )

    examples = pages.select(F.inline(_map_blocks(F.col("blocks"), build_example)))
    sample = (
        examples.orderBy("draw", "is_main").limit(max_blocks).drop("draw").toArrow()
    )
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = columns.pop("is_main")
    return fit_tree(columns, labels, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Replace each page's ``html`` with its main ``text`` and that text's length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. A null page, or one with no main text, produces an empty string. Rows are
    processed independently, regardless of length. Existing ``text`` and ``n_chars`` columns are
    overwritten; other columns are preserved.
    """

    def get_text_if_main(block: Column, features: dict[str, Column]) -> Column:
        return F.when(classify(tree, features), block["text"])

    limit_arrow_batch_size(pages.sparkSession)
    text = F.array_join(_map_blocks(F.col("html"), get_text_if_main), "\n\n")
    extracted = pages.withColumn("html", _extract_blocks(F.col("html"))).withColumn(
        "text", text
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def _extract_blocks(html: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_SCHEMA))

    @F.arrow_udf(BLOCKS_SCHEMA)
    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = (
            pages[rows].cast(pa.binary()).fill_null(b"").to_pylist()
            for rows in iter_chunk_slices(pages)
        )
        parsed_chunks = (
            [extract_text_blocks(page.decode(errors="replace")) for page in chunk]
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(chunk, arrow_type) for chunk in parsed_chunks]
        )

    return parse_pages(html)


def _map_blocks(
    blocks: Column, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Apply ``func(block, features)`` to each block. Features of missing neighbours default to 0."""

    def build_features(index: Column) -> dict[str, Column]:
        numeric_features = {
            f"{position}_{metric}": F.coalesce(
                F.get(blocks, index + offset)[metric], F.lit(0)
            )
            for position, offset in {"previous": -1, "own": 0, "next": 1}.items()
            for metric in ("n_words", "link_density")
        }
        return numeric_features | {
            flag: F.get(blocks, index)[flag].cast("int") for flag in _FLAG_FEATURES
        }

    return F.transform(blocks, lambda block, index: func(block, build_features(index)))

"""BPE encoding and decoding, using a lexicon of frequent words to speed up encoding.

A few distinct words account for most of a corpus. These are counted across the corpus, BPE-encoded
once, and compiled with their token ids into a minimal transducer that every executor memory-maps.
Only words missing from the lexicon are encoded on the fly. The lexicon affects encoding speed but
never the output.
"""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import (
    to_binary_array,
    build_byte_mask,
    iter_chunk_slices,
    flatten_to_bytes,
)
from millrace.llm.documents import limit_arrow_batch_size
from millrace.llm.transducer import Transducer, compile_transducer
from millrace.llm.vocabulary import Vocabulary, merge_by_mask, concat_lists
from millrace.sources.scratch import materialize, shared_storage

DEFAULT_LEXICON_SIZE = 100_000

_MAX_LEXICON_WORD_BYTES = 64
_CHUNK_BYTES = 2**20
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = build_byte_mask(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


class Codec:
    """Column functions that convert between text and token ids, matching the tokenizers library.

    Special tokens in the text are recognised but never added, and there is no truncation or
    padding. A null text or id list is treated as empty. Values are processed independently, so
    duplicate rows and other columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, words: list[bytes]):
        self.vocabulary = vocabulary
        lexicon = compile_transducer(
            dict(zip(words, vocabulary.encode_words(words).to_pylist()))
        )
        self.lexicon_file = _distribute_file(spark, lexicon)

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        lexicon_size: int = DEFAULT_LEXICON_SIZE,
    ) -> "Codec":
        """Build a codec from up to ``lexicon_size`` of the most frequent words in ``text``."""
        is_short = F.length("word") <= _MAX_LEXICON_WORD_BYTES
        word_counts = materialize(count_words(docs).filter(is_short & (F.col("n") > 1)))
        top_words = word_counts.filter(
            F.col("n") > _find_frequency_cutoff(word_counts, lexicon_size)
        )
        return cls(
            docs.sparkSession, vocabulary, top_words.toArrow()["word"].to_pylist()
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as an array of token ids."""
        vocabulary = self.vocabulary
        lexicon_file = self.lexicon_file

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, vocabulary, lexicon_file)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text."""
        vocabulary = self.vocabulary

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.decode(id_lists)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one UDF call, returning a struct of ``ids`` and ``decoded``."""
        vocabulary = self.vocabulary
        lexicon_file = self.lexicon_file

        @F.arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _encode_batches(batches, vocabulary, lexicon_file):
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(text)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_size: int = DEFAULT_LEXICON_SIZE
) -> DataFrame:
    """Tokenize each row's text, adding or overwriting the ``ids`` and ``n_tokens`` columns."""
    ids = Codec.for_corpus(docs, vocabulary, lexicon_size).encode(F.col("text"))
    return docs.withColumn("ids", ids).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` (as bytes, including its leading space) and its count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], 8 * _CHUNK_BYTES):
                words, counts = _words(batch["text"][rows])[0].value_counts().flatten()
                yield pa.record_batch({"word": words.cast(pa.binary()), "n": counts})

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _find_frequency_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return a frequency that at most ``max_words`` words exceed.

    Uses a histogram because a top-k query would make every task send ``max_words`` rows.
    """
    buckets = (
        word_counts.groupBy(F.ceil(32 * F.log2("n")))
        .agg(F.max("n"), F.count("*"))
        .collect()
    )
    for _, max_frequency, bucket_size in sorted(buckets, reverse=True):
        max_words -= bucket_size
        if max_words < 0:
            return max_frequency
    return 0


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that precedes a word. Return the words and per-text offsets."""
    data, text_offsets = flatten_to_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_WHITESPACE_LEAD_BYTES[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, lexicon_file: str
) -> Iterator[pa.ListArray]:
    lexicon = Transducer(SparkFiles.get(lexicon_file))
    for chunk in (
        texts[rows]
        for texts in batches
        for rows in iter_chunk_slices(texts, _CHUNK_BYTES)
    ):
        words, offsets = _words(chunk)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
        fallback_ids = vocabulary.encode_words(words.dictionary.filter(~in_lexicon))
        yield concat_lists(
            merge_by_mask(in_lexicon, lexicon_ids, fallback_ids).take(words.indices),
            offsets,
        )


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to all executors, including any that start later, and return its name."""
    storage = shared_storage(spark)
    folder = storage.new_folder("lexicon-")
    name = f"{uuid4().hex}.lexicon"
    storage.create_file(f"{folder}/{name}", content)
    storage.remove_own(folder, at_exit=True)
    spark.sparkContext.addFile(storage.qualified(f"{folder}/{name}"))
    return name

"""Predefined queries that run the corpus operators on a directory of input tables.

Each query applies one operator to a whole table. When the operator's output is as large as the
corpus, the query returns counts and digests instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import Codec
from millrace.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    get_turn_segment,
)
from millrace.llm.decontamination import find_contamination
from millrace.llm.html_examples import generate_example_pages
from millrace.llm.html_extraction import extract_main_text, train_block_classifier
from millrace.llm.inputs import read_table, get_surrogate_key, load_word_vocabulary
from millrace.llm.licenses import scan_licenses
from millrace.llm.pii import replace_pii
from millrace.llm.quality import judge_quality
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.suffix_dedup import remove_repeats
from millrace.llm.warc import archive_pages, list_archived_pages
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize, shared_storage


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record and payload metadata."""
    storage = shared_storage(spark)
    archive_dir = storage.new_folder("archive-")
    archive_pages(read_table(spark, data_dir, "pages"), storage.qualified(archive_dir))
    storage.remove_own(archive_dir, at_exit=True)
    records = list_archived_pages(spark, storage.qualified(archive_dir))
    return records.withColumn(
        "payload_digest", F.substring_index("payload_digest", ":", -1)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document contains or declares, and their most restrictive terms."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn("license_ids", F.array_join("license_ids", ","))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    round_trip = Codec.for_corpus(docs, load_word_vocabulary()).round_trip(
        F.col("text")
    )
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        _size_as_long(F.col("coded.ids")).alias("n_tokens"),
        _sha256(F.array_join(F.col("coded.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages, train_block_classifier(generate_example_pages(spark))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long(item_ids).alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of duplicate text removed per document and a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _size_as_long(F.col("removed")).alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask.

    Long conversations are split into segments that are formatted and parsed in parallel. Partial
    SHA-256 digests cannot be merged, so the segments' texts are shuffled and concatenated before
    hashing. For single-segment conversations, only the digests are shuffled again.
    """
    # A struct key makes the join null-safe.
    join_key = F.struct("conv_id").alias("key")
    formatted = F.col("formatted")
    segment_counts = (
        turns.select(join_key, get_turn_segment()).distinct().groupBy("key").count()
    )
    multi_segment_lookup = LookupTable(
        materialize(segment_counts.filter("count > 1")), ["key"]
    )
    parsed_segments = format_conversations(turns).select(
        join_key,
        "segment",
        ChatTemplate().parse(formatted).alias("turns"),
        F.array_join(extract_masked_texts(formatted, F.col("loss_mask")), "").alias(
            "trained"
        ),
        F.length(formatted).alias("formatted_chars"),
    )
    is_multi_segment = F.col("count").isNotNull()

    def aggregate_digest(text: Column) -> Column:
        part = F.when(is_multi_segment, text).otherwise(_sha256(text)).alias("part")
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("segment"), "segment", part))
        )
        concatenated = F.array_join(sorted_parts["part"], "")
        return F.when(F.bool_or(is_multi_segment), _sha256(concatenated)).otherwise(
            concatenated
        )

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    conversations = multi_segment_lookup.join(
        parsed_segments, spread_by=["segment"]
    ).groupBy("key.conv_id")
    return conversations.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        aggregate_digest(F.col("trained")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = judge_quality(read_table(spark, data_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, get_surrogate_key(spark))


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def _size_as_long(values: Column) -> Column:
    return F.size(values).cast("long")

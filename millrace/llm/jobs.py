"""Corpus operators registered as named jobs. List them with ``python -m millrace.llm --list``."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import (
    bpe,
    chat,
    decontamination,
    html_extraction,
    licenses,
    pii,
    quality,
    simhash,
    suffix_dedup,
    warc,
    warc_source,
)
from millrace.llm.html_examples import generate_example_pages
from millrace.llm.inputs import SURROGATE_KEY_SETTING
from millrace.llm.vocabulary import Vocabulary
from millrace.settings import Job


def read_archive(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = warc_source.COLUMNS,
    where: str = "true",
) -> DataFrame:
    """Read the WARC records that match a SQL predicate on the selected columns."""
    return warc_source.read_warc(spark, path, columns, where)


def extract_text(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Extract main text with a decision tree trained on ``labelled`` or the built-in examples."""
    labelled = (
        generate_example_pages(pages.sparkSession) if labelled is None else labelled
    )
    classifier = html_extraction.train_block_classifier(labelled)
    return html_extraction.extract_main_text(pages, classifier)


def replace_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with surrogates, under the key in spark.millrace.surrogate.secret."""
    return pii.replace_pii(docs, docs.sparkSession.conf.get(SURROGATE_KEY_SETTING))


def tokenize(
    docs: DataFrame, vocabulary_file: str, lexicon_words: int = bpe.DEFAULT_LEXICON_SIZE
) -> DataFrame:
    """Add token ids to each document, using the vocabulary in a local JSON file."""
    vocabulary = Vocabulary(Path(vocabulary_file).read_text(encoding="utf-8"))
    return bpe.encode_documents(docs, vocabulary, lexicon_words)


JOBS = {
    function.__name__: Job(function)
    for function in (
        read_archive,
        warc.archive_pages,
        warc.list_archived_pages,
        extract_text,
        licenses.scan_licenses,
        quality.sketch_signals,
        quality.judge_quality,
        quality.drop_low_quality,
        simhash.near_duplicate_groups,
        simhash.drop_near_duplicates,
        suffix_dedup.remove_repeats,
        decontamination.find_contamination,
        decontamination.drop_contaminated,
        replace_personal_data,
        chat.format_conversations,
        tokenize,
    )
}

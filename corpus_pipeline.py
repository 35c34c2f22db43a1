"""Convert raw documents into training tokens.

Each stage consumes the full output of the previous one. Results are materialized as Parquet
under ``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_documents
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.inputs import read_table, get_surrogate_key, load_word_vocabulary
from millrace.llm.pii import replace_pii
from millrace.llm.quality import drop_low_quality
from millrace.llm.simhash import drop_near_duplicates
from millrace.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or outliers in their group."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Those with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Null text stays null."""
    pseudonymized = replace_pii(docs, get_surrogate_key(spark), count_as=None)
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ``ids``. Null text yields no tokens."""
    encoded = encode_documents(docs, load_word_vocabulary())
    return encoded.select("doc_id", "lang", "source", "ids", "n_tokens")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage except the last passes extra columns through unchanged. All stages handle empty
    tables and nulls.
    """
    return materialize(_run_last_stage(spark, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("millrace corpus pipeline").getOrCreate()
    _run_last_stage(spark, args.data_dir).write.parquet(args.output)


def _run_last_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    *upstream_stages, last_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()

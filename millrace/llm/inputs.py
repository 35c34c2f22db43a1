"""Load inputs for the built-in pipelines: tables, the vocabulary and the surrogate key."""

import os
import posixpath
import warnings
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.vocabulary import Vocabulary
from millrace.sources.storage import Storage

SURROGATE_KEY_SETTING = "spark.millrace.surrogate.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Repartition a single file with too few row groups across all cores."""
    path = posixpath.join(str(data_dir), f"{name}.parquet")
    df = spark.read.parquet(path)
    storage = Storage(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    if storage.is_file() and 2 * storage.parquet_size()[1] < n_cores:
        return df.repartition(n_cores)
    return df


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase 49,408-token vocabulary. The directory defaults to ``TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path.read_text(encoding="utf-8"))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates, or warn and use a public trial key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        message = f"{SURROGATE_KEY_SETTING} is not set, so anyone can test guesses at the originals"
        warnings.warn(message, stacklevel=2)
    return key or "trial"

"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

_SYLLABLES = "ka lo mi ne su ta ri po ve du é ñá".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "one TWO",
    "İstanbul ΣΟΦΟΣ straße e\u0301 \u00a0wide\u2003space\u3000\u0085",
    "日本語のテキスト 👩\u200d👩\u200d👧",
    "nul\x00inside and \x1c\x1f controls\x7f",
    "it's  they'LL 'tis ''s 3.14 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "a" * 700,
    "ab " * 400,
    "line\n\nline\r\nline\n \n \nline",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row doc_key count first fingerprint component_id counts kind limits kept base_failed n_words "
    "start end token words n_matches is_first removed ids n_tokens replacements n_replaced pattern "
    "digest license_id blocks n_chars payload record_type turns loss_mask segment _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(3)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts and append edge cases, a very long text, and null and duplicate IDs."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 40_000)], start=-2)
    )
    return [
        *rows,
        rows[0],
        (None, generate_text(-2, 60)),
        (rows[1][0], generate_text(-3, 60)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = [name for name in [*_CONFLICTING_COLUMNS, "a.b"] if name not in df.columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))

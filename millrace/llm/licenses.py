"""Detect licenses by matching digests of their canonical text.

Copies of a license differ in case, layout, punctuation, spelling, copyright lines and the holder's
name. Once these are normalized, a copy has the original's digest, so a scan is a single hash join.
There is no fuzzy matching, so a reworded license is not mistaken for the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import doc_key, let, null_to_empty
from millrace.llm.license_catalog import TERMS, load_known_licenses
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize

# Equivalent spellings from the SPDX matching guidelines, with spaces removed.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "copyrightowner": "copyrightholder",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "programme": "program",
    "favour": "favor",
    "whilst": "while",
    "https": "http",
}
# Matches a copyright notice and an optional trailing "all rights reserved", but not a sentence
# that merely starts with the word "copyright".
_COPYRIGHT_LINE = (
    r"[^\p{L}\n©(]*+(?:copyright[ :]*+(?:©|\(c\)|[\d<\[{])|©|\(c\) *+\d{4}).*+"
    r"(?:\P{L}++all rights reserved)?"
)
_LIST_MARKER = r"[^\p{L}\p{N}\n]*+(?:\d\d?|[a-z]|[ivx]{2,4})[.)](?= )"
# The text before and after the copyright holder's name in short license templates.
_HOLDER_DELIMITERS = {
    "neitherthenameof": "northenamesof",
    "softwareisprovidedby": "asisand",
    "innoeventshall": "beliable",
}


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find the licenses that match each document's full text, or one of its paragraphs or lines.

    Returns ``doc_id``, the ``digest`` of the full canonical text, ``is_license_text`` if that
    digest is known, all ``license_ids`` found, and the most restrictive of their ``terms``.
    ``known`` has the schema of :func:`load_known_licenses`, which provides the default.

    Null or empty text has the digest of the empty string and no license. Rows with the same id and
    text are deduplicated, and a null id is treated like any other. Text listed under several
    license ids matches all of them. Other columns are ignored, and empty input gives empty output.
    """
    known = load_known_licenses(docs.sparkSession) if known is None else known
    units = docs.select(
        doc_key(), "doc_id", F.posexplode(let(_canonicalize_lines(), _hash_text_units))
    )
    units = units.withColumnsRenamed({"pos": "unit_no", "col": "digest"})
    joined = LookupTable(materialize(_group_by_digest(known)), ["digest"]).join(
        units, spread_by=["doc_key"]
    )

    is_full_text = F.col("unit_no") == 0
    matches = F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses"))))
    return (
        joined.filter(is_full_text | F.col("licenses").isNotNull())
        .groupBy("doc_key", "doc_id")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.bool_or(is_full_text & F.col("licenses").isNotNull()).alias(
                "is_license_text"
            ),
            F.sort_array(F.array_distinct(matches["license_id"])).alias("license_ids"),
            F.try_element_at(matches["terms"], F.lit(-1)).alias("terms"),
        )
        .drop("doc_key")
    )


def _group_by_digest(known: DataFrame) -> DataFrame:
    canonical = known.select(
        "license_id",
        "terms",
        _join_canonical_lines(_canonicalize_lines()).alias("canonical"),
    )
    strictness = F.array_position(F.lit(list(TERMS)), F.col("terms")).alias(
        "strictness"
    )
    return (
        canonical.filter("canonical <> '' AND license_id IS NOT NULL")
        .groupBy(F.sha2("canonical", 256).alias("digest"))
        .agg(
            F.collect_set(F.struct(strictness, "license_id", "terms")).alias("licenses")
        )
    )


def _canonicalize_lines() -> Column:
    """Normalize ``text`` to lines of lowercase letters and digits with canonical spelling."""
    text = F.replace(F.lower(null_to_empty("text")), F.lit("&"), F.lit("and"))
    text = F.regexp_replace(text, f"(?md)^(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", "")
    text = F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]++", "")
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        _SPELLING_VARIANTS.items(),
        text,
    )


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines and strip the copyright holder's name."""
    holder_pattern = "|".join(
        f"(?<={prefix}).{{1,80}}?(?={suffix})"
        for prefix, suffix in _HOLDER_DELIMITERS.items()
    )

    def strip_holder(text: Column) -> Column:
        return F.when(
            text.contains("beliable"), F.regexp_replace(text, holder_pattern, "")
        ).otherwise(text)

    return let(F.replace(lines, F.lit("\n")), strip_holder)


def _hash_text_units(lines: Column) -> Column:
    """Return the distinct digests of the full text (always first), its paragraphs and its lines."""
    paragraphs = F.when(
        lines.contains("\n\n"),
        F.transform(F.split(lines, "\n\n+"), _join_canonical_lines),
    )
    units = F.concat(
        F.array(_join_canonical_lines(lines)),
        paragraphs.otherwise(F.array()),
        F.split(lines, "\n"),
    )
    return F.array_distinct(F.transform(units, lambda unit: F.sha2(unit, 256)))

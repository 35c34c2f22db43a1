"""Pseudonymize PII and secrets with realistic surrogates.

A placeholder such as ``<EMAIL>`` teaches a model to emit placeholders and conflates entities.
Instead, each entity gets one corpus-wide surrogate that is derived from a secret key and preserves
its kind, format, script and gender. Surrogates are checked for collisions with each other and with
real entities, so the mapping is one-to-one.

The implementation uses only Spark expressions, joins and aggregations. Collision checks run on
distinct entities, so an address that appears in a third of all documents is still a single row.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import pii_names
from millrace.llm.documents import join_doc_results, doc_key, let
from millrace.llm.pii_kinds import (
    ENTITY_KINDS,
    RIGHT_WORD_BOUNDARY,
    LEFT_WORD_BOUNDARY,
    KeyedRandom,
    EntityKind,
)
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize

_MAX_ATTEMPTS = 64
_FORMS = [
    (name, *form) for name, kind in ENTITY_KINDS.items() for form in kind.forms.items()
]
_ANY_FORM_PATTERN = "|".join(f"(?:{prefix})(?:{value})" for _, prefix, value in _FORMS)
# No form starts with two lowercase words, so most positions are rejected without trying each form.
_MENTION_START_LOOKAHEAD = r"(?!\p{Ll}++(?:[,.]\s|\s\p{Ll})|\s)"


def replace_pii(
    docs: DataFrame, secret_key: str, count_as: str | None = "n_replaced"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``count_as``.

    Null text, empty text and text without matches are unchanged. Duplicate rows are rewritten
    identically, regardless of ``doc_id``. Other columns are preserved, except that an existing
    ``count_as`` column is overwritten. Empty input gives empty output.

    The same key produces the same surrogates across runs, except for entities that collide with an
    entity present in only one run. Entities are written to the shared scratch directory and the
    key appears in query plans, so protect both as you would the corpus itself.
    """
    mentions = materialize(find_mentions(docs))
    surrogates = LookupTable(
        assign_surrogates(mentions, secret_key), ["kind", "identity"]
    )
    replacement = _dispatch_by_kind(
        lambda kind: kind.write(F.col("surface"), F.col("surrogate"))
    )
    part = F.struct("mention_no", "part_no", "lead", replacement.alias("written"))
    edits = (
        surrogates.join(mentions, spread_by=["doc_key"], how="inner")
        .select("doc_key", "names", part.alias("part"))
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_set("part")).alias("parts"),
            F.max("names").alias("names"),
        )
    )

    def rebuild_text(segments: Column) -> Column:
        def render_part(part: Column) -> Column:
            prefix = F.when(
                part["part_no"] == 0,
                F.concat(segments[part["mention_no"]], part["lead"]),
            )
            return F.concat_ws("", prefix, part["written"])

        return F.concat(
            F.array_join(F.transform("parts", render_part), ""),
            F.element_at(segments, -1),
        )

    segments = F.split("row.text", _build_mention_pattern(F.col("names")))
    text = F.when(F.col("parts").isNull(), F.col("row.text")).otherwise(
        let(segments, rebuild_text)
    )
    n_replaced = F.coalesce(F.element_at("parts", -1)["mention_no"] + 1, F.lit(0)).cast(
        "long"
    )
    row = F.col("row").withField("text", text)
    row = row.withField(count_as, n_replaced) if count_as else row
    return (
        join_doc_results(docs, materialize(edits))
        .select(row.alias("row"))
        .select("row.*")
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention part, with its ``kind``, ``surface`` and ``identity``.

    Names have one part per word; other kinds have a single part. If a document mentions someone by
    full name or with a title, each word of that name also matches on its own in that document.
    """

    def add_bare_names(matches: Column) -> Column:
        def enumerate_mentions(names: Column) -> Column:
            all_matches = F.regexp_extract_all("text", _build_mention_pattern(names), 0)
            return F.transform(
                F.when(names.isNull(), matches).otherwise(all_matches),
                lambda mention, index: F.struct(
                    index.alias("mention_no"),
                    mention.alias("mention"),
                    F.when(index == 0, names).alias("names"),
                ),
            )

        names = F.filter(
            F.transform(matches, _classify_mention),
            lambda mention: mention["kind"] == "name",
        )
        words = F.regexp_extract_all(
            F.array_join(names["value"], " "), F.lit(pii_names.WORD), 0
        )
        return let(
            F.when(F.size(names) > 0, F.array_join(F.array_distinct(words), "|")),
            enumerate_mentions,
        )

    matches = F.regexp_extract_all("text", _build_mention_pattern(F.lit(None)), 0)
    mentions = docs.select(doc_key(), F.inline(let(matches, add_bare_names)))
    classified = mentions.select(
        "*", F.inline(F.array(_classify_mention(F.col("mention"))))
    )

    single_part = F.struct(
        F.col("value").alias("surface"), F.lit(None).cast("string").alias("role")
    )
    name_parts = pii_names.split_name_parts(F.col("value"), F.col("lead"))
    parts = F.posexplode(
        F.when(F.col("kind") == "name", name_parts).otherwise(F.array(single_part))
    )
    return classified.select("*", parts.alias("part_no", "part")).select(
        *("doc_key", "mention_no", "part_no", "names", "kind", "lead", "part.*"),
        _dispatch_by_kind(lambda kind: kind.identity(F.col("part.surface"))).alias(
            "identity"
        ),
    )


def assign_surrogates(mentions: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity`` in ``mentions``.

    Common given names are permuted among themselves. Every other entity gets a candidate, which is
    accepted unless it matches a real entity, is already assigned, or is also the candidate for an
    identity that sorts earlier. Rejected entities are retried with a new candidate.
    """
    if not secret_key:
        raise ValueError("surrogates need a secret key")
    swapped_name = F.when(
        F.col("kind") == "name",
        pii_names.swap_given_name(F.col("identity"), secret_key),
    )
    entities = mentions.groupBy("kind", "identity").agg(F.min("role").alias("role"))
    entities = materialize(entities.withColumn("surrogate", swapped_name))
    assigned_batches = [entities.filter("surrogate IS NOT NULL")]
    pending = entities.filter("surrogate IS NULL")

    for attempt in range(_MAX_ATTEMPTS):
        assigned = reduce(DataFrame.unionByName, assigned_batches)
        if pending.isEmpty():
            return assigned.drop("role")
        originals = entities.select("kind", F.col("identity").alias("surrogate"))
        reserved = originals.union(assigned.select("kind", "surrogate"))
        resolved = materialize(
            _resolve_collisions(
                _propose_surrogates(pending, secret_key, attempt), reserved
            )
        )
        assigned_batches.append(resolved.filter("is_accepted").drop("is_accepted"))
        pending = resolved.filter("NOT is_accepted")
    raise RuntimeError(f"no free surrogate is left for the kind {pending.first().kind}")


def _propose_surrogates(
    entities: DataFrame, secret_key: str, attempt: int
) -> DataFrame:
    seed_input = F.concat_ws(
        "\0",
        F.lit(secret_key),
        F.lit(str(attempt)),
        "kind",
        "identity",
        F.lit(secret_key),
    )
    rng = KeyedRandom(F.col("seed"), attempt)
    candidate = _dispatch_by_kind(
        lambda kind: kind.propose(F.col("identity"), F.col("role"), rng)
    )
    seeded = entities.withColumn("seed", F.sha2(seed_input, 256))
    return seeded.select("kind", "identity", "role", candidate.alias("surrogate"))


def _resolve_collisions(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    # Reserved values get a null identity, so they rank ahead of every candidate.
    combined = candidates.unionByName(reserved, allowMissingColumns=True)
    rank = F.row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy("identity")
    )
    return combined.withColumn("is_accepted", rank == 1).filter("identity IS NOT NULL")


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex for all mentions in a document, including its ``names``, which may be null."""
    alternatives = F.concat_ws("|", F.lit(_ANY_FORM_PATTERN), names)
    prefix = f"{LEFT_WORD_BOUNDARY}{_MENTION_START_LOOKAHEAD}(?:"
    return F.concat(F.lit(prefix), alternatives, F.lit(f"){RIGHT_WORD_BOUNDARY}"))


def _classify_mention(mention: Column) -> Column:
    """Parse a mention into ``kind``, ``lead`` and ``value``, falling back to a bare name."""

    def build_struct(kind: str, prefix: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), prefix.alias("lead"), value.alias("value")
        )

    def match_form(kind: str, prefix_pattern: str, value_pattern: str) -> Column:
        pattern = rf"\A({prefix_pattern})({value_pattern})\z"
        groups = (F.regexp_extract(mention, pattern, group) for group in (1, 2))
        return F.when(mention.rlike(pattern), build_struct(kind, *groups))

    bare_name = build_struct("name", F.lit(""), mention)
    return F.coalesce(*(match_form(*form) for form in _FORMS), bare_name)


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    cases = (
        F.when(F.col("kind") == name, build_expr(kind))
        for name, kind in ENTITY_KINDS.items()
    )
    return F.coalesce(*cases)

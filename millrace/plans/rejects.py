"""Group rejected payloads by shape, so that each upstream defect appears as a single group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.json_shapes import normalize_key, parse_object_members
from millrace.functions.payloads import decode_utf8, is_utf8
from millrace.functions.times import parse_publish_time
from millrace.functions.wrappers import BYTE_ORDER_MARK, is_base64, is_quoted, unwrap
from millrace.operators.parsing import is_complete, with_fields
from millrace.schemas import MESSAGE_FIELDS
from millrace.sources.scratch import materialize

_GROUP_KEYS = ["status", "shape"]


def cluster_rejected_payloads(envelopes: DataFrame, n_examples: int = 3) -> DataFrame:
    """Return counts, time range and examples for each shape of unreadable or incomplete payload.

    A shape ignores details that vary within a single defect: values, length, truncation point
    and optional keys. Redeliveries are deduplicated, so each message is counted once.
    """
    rejected_df = (
        with_fields(envelopes, "record_data")
        .filter(~is_complete())
        .distinct()
        .withColumn("text", decode_utf8(F.col("record_data")))
    )
    is_readable = F.col("is_readable")
    shape = F.when(is_readable, _incomplete_shape()).otherwise(_unreadable_shape())
    classified_df = materialize(
        rejected_df.select(
            F.when(is_readable, "incomplete").otherwise("unreadable").alias("status"),
            shape.alias("shape"),
            parse_publish_time().alias("published_at"),
            "message_id",
            "origin_topic",
            "text",
        )
    )

    group_stats_df = classified_df.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("origin_topic").alias("n_topics"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.sha2("message_id", 256))
    )
    samples = F.sort_array(F.collect_list(F.struct("draw", "message_id", "text")))
    examples_df = (
        classified_df.withColumn("draw", rank)
        .filter(F.col("draw") <= n_examples)
        .groupBy(*_GROUP_KEYS)
        .agg(
            samples["message_id"].alias("example_ids"),
            samples["text"].alias("example_payloads"),
        )
    )
    return group_stats_df.join(examples_df, _GROUP_KEYS)


def _incomplete_shape() -> Column:
    """Describe each invalid required field, or list the keys if no required field is present."""
    keys = F.sort_array(parse_object_members(F.col("text"))["key"])

    def describe_error(column: str, key: str) -> Column:
        misspelled_key = F.get(
            F.filter(keys, lambda k: normalize_key(k) == key.lower()), 0
        )
        reason = (
            F.when(F.array_contains(keys, key), "is null")
            .when(
                misspelled_key.isNotNull(),
                F.concat(F.lit("is spelled "), misspelled_key),
            )
            .otherwise("is missing")
        )
        return F.when(F.col(column).isNull(), F.concat(F.lit(f"{key} "), reason))

    required_keys = [key.lower() for key in MESSAGE_FIELDS.values()]
    has_required_key = F.exists(
        keys, lambda key: normalize_key(key).isin(required_keys)
    )
    field_errors = F.concat_ws(
        ", ", *(describe_error(*field) for field in MESSAGE_FIELDS.items())
    )
    key_patterns = F.array_distinct(
        F.transform(keys, lambda k: F.regexp_replace(k, r"\d+", "9"))
    )
    other_object_shape = F.format_string(
        "other object {%s}", F.array_join(key_patterns, ", ")
    )
    return F.when(has_required_key, field_errors).otherwise(other_object_shape)


def _unreadable_shape() -> Column:
    """Classify a payload by known corruption or encoding, falling back to its punctuation."""
    text = F.col("text")
    contains_json = unwrap(text).rlike(r"\A\s*+[{\[]")
    looks_binary = ~is_utf8(F.col("record_data")) | text.rlike(r"[\x00-\x08\x0E-\x1F]")
    starts_as_object = text.rlike(r"""\A\s*+\{\s*+(["']|\z)""")
    symbols = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{Punct}&&[^-_.]]"), 0)
    )
    return (
        F.when(text.isNull(), "no payload")
        .when(text.rlike(r"\A\s*+\z"), "blank")
        .when(text.startswith(BYTE_ORDER_MARK), "byte order mark")
        .when(starts_as_object & _has_unclosed_braces(text), "object cut short")
        .when(starts_as_object, "malformed object")
        .when(looks_binary, "binary")
        .when(is_quoted(text) & contains_json, "JSON inside a string")
        .when(is_base64(text) & contains_json, "JSON in Base64")
        .when(text.rlike(r"\A\s*+\["), "array")
        .when(
            text.rlike(r"\A\s*+(null|true|false|-?\d[\d.eE+-]*+)\s*+\z"), "bare value"
        )
        .otherwise(
            F.rtrim(F.concat(F.lit("text "), F.array_join(F.sort_array(symbols), "")))
        )
    )


def _has_unclosed_braces(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\{")) > F.regexp_count(text, F.lit(r"\}"))

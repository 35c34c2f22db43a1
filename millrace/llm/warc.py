"""Write web pages to WARC archives with payload deduplication, and list archive contents."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.documents import null_to_empty
from millrace.llm.warc_source import read_warc, register
from millrace.operators.joins import LookupTable
from millrace.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append a WARC record for each ``(page_id, url, html)`` row to the archives in ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id gets
    a response record, and the rest get revisit records referencing it. Smaller payloads are always
    stored.

    Null ``html`` is treated as an empty payload, and a null id or URL omits that header. Null ids
    sort last, with the URL as a tiebreaker. Duplicate rows are deduplicated like any other rows.
    Other columns are ignored, and empty input leaves an empty folder.
    """
    page = F.struct(F.col("page_id").isNull().alias("is_last"), "page_id", "url")
    payload = null_to_empty("html").cast("binary")
    # SHA-1 is vulnerable to collision attacks, so group payloads by SHA-256.
    dedup_key = F.sha2(payload, 256)
    keyed_df = pages.select(
        page.alias("page"), payload.alias("payload"), dedup_key.alias("key")
    )
    eligible_df = keyed_df.filter(F.length("payload") >= min_revisit_bytes)

    digest = payload_digest(F.col("payload")).alias("payload_digest")
    numbered_df = materialize(_number_duplicates(eligible_df, digest))
    originals_df = numbered_df.groupBy("key").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    originals_lookup = LookupTable(materialize(originals_df.filter("n > 1")), ["key"])
    revisits_df = (
        originals_lookup.join(numbered_df, spread_by=["page", "copy_no"], how="inner")
        .filter("page <> original OR copy_no > 1")
        .withColumn("refers_to", _build_record_id("original", F.lit(1)))
        .withColumn("profile", F.lit(_REVISIT_PROFILE))
    )
    first_page = F.min(F.struct("page", "payload")).alias("first")
    responses_df = (
        eligible_df.groupBy("key")
        .agg(first_page)
        .select("key", "first.*", F.lit(1).alias("copy_no"))
    )
    if min_revisit_bytes > 0:
        small_df = keyed_df.filter(F.length("payload") < min_revisit_bytes)
        responses_df = responses_df.unionByName(
            _number_duplicates(small_df, F.col("payload"))
        )

    def build_records(
        df: DataFrame, record_type: str, *columns: Column | str
    ) -> DataFrame:
        return df.select(
            F.lit(record_type).alias("record_type"),
            _build_record_id("page", F.col("copy_no")).alias("record_id"),
            F.lit(captured_at or datetime.now(UTC)).alias("date"),
            F.col("page.url").alias("target_uri"),
            "page.page_id",
            F.lit(200).alias("http_status"),
            F.lit("text/html; charset=utf-8").alias("http_content_type"),
            *columns,
        )

    records_df = build_records(responses_df, "response", digest, "payload").unionByName(
        build_records(revisits_df, "revisit", "payload_digest", "refers_to", "profile"),
        allowMissingColumns=True,
    )
    register(pages.sparkSession)
    records_df.write.format("warc").mode("append").save(folder)


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page with its payload size and digest, computed from the WARC files.

    A revisit takes these values from the response it ``refers_to``, or nulls if that is missing.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        predicate = F.col("record_type") == record_type
        return read_warc(spark, folder, ["record_type", "page_id", *columns], predicate)

    page_id = F.col("page_id").try_cast("long").alias("page_id")
    responses_df = read_records("response", "record_id", "payload").select(
        page_id,
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses_df = materialize(responses_df)

    revisits_df = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits_df = materialize(revisits_df.select(page_id, "record_type", "record_id"))
    referenced_df = responses_df.join(
        revisits_df.select("record_id").distinct(), "record_id", "semi"
    )
    originals_df = (
        referenced_df.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved_df = LookupTable(materialize(originals_df), ["record_id"]).join(
        revisits_df, spread_by=["page_id"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def payload_digest(payload: Column) -> Column:
    """Return the WARC payload digest: ``sha1:`` followed by the Base32-encoded SHA-1."""

    def hex_to_base32(hex_chunk: Column) -> Column:
        return F.lpad(F.conv(hex_chunk, 16, 32), 8, "0")

    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32hex = F.array_join(F.transform(hex_chunks, hex_to_base32), "")
    digits = string.digits
    letters = string.ascii_uppercase
    return F.concat(
        F.lit("sha1:"),
        F.translate(base32hex, digits + letters[:22], letters + "234567"),
    )


def _number_duplicates(df: DataFrame, passthrough_col: Column) -> DataFrame:
    """Add a ``copy_no`` column that numbers identical rows deterministically across retries."""
    counts_df = df.groupBy("key", "page", passthrough_col).count()
    return counts_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")


def _build_record_id(page_col: str, copy_no: Column) -> Column:
    """Build a name-based UUID so a revisit can reference its response before either is written."""
    hex_digest = F.md5(F.concat_ws(" ", F.to_json(page_col), "key", copy_no))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

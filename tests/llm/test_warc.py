"""Web archives. The pages and the damaged files are made up for the tests."""

import base64
import gzip
import hashlib
import io
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm.warc import archive_pages, list_archived_pages
from millrace.llm.warc_format import (
    DamagedArchiveError,
    encode_record,
    encode_gzip_member,
    read_records,
)
from millrace.llm.warc_source import read_warc, register
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    get_physical_plan,
    collect_normalized_rows,
    make_dataframe,
)

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "record_type string, target_uri string, date timestamp, http_status int, payload binary"
ARCHIVE_ENCODERS = {
    "plain": lambda records: b"".join(records),
    "members with lengths": lambda records: b"".join(
        encode_gzip_member(record, 6) for record in records
    ),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def response(http_headers, body):
    headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http;msgtype=response",
    }
    return encode_record(
        headers, b"HTTP/1.1 404 No\r\n" + http_headers + b"\r\n" + body
    )


def read_records_from_bytes(content):
    return read_records(io.BytesIO(content), "file", 0, len(content))


def reference_listing(rows, min_bytes):
    page_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= min_bytes:
            yield page_id, len(payload), digest, "revisit", page_id_by_payload[payload]
        else:
            page_id_by_payload[payload] = page_id
            yield page_id, len(payload), digest, "response", None


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
@pytest.mark.parametrize("step", [1, 2, 3])
def test_decodes_payloads_regardless_of_skipped_records(packing, step):
    random_bytes = random.Random(0).randbytes(70_000)
    nested_record = encode_record({"WARC-Type": "x"}, b"in")
    gzipped = gzip.compress(b"hello")
    chunked = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    encoding_headers = b"Transfer-Encoding: chunked\r\ncontent-encoding:\r\n GZIP\r\n"
    cases = [
        (response(b"", random_bytes), random_bytes),
        (encode_record({}, nested_record), nested_record),
        (response(encoding_headers, chunked), b"hello"),
        (response(b"Content-Encoding: gzip\r\n", b"not gzip"), b"not gzip"),
        (encode_record({}, b""), b""),
        (response(b"", b"\r\n\r\n" * 50_000), b"\r\n\r\n" * 50_000),
        (response(b"", b""), b""),
    ] * 2
    records = read_records_from_bytes(
        ARCHIVE_ENCODERS[packing]([record for record, _ in cases])
    )
    payloads = [
        record.payload for index, record in enumerate(records) if index % step == 0
    ]
    assert payloads == [payload for _, payload in cases[::step]]


@pytest.mark.parametrize(
    ("coding", "encode"),
    [
        (b"identity", bytes),
        (b"deflate", zlib.compress),
        (b"deflate", lambda page: zlib.compress(page, wbits=-zlib.MAX_WBITS)),
        (b"br", lambda page: pa.compress(page, "brotli", asbytes=True)),
        (b"zstd", lambda page: pa.compress(page, "zstd", asbytes=True)),
        (
            b"gzip, BR",
            lambda page: pa.compress(gzip.compress(page), "brotli", asbytes=True),
        ),
        (b"gzip, unknown", bytes),
    ],
)
def test_decodes_content_encoding_or_falls_back_to_raw_body(coding, encode):
    page = generate_text(0, 20_000).encode()
    header = b"Content-Encoding: %s\r\n" % coding
    bodies = [encode(page), encode(page)[:-50], b""]
    records = read_records_from_bytes(
        b"".join(response(header, body) for body in bodies)
    )
    assert [record.payload for record in records] == [page, *bodies[1:]]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_truncated_archive_raises_error(packing):
    content = ARCHIVE_ENCODERS[packing](
        [response(b"", random.Random(0).randbytes(9_000))]
    )
    with pytest.raises(DamagedArchiveError):
        list(read_records_from_bytes(content[:-500]))


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, min_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        generate_text(0, 200_000),
        *[generate_text(1, 50)] * 9,
        "WARC/1.1\r\n\r\n",
    ]
    rows = [(20 - n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    rows += [
        rows[-1],
        rows[3],
        (None, "a\r\nWARC-Type: forged", generate_text(1, 50)),
        (None, None, "x"),
    ]
    rows.append((99, "u" * 3_000_000, "long address"))
    archive_pages(
        with_conflicting_columns(make_dataframe(spark, PAGE_SCHEMA, rows)),
        str(tmp_path),
        min_bytes,
    )
    assert_rows_equal(
        list_archived_pages(spark, str(tmp_path)), reference_listing(rows, min_bytes)
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert len(
        {
            record.headers["warc-record-id"]
            for record in read_records_from_bytes(decompressed)
        }
    ) == len(rows)


def test_data_source_is_available_in_new_session_on_another_thread(spark, tmp_path):
    session = spark.newSession()
    archive_dir = str(tmp_path)
    pages_df = session.sql("SELECT 1L AS page_id, 'u' AS url, 'x' AS html")

    def run_in_new_thread(task):
        with ThreadPoolExecutor(1) as pool:
            return pool.submit(task).result()

    run_in_new_thread(lambda: archive_pages(pages_df, archive_dir))
    assert run_in_new_thread(lambda: read_warc(session, archive_dir)).count() == 1


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(make_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path / "new"))
    assert list_archived_pages(spark, str(tmp_path / "new")).isEmpty()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = [
        (
            ["response", "request", "metadata"][n % 3],
            f"http://host{n % 5}.example/{n}" if n % 7 else None,
            BASE_TIME + timedelta(hours=n),
            [200, 404, None][n % 4 % 3],
            generate_text(n, 40).encode(),
        )
        for n in range(90)
    ]
    source_df = make_dataframe(spark, RECORD_SCHEMA, rows)
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    register(spark)
    source_df.coalesce(1).write.format("warc").mode("append").save(
        archive_dir, split_bytes=2_000
    )
    return source_df, archive_dir


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'request') AND http_status >= 400",
        "target_uri NOT LIKE 'http://host1%' AND target_uri LIKE '%3%' AND target_uri LIKE '%3'",
        "NOT http_status <=> 200 AND target_uri IS NULL",
        "date < TIMESTAMP '2023-10-26 00:00:00Z' AND record_type <> 'request'",
    ],
)
def test_header_predicates_are_pushed_down_with_sql_semantics(
    spark, archive, condition
):
    source_df, archive_dir = archive
    actual_df = read_warc(spark, archive_dir, source_df.columns, where=condition)
    (residual_filter,) = re.findall("Filter (.*)", get_physical_plan(actual_df))
    assert not any(column in residual_filter for column in source_df.columns)
    assert_rows_equal(actual_df, collect_normalized_rows(source_df.filter(condition)))


def test_pushed_predicate_does_not_leak_across_queries(spark, archive):
    source_df, archive_dir = archive
    records_df = read_warc(spark, archive_dir, source_df.columns)
    requests_df = records_df.filter("record_type = 'request'")
    responses_df = records_df.filter("record_type = 'response'")
    assert_rows_equal(
        requests_df.union(responses_df),
        collect_normalized_rows(source_df.filter("record_type <> 'metadata'")),
    )
    assert records_df.count() == 90


def test_large_file_is_partitioned_at_recorded_split_offsets(spark, archive):
    source_df, archive_dir = archive
    actual_df = read_warc(spark, archive_dir, source_df.columns, partition_bytes=5_000)
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows_equal(actual_df, collect_normalized_rows(source_df))


def test_pruned_and_filtered_payloads_are_not_decompressed(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(50_000)
    corrupt_member = bytearray(
        encode_gzip_member(encode_record({"WARC-Type": "resource"}, random_bytes), 6)
    )
    corrupt_member[30_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        encode_gzip_member(response(b"", b"wanted"), 6) + corrupt_member
    )

    def read(*columns, **options):
        return read_warc(spark, str(tmp_path), ["record_type", *columns], **options)

    assert_rows_equal(read(), [("response",), ("resource",)])
    assert_rows_equal(
        read("payload", where="record_type = 'response'"), [("response", b"wanted")]
    )
    assert_rows_equal(read("payload", skip_damaged=True), [("response", b"wanted")])
    with pytest.raises(Exception, match="DamagedArchiveError"):
        read("payload").collect()

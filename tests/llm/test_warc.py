"""All pages and archives in this file are synthetic test data."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from email.parser import BytesHeaderParser

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, repeat, when

from ebbline.errors import InvalidInputError
from ebbline.llm import queries, warc
from ebbline.llm.queries_sql import ARCHIVE_ROUND_TRIP
from ebbline.llm.warc_stream import Chunk, read_chunks, write_record
from tests.llm.corpora import PAGES_SCHEMA, generate_text, add_conflicting_columns
from tests.support import assert_tables_equal, create_df, sort_rows, collect_sorted_rows

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0🙂" * 9


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def record(kind, block, **fields):
    fields = {"warc_type": kind, **fields, "content_length": len(block)}
    lines = [f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()]
    return f"WARC/1.0\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def parse_warc_records(archive_dir):
    """Yield each record's header fields and payload without using the reader under test."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            fields = BytesHeaderParser().parsebytes(header)
            size = int(fields["Content-Length"])
            assert remaining[size : size + 4] == b"\r\n\r\n"
            yield fields, remaining[:size].split(b"\r\n\r\n", 1)[1].decode()
            remaining = remaining[size + 4 :]


def test_edge_case_pages_round_trip_and_revisits_refer_to_smallest_id(
    spark, tmp_path, address
):
    html_100_bytes = "é" * 50
    large_html = generate_text(0, 30_000)
    cases = [
        ((7, "u", html_100_bytes), "revisit", -2),
        ((-2, "u", html_100_bytes), "response", None),
        ((-2, "u", html_100_bytes), "response", None),
        ((-2, "v", html_100_bytes), "revisit", -2),
        ((None, "u", html_100_bytes), "revisit", -2),
        *[
            ((n, "u", html), "response", None)
            for n in (1, 2)
            for html in ("x" * 99, "", None)
        ],
        ((3, "http://é.invalid/", large_html), "response", None),
        ((4, "u", large_html), "revisit", 3),
        ((5, None, WARC_LIKE_PAYLOAD), "response", None),
        ((6, "a b\r\nWARC-Type: revisit", "y"), "response", None),
    ]
    sanitized_urls = {
        None: "about:blank",
        cases[-1][0][1]: "a%20b%0D%0AWARC-Type:%20revisit",
    }
    pages_df = add_conflicting_columns(
        create_df(spark, [page for page, _, _ in cases], PAGES_SCHEMA)
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["page", "digest", "payload", "chunk"], lit(0))
    )
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        warc.build_page_chunks(pages_df, chunk_bytes=100), address(archive_dir), 900
    )

    expected = [
        (
            page_id,
            len((html or "").encode()),
            sha256(html),
            record_type,
            refers_to,
            sanitized_urls.get(url, url),
        )
        for (page_id, url, html), record_type, refers_to in cases
    ]
    assert collect_sorted_rows(
        warc.extract_captures(warc.read_archives(spark, address(archive_dir)))
    ) == sort_rows(expected)
    stored_records = [
        (fields["WARC-Payload-Digest"], payload)
        for fields, payload in parse_warc_records(archive_dir)
    ]
    assert sorted(stored_records) == sorted(
        (f"sha256:{sha256(html)}", (html or "") * (record_type == "response"))
        for (_, _, html), record_type, _ in cases
    )


def test_chunks_have_running_digest_and_can_be_filtered_into_new_archives(
    spark, tmp_path
):
    html = generate_text(1, 200).encode()
    pages_df = create_df(
        spark,
        [(1, "keep", html.decode()), (2, "drop", generate_text(2, 200))],
        PAGES_SCHEMA,
    )
    warc.write_archives(warc.build_page_chunks(pages_df), f"{tmp_path}/all")
    chunks_df = warc.read_archives(spark, f"{tmp_path}/all", chunk_bytes=256)
    filtered_df = chunks_df.filter(warc.field("warc-target-uri") == "keep")
    actual_df = filtered_df.select(
        "chunk", "data", "payload_bytes", "payload_digest", "digest_matches"
    )
    end_offsets = [*range(256, len(html), 256), len(html)]
    digests = [hashlib.sha256(html[:end]).hexdigest() for end in end_offsets]
    assert collect_sorted_rows(actual_df) == [
        (n, html[256 * n : end], end, digests[n], end == len(html) or None)
        for n, end in enumerate(end_offsets)
    ]

    warc.write_archives(
        warc.sort_chunks_by_record(filtered_df.union(filtered_df).repartition(5)),
        f"{tmp_path}/kept",
    )
    assert [payload for _, payload in parse_warc_records(tmp_path / "kept")] == [
        html.decode()
    ]
    with pytest.raises(Exception, match="Chunk 1 of a record is missing"):
        warc.write_archives(filtered_df.filter("chunk != 1"), f"{tmp_path}/torn")


def test_reconstructs_only_pages_within_size_limit(spark, tmp_path):
    html_by_id = {1: WARC_LIKE_PAYLOAD, 2: WARC_LIKE_PAYLOAD, 3: "", 4: "x" * 401}
    pages_df = create_df(
        spark,
        [(page_id, "u", html) for page_id, html in html_by_id.items()],
        PAGES_SCHEMA,
    )
    warc.write_archives(
        warc.build_page_chunks(pages_df), archive_dir := f"{tmp_path}/archives"
    )
    reconstructed_df = warc.reconstruct_pages(
        warc.read_archives(spark, archive_dir, chunk_bytes=7), max_bytes=400
    )
    assert dict(
        collect_sorted_rows(reconstructed_df.select("page_id", "html"))
    ) == html_by_id | {4: None}


def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    common_fields = {
        "content_type": "application/http;msgtype=response",
        "warc_payload_digest": digest,
    }
    http_header = b"HTTP/1.0 200 OK\nServer: caf\xe9\n\n"
    first_archive = record("warcinfo", b"software: other\r\n")
    first_archive += record(
        "response", http_header + b"body", warc_record_id="<a>", **common_fields
    )
    second_archive = record(
        "response", http_header + b"altered", warc_record_id="<b>", **common_fields
    )
    second_archive += b"".join(
        record("revisit", http_header, warc_refers_to=record_id, **common_fields)
        for record_id in ("<a>", "<z>")
    )
    (tmp_path / "_one.warc").write_bytes(first_archive)
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(second_archive))
    (tmp_path / "notes.txt").write_text("no archive")

    chunks_df = warc.read_archives(spark, str(tmp_path))
    checks_df = chunks_df.select(
        "record_id", "digest_matches", warc.field("Server", "http_head")
    )
    assert collect_sorted_rows(checks_df.dropna()) == [
        ("<a>", True, "caf�"),
        ("<b>", False, "caf�"),
    ]
    assert collect_sorted_rows(
        warc.extract_captures(chunks_df).select("record_type", "payload_digest")
    ) == sort_rows(
        [("response", sha256(text)) for text in ("body", "altered")]
        + [("revisit", sha256("body")), ("revisit", None)]
    )


def test_rejects_truncated_or_empty_archive(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        warc.build_page_chunks(create_df(spark, [(1, "u", "text")], PAGES_SCHEMA)),
        str(archive_dir),
    )
    (archive,) = archive_dir.glob("*.warc.gz")
    for content in (archive.read_bytes()[:-20], b""):
        archive.write_bytes(content)
        with pytest.raises(Exception, match=f"{archive.name} is damaged"):
            warc.read_archives(spark, str(archive_dir)).collect()


@pytest.mark.parametrize(
    "content", [b"<html>", b"WARC/1.0\r\n\r\n", record("resource", b"abc")[:-5]]
)
def test_rejects_malformed_record_framing(content):
    with pytest.raises(InvalidInputError):
        list(read_chunks(io.BytesIO(content), 2))


def test_streams_oversized_record_with_bounded_memory():
    chunk_data = b"0123456789abcdef" * 4096
    num_chunks = 500
    buffer = io.BytesIO()
    header = (
        f"WARC/1.1\r\nContent-Length: {len(chunk_data) * num_chunks}\r\n\r\n".encode()
    )
    chunks = (
        Chunk(index, index == num_chunks - 1, header, b"", chunk_data)
        for index in range(num_chunks)
    )
    tracemalloc.start()
    write_record(buffer, next(chunks), chunks, level=1)
    buffer.seek(0)
    sizes = [chunk.payload_bytes for _, chunk in read_chunks(buffer, warc.CHUNK_BYTES)]
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == len(chunk_data) * num_chunks > 20 * peak_memory


def test_splitting_large_payload_into_many_chunks_takes_linear_time(spark):
    html = repeat(col("id").cast("string"), 2**24)
    pages_df = spark.range(1, numPartitions=1).select("id", lit("u"), html)
    chunks_df = warc.build_page_chunks(
        pages_df.toDF("page_id", "url", "html"), chunk_bytes=64
    )
    totals_df = chunks_df.select(count("*"), count_if("is_last"), F.sum(length("data")))
    assert collect_sorted_rows(totals_df) == [(2**18, 1, 2**24)]


def test_empty_input_produces_no_records(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql_with_heavily_duplicated_page(
    spark, scattered, sample, tmp_path
):
    pages_df = spark.read.parquet(f"{sample}/pages.parquet")
    html = when(col("page_id") % 3 == 1, WARC_LIKE_PAYLOAD).otherwise(col("html"))
    pages_df.withColumn("html", html).write.parquet(path := f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{path}/*.parquet").create_view("pages")
        expected = connection.sql(ARCHIVE_ROUND_TRIP).to_arrow_table()
    assert_tables_equal(queries.archive_round_trip(spark, str(tmp_path)), expected)

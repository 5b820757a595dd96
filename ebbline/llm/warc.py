"""Read and write web archives (WARC) as a table of chunks, so no payload has to fit in one row.

The table has one row per ``record_id`` and zero-based ``chunk`` index. ``data`` holds a slice of
the payload, and ``is_last`` marks the final chunk. An empty payload is a single empty chunk. Every
row repeats its record's ``warc_head`` and ``http_head``, so filtering on a `field` keeps or drops
whole records. Archives can therefore be read, filtered and rewritten without reassembling payloads.
"""

from __future__ import annotations

import datetime
import gzip
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ebbline.errors import InvalidInputError
from ebbline.llm.batches import BATCH_BYTES, Columns, limit_arrow_batch_size, map_files
from ebbline.llm.warc_stream import Chunk, read_chunks, write_record
from ebbline.operators.joins import bulk_lookup_join, lookup_join
from ebbline.session import materialize, spool
from ebbline.sources.file_sink import FileWriter, write_files
from ebbline.sources.files import Location
from ebbline.sources.listings import Listing

CHUNK_BYTES = 2**16
RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_TIME = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)

_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_READ_CHUNK_SCHEMA = (
    "archive string, record_number long, chunk long, is_last boolean, warc_head binary, "
    "http_head binary, data binary, payload_bytes long, payload_digest string, "
    "digest_matches boolean"
)


def field(name: str, header_col: str = "warc_head") -> Column:
    """Extract a header field from ``header_col`` by case-insensitive name, or null if it is absent."""
    header_text = decode(col(header_col), "ISO-8859-1")
    value = regexp_extract(header_text, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(make_valid_utf8(encode(value, "ISO-8859-1").cast("string")), lit(""))


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime.datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Convert ``pages`` (page_id, url, html) to WARC records, each as a contiguous run of chunks.

    The payload is the UTF-8 encoded html, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record and
    the others get revisit records. Duplicates are detected by digest alone, and payloads are only
    shuffled if there are too many duplicates to broadcast.

    Null ids sort last and ties are broken by URL. Identical rows produce identical records. A null
    URL becomes ``about:blank``; spaces and control characters in URLs are percent-encoded. Other
    columns are ignored, and empty input produces no chunks.
    """
    _validate_chunk_bytes(chunk_bytes)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    digest = sha2(payload, 256)
    page_id = col("page_id").cast("long")
    url = _sanitize_uri(col("url"))
    hashed_pages = pages.select(
        struct(page_id.isNull(), page_id.alias("id"), url.alias("url")).alias("page"),
        digest.alias("digest"),
        length(payload).cast("long").alias("size"),
        payload.alias("payload"),
    )
    digest_groups = hashed_pages.filter(col("size") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.min("page").alias("original"), count("*").alias("pages")
    )
    hashed_pages = bulk_lookup_join(
        hashed_pages, digest_groups.filter("pages > 1").drop("pages"), ["digest"]
    )

    is_revisit = coalesce(col("page") != col("original"), lit(False))
    http_header = concat(lit(_HTTP_HEADER_PREFIX), "size", lit("\r\n\r\n"))
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    records = hashed_pages.select(
        _record_id("page").alias("record_id"),
        _build_warc_header(
            is_revisit, length(http_header) + stored_bytes, captured_at
        ).alias("warc_head"),
        http_header.cast("binary").alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        greatest(ceil(stored_bytes / chunk_bytes) - 1, lit(0))
        .cast("int")
        .alias("last"),
    )

    def split_payload(data: Column) -> Column:
        chunk_indices = sequence(lit(0), "last")
        return transform(
            chunk_indices, lambda i: substring(data, i * chunk_bytes + 1, chunk_bytes)
        )

    # Wrap the payload in a one-element array so it is copied out of its row once, not per chunk.
    exploded = posexplode(transform(array("payload"), split_payload)[0]).alias(
        "chunk", "data"
    )
    chunks = records.select("record_id", "last", "warc_head", "http_head", exploded)
    position_cols = {
        "chunk": col("chunk").cast("long"),
        "is_last": col("chunk") == col("last"),
    }
    return chunks.withColumns(position_cols).drop("last")


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks and make each record contiguous and ordered again, e.g. after a join."""
    deduplicated = chunks.dropDuplicates(["record_id", "chunk"])
    return deduplicated.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk"
    )


def write_archives(
    chunks: DataFrame, path: str, archive_bytes: int = 2**27, compression_level: int = 6
) -> DataFrame:
    """Stream ``chunks`` to ``.warc.gz`` files in the new folder ``path`` and return the manifest.

    Each record's chunks must be contiguous, as returned by `build_page_chunks`, `read_archives` and
    `sort_chunks_by_record`. An incomplete record or a digest mismatch raises an error. Each record
    is one gzip member, and a new archive starts once the current one reaches ``archive_bytes``. The
    manifest (path, records, size) is written last and unlisted files are ignored, so task retries
    are safe.
    """
    spark = chunks.sparkSession
    folder = str(Location(spark, path).create_folder())

    def write_archive(
        name: str,
        first_chunk: Chunk,
        remaining_chunks: Iterator[Chunk],
        file: IO[bytes],
    ) -> list:
        num_records = size = 0
        while first_chunk is not None:
            num_records = num_records + 1
            size = size + write_record(
                file, first_chunk, remaining_chunks, compression_level
            )
            first_chunk = next(remaining_chunks, None) if size < archive_bytes else None
        return [name, num_records, size]

    def iter_archive_writers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, FileWriter]]:
        rows = (
            row for batch in batches for row in map(Chunk, *batch.to_pydict().values())
        )
        for file_index, first_chunk in enumerate(rows):
            name = f"part-{TaskContext.get().partitionId():08}-{file_index:05}.warc.gz"
            yield name, partial(write_archive, name, first_chunk, rows)

    limit_arrow_batch_size(spark)
    projected = chunks.select("chunk", "is_last", "warc_head", "http_head", "data")
    schema = StructType.fromDDL("path string, records long, size long")
    manifest = write_files(projected, folder, iter_archive_writers, schema)
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return manifest


def read_archives(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read the archives at ``path`` as chunks, limited to those in the manifest if there is one.

    Rows also include ``archive``, ``record_number``, and the running ``payload_bytes`` and SHA-256
    ``payload_digest``. On a record's last chunk, ``digest_matches`` compares that digest with the
    declared one, if any. If ``with_data`` is false, payloads are hashed but not returned. Each task
    streams one archive at a time. A corrupt or truncated archive raises an error.
    """
    _validate_chunk_bytes(chunk_bytes)

    def read_archive(archive: dict, file: IO[bytes]) -> Iterator[Columns]:
        rows, buffered_bytes, num_records = [], 0, 0
        try:
            for record_number, chunk in read_chunks(file, chunk_bytes):
                chunk = chunk if with_data else chunk._replace(data=None)
                rows.append((archive["path"], record_number, *chunk))
                buffered_bytes += (
                    len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data or b"")
                )
                num_records = record_number + 1
                if buffered_bytes >= BATCH_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
            if num_records != archive.get("records", num_records):
                raise InvalidInputError(
                    f"It has {num_records} of {archive['records']} records"
                )
        except (InvalidInputError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise InvalidInputError(f"{archive['path']} is damaged. {error}") from error
        if rows:
            yield list(zip(*rows, strict=True))

    chunks = map_files(_list_archives(spark, path), read_archive, _READ_CHUNK_SCHEMA)
    return chunks.select(field("WARC-Record-ID").alias("record_id"), "*")


def extract_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit from `read_archives`, with payload size and digest.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and url. A
    revisit inherits the size and digest of the response it references, and ``refers_to`` is that
    response's page id. All three are null if the response is missing. Records written by other
    tools have no page id.
    """
    record_type = field("WARC-Type")
    payload_record_id = when(record_type == REVISIT, field("WARC-Refers-To")).otherwise(
        col("record_id")
    )
    records = materialize(
        chunks.filter(col("is_last") & record_type.isin(RESPONSE, REVISIT)).select(
            field("Page-ID").try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            record_type.alias("record_type"),
            payload_record_id.alias("of"),
            field("WARC-Target-URI").alias("url"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_response = col("record_type") == RESPONSE
    responses = records.filter(is_response)
    revisits = records.filter(~is_response).drop(*payload_cols)
    original = F.min(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
        "original"
    )
    originals = responses.groupBy("of").agg(original).select("of", "original.*")
    # Force a sort-merge join: Spark would estimate size from the file listing and broadcast originals.
    resolved_revisits = lookup_join(revisits, originals.hint("merge"), ["of"])
    captures = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return captures.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def reconstruct_pages(chunks: DataFrame, max_bytes: int = 2**24) -> DataFrame:
    """Return the `extract_captures` rows with their ``html``; revisits use their response's payload.

    Only payloads of up to ``max_bytes`` are reassembled. Larger ones get a null ``html`` and remain
    available as chunks.
    """
    chunks = spool(chunks)
    record_key = ["archive", "record_number"]
    is_small_response = (field("WARC-Type") == RESPONSE) & (
        col("payload_bytes") <= max_bytes
    )
    last_chunks_by_digest = chunks.filter(col("is_last") & is_small_response).groupBy(
        "payload_digest"
    )
    source_records = last_chunks_by_digest.agg(
        F.min(struct(*record_key)).alias("first")
    ).select("first.*", "payload_digest")
    payload_chunks = lookup_join(
        chunks.select(*record_key, "chunk", "data"), source_records, record_key, "inner"
    )
    sorted_data = sort_array(collect_list(struct("chunk", "data")))["data"]
    html = make_valid_utf8(array_join(sorted_data.cast("array<string>"), "")).alias(
        "html"
    )
    return lookup_join(
        extract_captures(chunks),
        payload_chunks.groupBy("payload_digest").agg(html),
        ["payload_digest"],
    )


def _validate_chunk_bytes(chunk_bytes: int) -> None:
    if chunk_bytes < 1:
        raise InvalidInputError("A chunk must hold at least one byte")


def _list_archives(spark: SparkSession, path: str) -> Listing:
    location = Location(spark, path).require("Archives")
    if not location.is_file() and (location / _MANIFEST).exists():
        return Listing(str(location), spark.read.parquet(str(location / _MANIFEST)))
    listing = Listing.of(spark, path)
    return Listing(
        listing.folder, listing.files.filter(col("path").rlike(r"(?i)\.warc(\.gz)?\z"))
    )


def _sanitize_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters so that ``url`` is safe in a header line."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape_char(char: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(char))
        return when(char.rlike(unsafe_pattern), encoded).otherwise(char)

    url = coalesce(nullif(url.cast("string"), lit("")), lit("about:blank"))
    encoded = array_join(transform(split(url, ""), escape_char), "")
    return when(url.rlike(unsafe_pattern), encoded).otherwise(url)


def _record_id(page_col: str) -> Column:
    """Derive a deterministic UUID from a page and its payload so revisits can reference originals."""
    page_id = coalesce(col(page_col)["id"].cast("string"), lit(""))
    hashed = sha2(concat_ws(" ", page_id, col(page_col)["url"], "digest"), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hashed, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _build_warc_header(
    is_revisit: Column, content_length: Column, captured_at: datetime.datetime
) -> Column:
    timestamp = f"{captured_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": lit(timestamp),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, timestamp),
        "Page-ID": col("page.id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": content_length,
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast("binary")

"""Streaming reader and writer for WARC records (ISO 28500). This runs on the executors.

A record consists of a header of named fields, a block of ``Content-Length`` bytes and two line
breaks. In an HTTP record the block starts with the HTTP header, and the rest is the payload. Both
reading and writing hold at most one payload chunk in memory and compute the digest incrementally.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import count
from typing import IO, NamedTuple

from ebbline.errors import InvalidInputError

RECORD_END = b"\r\n\r\n"

_GZIP_START, _GZIP_WINDOW = b"\x1f\x8b", 31
# If an HTTP header is not terminated within this limit, the rest is streamed as payload.
_MAX_HTTP_HEADER_BYTES = 2**20
_LINE_ENDS = (b"\r\n", b"\n")
_HEADER_FIELD_PATTERN = re.compile(
    rb"(?im)^(content-length|content-type|warc-type|warc-payload-digest):(.*)"
)


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative payload size and SHA-256 digest.

    ``digest_matches`` is set only on the last chunk of a record that declares a digest of its own
    payload.
    """

    chunk: int
    is_last: bool
    warc_head: bytes
    http_head: bytes
    data: bytes | None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    digest_matches: bool | None = None


class _PayloadDigester:
    """Track the running size and digests of the payload described by ``warc_header``."""

    def __init__(self, warc_header: bytes):
        fields = {
            name.lower(): value.strip().lower()
            for name, value in _HEADER_FIELD_PATTERN.findall(warc_header)
        }
        if not fields.get(b"content-length", b"").isdigit():
            raise InvalidInputError("A record has no Content-Length")
        self.block_bytes = int(fields[b"content-length"])
        self.size = 0
        self.is_http = fields.get(b"content-type", b"").startswith(b"application/http")

        algorithm, _, self._declared = fields.get(
            b"warc-payload-digest", b""
        ).partition(b":")
        self._sha256 = hashlib.sha256()
        self._checked = None
        if fields.get(b"warc-type") != b"revisit" and algorithm in (
            b"sha1",
            b"sha256",
            b"sha512",
        ):
            self._checked = (
                self._sha256
                if algorithm == b"sha256"
                else hashlib.new(algorithm.decode())
            )

    def add(self, data: bytes) -> None:
        self.size += len(data)
        for hasher in {self._sha256, self._checked} - {None}:
            hasher.update(data)

    def digest(self) -> str:
        return self._sha256.hexdigest()

    def matches(self) -> bool | None:
        """Check the payload against the declared hex or base32 digest; None if not verifiable."""
        if self._checked is None:
            return None
        encoded_digests = (
            encode(self._checked.digest())
            for encode in (base64.b16encode, base64.b32encode)
        )
        return any(
            self._declared.rstrip(b"=") == encoded.lower().rstrip(b"=")
            for encoded in encoded_digests
        )


def read_chunks(file: IO[bytes], chunk_bytes: int) -> Iterator[tuple[int, Chunk]]:
    """Yield (record index, chunk) for every chunk of a plain or gzipped archive."""
    is_gzip = file.read(len(_GZIP_START)) == _GZIP_START
    file.seek(0)
    stream = gzip.GzipFile(fileobj=file) if is_gzip else file
    for record_index in count():
        while (version := stream.readline(len(b"WARC/0.18\r\n"))) in _LINE_ENDS:
            pass
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise InvalidInputError(f"Record {record_index} doesn't start like one")
        for chunk in _read_record_chunks(
            stream, version + _read_header(stream), chunk_bytes
        ):
            yield record_index, chunk


def write_record(
    file: IO[bytes], first_chunk: Chunk, remaining_chunks: Iterator[Chunk], level: int
) -> int:
    """Write the record starting at ``first_chunk`` as one gzip member and return the bytes written.

    The record's other chunks are consumed from ``remaining_chunks``. The full payload must match
    the length and digest declared in the WARC header.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    digester = _PayloadDigester(first_chunk.warc_head)
    bytes_written = file.write(
        compressor.compress(first_chunk.warc_head + first_chunk.http_head)
    )
    chunk = first_chunk
    for chunk_index in count():
        if chunk is None or (chunk.chunk, chunk.warc_head) != (
            chunk_index,
            first_chunk.warc_head,
        ):
            raise InvalidInputError(
                f"Chunk {chunk_index} of a record is missing: {first_chunk.warc_head}"
            )
        digester.add(chunk.data)
        bytes_written += file.write(compressor.compress(chunk.data))
        if chunk.is_last:
            break
        chunk = next(remaining_chunks, None)
    if (
        len(first_chunk.http_head) + digester.size != digester.block_bytes
        or digester.matches() is False
    ):
        raise InvalidInputError(
            f"A payload isn't what its record declares: {first_chunk.warc_head}"
        )
    return bytes_written + file.write(
        compressor.compress(RECORD_END) + compressor.flush()
    )


def _read_record_chunks(
    stream: IO[bytes], warc_header: bytes, chunk_bytes: int
) -> Iterator[Chunk]:
    digester = _PayloadDigester(warc_header)
    max_header_bytes = min(digester.block_bytes, _MAX_HTTP_HEADER_BYTES)
    http_header = _read_header(stream, max_header_bytes) if digester.is_http else b""
    payload_size = digester.block_bytes - len(http_header)
    for chunk_index, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_size)
        digester.add(data := stream.read(end - start))
        is_last = end == payload_size
        if digester.size != end or (
            is_last and stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise InvalidInputError("A record isn't as long as it declares")
        digest_matches = digester.matches() if is_last else None
        yield Chunk(
            chunk_index,
            is_last,
            warc_header,
            http_header,
            data,
            end,
            digester.digest(),
            digest_matches,
        )


def _read_header(stream: IO[bytes], max_bytes: int = 2**31) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in _LINE_ENDS:
            break
    return b"".join(lines)

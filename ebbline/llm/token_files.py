"""Read and write a tokenized corpus as Huffman-coded binary files, sorted by ascending ``doc_id``.

A folder contains ``.huf`` files and a Parquet table ``manifest`` (file, documents, tokens, start).
The manifest is written last, and files it does not list are ignored. Each file is self-contained,
uses little-endian numbers, and has the following layout:

1. header: ``EBH1``, tokens per block, vocabulary size, document count and block count;
2. code lengths: one byte per token id, which together define the canonical Huffman code;
3. document index: each document's id, a non-null flag for the id, and its token count;
4. checkpoints: for each block, the bit offset at which decoding can start;
5. codes, most significant bit first; every document starts a new, byte-aligned block;
6. CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from ebbline.llm.batches import (
    Columns,
    apply_arrow_udf,
    map_files,
    map_partitions,
    cache_per_worker,
    estimate_row_sizes,
)
from ebbline.llm.chunks import CACHE_BATCH_BYTES, ChunkCache
from ebbline.llm.columns import with_struct_fields
from ebbline.llm.huffman import HuffmanCode, block_sizes, code_lengths
from ebbline.llm.texts import sanitized_text
from ebbline.llm.vocabularies import read_tokenizer_file
from ebbline.operators.ranking import with_running_sum
from ebbline.session import temporary_spools
from ebbline.sources.file_sink import FileWriter, write_files
from ebbline.sources.files import Location
from ebbline.sources.listings import Listing

_MAGIC = b"EBH1"
_HEADER_FORMAT = "<4sIIQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_BATCH = 2**20
_WORDS_PER_CALL = 64

# Covers every kind of boundary at which texts are split into chunks.
_PROBE_TEXT = "One word, it's 12345.\n\nNext: a.b  c\t\td;\r\n e!? Éa \N{COMBINING TILDE}x  y... 'll \n"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    file_bytes: int = 2**24,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the ids to the new folder ``path``.

    ``tokenizer_file`` is a ``.json`` file for the tokenizers library. All files share one Huffman
    code, built from corpus-wide token frequencies. Documents are encoded before sorting, so only
    compressed bytes are shuffled. A retried task writes the same files under the same names.

    A null or empty text produces only the EOS token. Duplicate rows are all written; rows with the
    same id are ordered by a hash of their tokens, and null ids sort last. Empty input produces an
    empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if eos_id < 0 or block_tokens < 1:
        raise InvalidInputError(
            "The end id must not be negative, and a block must hold a token"
        )
    spark = docs.sparkSession
    settings = read_tokenizer_file(tokenizer_file)
    vocab_size = max(eos_id, *Tokenizer.from_str(settings).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    folder = str(Location(spark, path).create_folder())

    with temporary_spools(spark) as spool:
        with temporary_spools(spark) as intermediate_spool:
            tokenized = intermediate_spool(_tokenize(docs, settings, eos_id, id_dtype))
            bit_lengths = code_lengths(
                _count_ids(tokenized, vocab_size, id_dtype), max_code_bits
            )
            encoded = spool(
                _huffman_encode(tokenized, bit_lengths, id_dtype, block_tokens)
            )
        # Including the row id lets range partitioning split heavily duplicated rows.
        sort_keys = [asc_nulls_last("doc_id"), "codes_hash", "row"]
        sorted_docs = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        files = _write_partitions(
            sorted_docs, folder, bit_lengths, block_tokens, file_bytes
        )

    files_with_offsets = with_running_sum(files, ["file"], "tokens", "end")
    start = (col("end") - col("tokens")).alias("start")
    files_with_offsets.select(*files.columns, start).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the output of `write_token_files` as (doc_id, start, n_tokens, token_ids).

    ``start`` is the total token count of all preceding documents. With ``packed``, the ids are
    returned as one binary value of little-endian unsigned 32-bit integers. A corrupt file raises
    an error.
    """
    folder = str(Location(spark, path))
    manifest = Location(spark, f"{folder}/manifest").require(
        "The manifest of the token files"
    )

    def read_file(entry: dict, stream: IO[bytes]) -> Iterator[Columns]:
        file = TokenFile(stream.read())
        starts = entry["start"] + lengths_to_offsets(file.n_tokens)[:-1]
        for doc_slice in slice_by_weight(
            file.n_tokens + file.block_tokens, _TOKENS_PER_BATCH
        ):
            ids = file.token_ids(doc_slice)
            offsets = lengths_to_offsets(file.n_tokens[doc_slice])
            ids = (
                to_binary_array(ids.astype("<u4"), offsets)
                if packed
                else to_list_array(ids, offsets)
            )
            yield [
                file.doc_ids[doc_slice],
                starts[doc_slice],
                file.n_tokens[doc_slice],
                ids,
            ]

    files = spark.read.parquet(str(manifest)).withColumnRenamed("file", "path")
    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"
    return map_files(Listing(folder, files), read_file, schema)


class TokenFile:
    """A parsed ``.huf`` file that supports random-access decoding of its documents."""

    def __init__(self, content: bytes):
        body = memoryview(content)[:-4]
        if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(
            content[-4:], "little"
        ):
            raise InvalidInputError("Not a token file, or a damaged one")
        _, self.block_tokens, vocab_size, num_docs, num_blocks = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        section_sizes = [
            struct.calcsize(_HEADER_FORMAT),
            vocab_size,
            num_docs * _DOCUMENT_DTYPE.itemsize,
            8 * num_blocks,
        ]
        sections = np.split(np.frombuffer(body, np.uint8), np.cumsum(section_sizes))
        _, bit_lengths, index, checkpoints, self._data = sections
        index = index.view(_DOCUMENT_DTYPE)
        self.doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
        self.n_tokens = index["n_tokens"].copy()
        self._code = HuffmanCode(bit_lengths)
        self._checkpoints = checkpoints.view("<i8")
        self._block_sizes, blocks_per_document = block_sizes(
            self.n_tokens, self.block_tokens
        )
        self._first_blocks = lengths_to_offsets(blocks_per_document)

    def token_ids(self, doc_slice: slice) -> np.ndarray:
        """Return the concatenated token ids of one or more consecutive documents."""
        block_slice = slice(
            self._first_blocks[doc_slice.start], self._first_blocks[doc_slice.stop]
        )
        return self._code.decode(
            self._data, self._checkpoints[block_slice], self._block_sizes[block_slice]
        )


def _build_text_encoder(settings: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that caches chunks, or encodes whole texts if chunking changes the tokens."""
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cached_encoder = ChunkCache(partial(_encode_chunks, tokenizer))
    if cached_encoder(pa.array([_PROBE_TEXT])).to_pylist() == [
        _encode_text(tokenizer, _PROBE_TEXT)
    ]:
        return cached_encoder
    return lambda texts: pa.array(
        (_encode_text(tokenizer, t.as_py()) for t in texts), pa.list_(pa.int32())
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> list[list[int]]:
    """Encode chunks, concatenating words to amortize call overhead and splitting by token offsets."""
    words = [chunk for chunk in chunks if chunk[0] in " \n" and not chunk[-1].isspace()]
    ids_by_word = {}
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        ids, token_count_by_offset = encoding.ids, {
            end: n for n, (_, end) in enumerate(encoding.offsets, 1)
        }
        boundaries = [
            0,
            *map(token_count_by_offset.get, itertools.accumulate(map(len, batch))),
        ]
        if None not in boundaries:
            word_ids = (ids[start:end] for start, end in itertools.pairwise(boundaries))
            ids_by_word.update(zip(batch, word_ids, strict=True))
    return [
        ids_by_word.get(chunk) or _encode_text(tokenizer, chunk) for chunk in chunks
    ]


def _tokenize(
    docs: DataFrame, settings: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    get_encoder = cache_per_worker(docs.sparkSession, _build_text_encoder, settings)

    def tokenize_batch(texts: pa.Array) -> Columns:
        token_lists = get_encoder()(texts)
        offsets = token_lists.offsets.to_numpy()
        ids = np.insert(
            token_lists.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
        )
        return [to_binary_array(ids, offsets + np.arange(len(offsets)))]

    ids = apply_arrow_udf(
        tokenize_batch, sanitized_text(), "ids binary", CACHE_BATCH_BYTES
    )["ids"]
    return docs.select(col("doc_id").cast("long"), ids.alias("ids"))


def _count_ids(tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = flatten_bytes(batch["ids"])[0].view(id_dtype)
            for start in range(0, len(ids), _TOKENS_PER_BATCH):
                counts += np.bincount(
                    ids[start : start + _TOKENS_PER_BATCH], minlength=vocab_size
                )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(
        tokenized.select("ids"), count_partition, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _huffman_encode(
    tokenized: DataFrame, bit_lengths: np.ndarray, id_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Encode each document into ``codes``, with block ``checkpoints`` relative to its first bit."""
    get_huffman_code = cache_per_worker(
        tokenized.sparkSession, HuffmanCode, bit_lengths
    )

    def encode_batch(packed: pa.Array) -> Columns:
        ids, offsets = flatten_bytes(packed)
        offsets //= id_dtype.itemsize
        data, bit_offsets = get_huffman_code().encode(ids.view(id_dtype), offsets)
        sizes, blocks_per_document = block_sizes(np.diff(offsets), block_tokens)
        checkpoints = bit_offsets[lengths_to_offsets(sizes)[:-1]] - np.repeat(
            bit_offsets[offsets[:-1]], blocks_per_document
        )
        codes = to_binary_array(data, bit_offsets[offsets] // 8)
        return [
            np.diff(offsets),
            to_list_array(checkpoints, lengths_to_offsets(blocks_per_document)),
            codes,
        ]

    schema = "n_tokens long, checkpoints array<long>, codes binary"
    encoded = with_struct_fields(
        tokenized, apply_arrow_udf(encode_batch, col("ids"), schema)
    ).drop("ids")
    tiebreakers = {
        "codes_hash": xxhash64("codes", "n_tokens"),
        "row": monotonically_increasing_id(),
    }
    return encoded.withColumns(tiebreakers)


def _write_partitions(
    sorted_docs: DataFrame,
    folder: str,
    bit_lengths: np.ndarray,
    block_tokens: int,
    file_bytes: int,
) -> DataFrame:
    """Write each partition to files whose names sort in document order, and return the file list."""

    def write_file(name: str, rows: pa.RecordBatch, file: IO[bytes]) -> list:
        checksum = 0
        for section in _serialize_sections(rows, bit_lengths, block_tokens):
            file.write(section)
            checksum = zlib.crc32(section, checksum)
        file.write(checksum.to_bytes(4, "little"))
        return [name, len(rows), rows["n_tokens"].to_numpy().sum()]

    def iter_file_writers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, FileWriter]]:
        for file_index, rows in enumerate(_group_batches_by_file(batches, file_bytes)):
            name = f"part-{TaskContext.get().partitionId():08}-{file_index:08}.huf"
            yield name, partial(write_file, name, rows)

    schema = StructType.fromDDL("file string, documents long, tokens long")
    return write_files(sorted_docs, folder, iter_file_writers, schema)


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered, remaining_bytes = [], file_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(estimate_row_sizes(batch["codes"]))
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], file_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _serialize_sections(
    rows: pa.RecordBatch, bit_lengths: np.ndarray, block_tokens: int
) -> list[bytes]:
    index = np.empty(len(rows), _DOCUMENT_DTYPE)
    index["doc_id"], index["has_id"] = (
        rows["doc_id"].fill_null(0),
        rows["doc_id"].is_valid(),
    )
    index["n_tokens"] = rows["n_tokens"]
    data, offsets = flatten_bytes(rows["codes"])
    doc_bit_offsets = np.repeat(8 * offsets[:-1], rows["checkpoints"].value_lengths())
    checkpoints = (doc_bit_offsets + rows["checkpoints"].flatten().to_numpy()).astype(
        "<i8"
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        block_tokens,
        len(bit_lengths),
        len(rows),
        len(checkpoints),
    )
    return [
        header,
        *(section.tobytes() for section in (bit_lengths, index, checkpoints, data)),
    ]

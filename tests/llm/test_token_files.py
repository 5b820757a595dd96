import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ebbline.errors import InvalidInputError, MissingInputError
from ebbline.llm import queries, token_files
from ebbline.llm.arrays import lengths_to_offsets
from ebbline.llm.huffman import HuffmanCode, block_sizes, code_lengths
from ebbline.llm.token_files import TokenFile, read_token_files, write_token_files
from ebbline.llm.vocabularies import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
)
from tests.support import sort_rows, collect_sorted_rows

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def reference_token_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=8), st.integers(3, 6))
def test_length_limited_code_is_optimal(counts, limit):
    lengths = code_lengths(np.array(counts), limit).tolist()
    assert max(lengths) <= limit and sum(2.0**-length for length in lengths) == 1
    candidates = combinations_with_replacement(range(1, limit + 1), len(counts))
    valid_codes = [
        candidate
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    ]
    assert np.dot(lengths, counts) == min(
        np.dot(code, sorted(counts)[::-1]) for code in valid_codes
    )


def test_canonical_codes_are_ordered_by_length_then_id():
    code = HuffmanCode(code_lengths(np.array([1, 9, 0, 1, 3]), 8))
    assert code.lengths.tolist() == [3, 1, 0, 3, 2]
    assert code.codes.tolist() == [0b110, 0b0, 0, 0b111, 0b10]


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(InvalidInputError):
        code_lengths(np.ones(9, np.int64), 3)


@pytest.mark.parametrize("counts", [[5], [1, 1], [2**n for n in range(40)]])
@pytest.mark.parametrize("limit", [6, 24])
def test_blocks_decode_independently(counts, limit):
    rng = np.random.default_rng(0)
    code = HuffmanCode(code_lengths(np.array(counts), limit))
    lengths = rng.integers(1, 30, 25)
    ids = rng.integers(0, len(counts), lengths.sum())
    data, bit_offsets = code.encode(ids, lengths_to_offsets(lengths))
    sizes, _ = block_sizes(lengths, 7)
    block_offsets = lengths_to_offsets(sizes)
    assert (
        code.decode(data, bit_offsets[block_offsets[:-1]], sizes).tolist()
        == ids.tolist()
    )
    for block in range(len(sizes)):
        decoded_block = code.decode(
            data, bit_offsets[block_offsets[[block]]], sizes[[block]]
        )
        assert (
            decoded_block.tolist()
            == ids[block_offsets[block] : block_offsets[block + 1]].tolist()
        )


ENCODER = token_files._build_text_encoder(REFERENCE_TOKENIZER.to_str())
# Characters that normalization composes, reorders, expands or replaces.
NORMALIZATION_SENSITIVE_CHARS = [
    *" \n\t\xa0.,'se1İΣ",
    *map(chr, [0x301, 0x323, 0x344, 0x958, 0x1100, 0x1161, 0x212B]),
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(NORMALIZATION_SENSITIVE_CHARS, min_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert ENCODER(pa.array(texts)).to_pylist() == [
        reference_token_ids(text)[:-1] for text in texts
    ]


def test_edge_case_rows_round_trip_in_order_across_files(spark, scattered, tmp_path):
    rows = (
        make_edge_case_rows()
        + [(-n, generate_text(n, 40)) for n in range(1, 40)]
        + [(-7, "again")] * 60
    )
    path = tmp_path / "tokens"
    write_token_files(
        create_texts_df(spark, rows),
        str(path),
        TOKENIZER_PATH,
        1,
        block_tokens=16,
        file_bytes=900,
    )
    stored_rows = read_token_files(spark, str(path)).orderBy("start").collect()

    expected = sort_rows((doc_id, reference_token_ids(text)) for doc_id, text in rows)
    assert sort_rows((r.doc_id, r.token_ids) for r in stored_rows) == expected
    assert [r.doc_id for r in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [r.start for r in stored_rows] == [
        0,
        *accumulate(r.n_tokens for r in stored_rows[:-1]),
    ]

    files = [TokenFile(file.read_bytes()) for file in sorted(path.glob("*.huf"))]
    stream = np.concatenate(
        [file.token_ids(slice(0, len(file.doc_ids))) for file in files]
    )
    assert len(files) > 8 and stream.tolist() == [
        n for row in stored_rows for n in row.token_ids
    ]


def test_context_dependent_tokenizer_encodes_full_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(tokenizer_file := str(tmp_path / "tokenizer.json"))
    write_token_files(
        create_texts_df(spark, list(enumerate(EDGE_CASE_TEXTS))),
        f"{tmp_path}/out",
        tokenizer_file,
        1,
    )
    stored_df = read_token_files(spark, f"{tmp_path}/out").select("doc_id", "token_ids")
    assert collect_sorted_rows(stored_df) == [
        (i, reference_token_ids(text, tokenizer))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]

    content = next(tmp_path.glob("out/*.huf")).read_bytes()
    # Deliberately corrupt the content: truncate it, overwrite a byte or leave it empty.
    for corrupted in (content[:-9], content[:40] + b"\x07" + content[41:], b""):
        with pytest.raises(InvalidInputError, match="damaged"):
            TokenFile(corrupted)


def test_token_files_round_trip_on_remote_storage(spark, tmp_path, remote):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    path = remote(tmp_path / "tokens")
    write_token_files(
        create_texts_df(spark, rows), path, TOKENIZER_PATH, 1, file_bytes=300
    )
    stored_df = read_token_files(spark, path).select("doc_id", "token_ids")
    assert collect_sorted_rows(stored_df) == [
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ]


def test_handles_empty_table_and_rejects_missing_input_or_existing_output(
    spark, tmp_path
):
    path = str(tmp_path / "tokens")
    with pytest.raises(MissingInputError):
        read_token_files(spark, path)
    write_token_files(create_texts_df(spark, []), path, TOKENIZER_PATH, 1)
    assert read_token_files(spark, path).count() == 0
    with pytest.raises(InvalidInputError, match="exists"):
        write_token_files(create_texts_df(spark, []), path, TOKENIZER_PATH, 1)


def test_query_matches_reference_tokenizer(spark, small_sample):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        pq.read_table(f"{small_sample}/documents.parquet").select([0, 1])
    ):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, small_sample))
        == expected
    )

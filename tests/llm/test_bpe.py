import hashlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ebbline.errors import InvalidInputError, MissingInputError
from ebbline.llm import bpe, queries
from ebbline.llm.chunks import ChunkCache
from ebbline.llm.corpus import load_bpe_ranks
from ebbline.llm.vocabularies import SPLIT_PATTERN, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

RANKS = load_bpe_ranks()
MERGER = bpe.BpeMerger(RANKS)


def build_reference_encoder(ranks):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


REFERENCE_ENCODE = build_reference_encoder(RANKS)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" \n\t\xa0.,'srleAé1"), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(texts):
    assert ChunkCache(MERGER.encode)(pa.array(texts)).to_pylist() == [
        REFERENCE_ENCODE(t) for t in texts
    ]


@settings(deadline=None, max_examples=40)
@given(st.data())
def test_ties_merge_leftmost_pair_in_short_and_long_pieces(data):
    tokens = [
        bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)
    ]
    sampled_tokens = data.draw(st.lists(st.sampled_from(tokens), unique=True))
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + sampled_tokens)
    }
    texts = data.draw(st.lists(st.text("ab", min_size=1), min_size=1, max_size=4))
    texts += [text * 131 for text in texts]
    assert bpe.BpeMerger(ranks).encode(texts).to_pylist() == [
        build_reference_encoder(ranks)(t) for t in texts
    ]


def test_encoding_matches_tiktoken_with_alternate_vocabulary():
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = EDGE_CASE_TEXTS[1:]
    assert bpe.BpeMerger(ranks).encode(texts).to_pylist() == list(
        map(build_reference_encoder(ranks), texts)
    )


def test_cache_eviction_does_not_change_results():
    cache = ChunkCache(MERGER.encode, capacity=2000)
    for text in (generate_text(seed % 3, 300) for seed in range(6)):
        assert cache(pa.array([text])).to_pylist() == [REFERENCE_ENCODE(text)]


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    result_df = bpe.decode(bpe.encode(create_texts_df(spark, rows), RANKS), RANKS)
    expected = [
        (i, REFERENCE_ENCODE(text or ""), (text or "").encode(), "mine")
        for i, text in rows
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "token_ids", "decoded", "`a.b`")
    ) == sort_rows(expected)


def test_handles_empty_input_and_null_token_ids(spark):
    assert bpe.encode(create_texts_df(spark, []), RANKS).count() == 0
    assert (
        bpe.decode(create_df(spark, [(None,)], "token_ids array<int>"), RANKS)
        .first()
        .decoded
        == b""
    )


@pytest.mark.parametrize("token", [-1, 50256, None])
def test_decode_raises_on_unknown_token_id(spark, token):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            create_df(spark, [([5, token],)], "token_ids array<int>"), RANKS
        ).collect()


def test_read_ranks_rejects_missing_or_invalid_files(tmp_path):
    with pytest.raises(MissingInputError):
        bpe.read_ranks(str(tmp_path / "ranks"))
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InvalidInputError, match="256 bytes"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, small_sample):
    expected = []
    for row in pq.read_table(f"{small_sample}/documents.parquet").to_pylist():
        token_ids = REFERENCE_ENCODE(row["text"])
        texts = " ".join(map(str, token_ids)), row["text"]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, small_sample)
    ) == sort_rows(expected)

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ebbline.errors import InvalidInputError
from ebbline.llm import queries
from ebbline.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    max_prefix_length,
    read_merge_rules,
    tokens_in_prefix,
    truncate_to_budget,
)
from ebbline.llm.vocabularies import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
)
from tests.support import sort_rows, collect_sorted_rows

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = PrefixCounter(*read_merge_rules(TOKENIZER_PATH))
TEXT_FRAGMENTS = [*" \n\xa0'rels.1é🙂", "  ", "<|", "<|endoftext|>"]


def count(text, tokenizer=REFERENCE_TOKENIZER):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def brute_force_prefix_counts(text, tokenizer=REFERENCE_TOKENIZER):
    return [count(text[:length], tokenizer) for length in range(len(text) + 1)]


@settings(deadline=None, max_examples=400)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_prefix_counts_match_brute_force(text):
    assert COUNTER.counts(text) == brute_force_prefix_counts(text)


@pytest.mark.parametrize("seed", range(30))
def test_handles_random_merge_tables_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    counter = PrefixCounter(
        [(left.encode(), right.encode()) for left, right in merges], []
    )
    text = "".join(rng.choices(tokens, k=40))
    assert counter.counts(text) == brute_force_prefix_counts(text, tokenizer)


def test_count_prefix_tokens_covers_every_prefix(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 80)]))
    counts_df = count_prefix_tokens(
        create_texts_df(spark, rows), TOKENIZER_PATH
    ).select("doc_id", "prefix_tokens")
    assert collect_sorted_rows(counts_df) == [
        (i, brute_force_prefix_counts(text or "")) for i, text in rows
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    counts_df = count_prefix_tokens(
        create_texts_df(spark, make_edge_case_rows()), TOKENIZER_PATH
    )
    expected = [
        (i, count(text), count((text or "")[:40]), "mine")
        for i, text in make_edge_case_rows()
    ]
    actual_df = counts_df.select("doc_id", "n_tokens", tokens_in_prefix(40), "size")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)
    assert count_prefix_tokens(create_texts_df(spark, []), TOKENIZER_PATH).count() == 0


@pytest.mark.parametrize("budget", [0, 1, 7])
def test_truncation_keeps_longest_prefix_within_budget(spark, budget):
    texts = [" international trade", *EDGE_CASE_TEXTS[:-1]]
    truncated_df = truncate_to_budget(
        count_prefix_tokens(
            create_texts_df(spark, list(enumerate(texts))), TOKENIZER_PATH
        ),
        budget,
    )
    for i, *result in collect_sorted_rows(
        truncated_df.select("doc_id", "text", "prefix_tokens", "n_tokens")
    ):
        prefix_counts = brute_force_prefix_counts(texts[i] or "")
        length = max(
            n for n, n_tokens in enumerate(prefix_counts) if n_tokens <= budget
        )
        assert result == [
            texts[i] and texts[i][:length],
            prefix_counts[: length + 1],
            prefix_counts[length],
        ]


def test_longer_prefix_can_have_fewer_tokens(spark):
    counts_df = count_prefix_tokens(
        create_texts_df(spark, [(1, " international trade")]), TOKENIZER_PATH
    )
    assert collect_sorted_rows(
        counts_df.select(tokens_in_prefix(10), max_prefix_length(1))
    ) == [(2, 14)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InvalidInputError, match="byte-level"):
        read_merge_rules(tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, small_sample):
    texts = dict(
        collect_sorted_rows(
            pq.read_table(f"{small_sample}/documents.parquet").select([0, 1])
        )
    )
    result = collect_sorted_rows(queries.token_counts(spark, small_sample))
    assert [row[0] for row in result] == list(texts)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in result:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            n_tokens > 1024,
        )
        assert count(text[:prefix_length]) <= 1024 < count(
            text[: prefix_length + 1]
        ) or prefix_length == len(text)

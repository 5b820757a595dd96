import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import factorize_rows, run_offsets, scramble
from ebbline.llm.recompression import choose_left_classes, recompress, replay
from ebbline.llm.repeats import remove_repeats, rounds_for_window
from ebbline.llm.symbols import Symbols
from ebbline.llm.words import TokenizedBatch, windows
from ebbline.session import spool
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def generate_repetitive_words(rng, length, alphabet_size):
    """Generate word IDs with hard-to-parse patterns: runs, periodic sequences and copied spans."""
    words = [0]
    while len(words) < length:
        start = rng.randrange(len(words))
        random_words = [rng.randrange(alphabet_size) for _ in range(rng.randint(1, 30))]
        periodic = random_words[: rng.randint(1, 5)] * rng.randint(2, 40)
        words += rng.choice([random_words, periodic, words[start : start + 90]])
    return words


def to_single_text_symbols(words):
    return Symbols.of_words(words, np.array([0, len(words)]))


def run_parse_rounds(symbols, rounds):
    """Run ``rounds`` recompression rounds on one batch and return the symbols and chosen splits."""
    splits = []
    for level in range(rounds):
        symbols = symbols.with_runs_named()
        splits.append(choose_left_classes(symbols.pair_counts(level)))
        symbols = symbols.with_pairs_named(level, splits[-1])
    return symbols, splits


def brute_force_remove_repeats(rows, window):
    documents = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in documents if doc[0] is not None):
        for n in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[n : n + window]), doc_id)
    result = []
    for doc_id, words in documents:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        repeat_starts = [
            n
            for n in starts
            if first_doc_by_ngram[tuple(words[n : n + window])] < doc_id
        ]
        removed_positions = {n + k for n in repeat_starts for k in range(window)}
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        result.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(result)


def run_repeat_removal(spark, rows, window):
    result = remove_repeats(create_texts_df(spark, rows), window).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result
    )
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )


@pytest.mark.parametrize("window", [8, 13, 50, 200])
@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_anchor_depends_only_on_its_window(window, alphabet):
    words = scramble(
        np.array(
            generate_repetitive_words(random.Random(window), 600, alphabet), np.uint64
        )
        + 1
    )
    symbols, splits = run_parse_rounds(
        to_single_text_symbols(words), rounds_for_window(window)
    )
    views = np.lib.stride_tricks.sliding_window_view(words, window)
    isolated_anchors = [
        replay(to_single_text_symbols(view), splits).window_anchors(window)[0]
        for view in views
    ]
    assert symbols.window_anchors(window).tolist() == isolated_anchors


@pytest.mark.parametrize("rounds", [0, 1, 3, 6])
@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_signatures_match_only_for_identical_windows(rounds, alphabet):
    words = scramble(
        np.array(
            generate_repetitive_words(random.Random(rounds), 5000, alphabet), np.uint64
        )
        + 1
    )
    offsets = np.array([0, 0, 30, *range(400, len(words), 370), len(words), len(words)])
    words[offsets[6] : offsets[7]] = words[offsets[3] : offsets[4]]
    symbols, _ = run_parse_rounds(Symbols.of_words(words, offsets), rounds)
    starts, _ = windows(offsets, 50)
    expected_groups = factorize_rows(words[starts[:, None] + np.arange(50)]).tolist()
    assert len(set(expected_groups)) < len(expected_groups)
    interior = symbols.interior_signatures(words, starts, starts + 50)
    assert factorize_rows(interior[:, None]).tolist() == expected_groups
    covers = symbols.cover_signatures(starts, starts + 50).tolist()
    assert (
        len(set(zip(covers, expected_groups, strict=True)))
        == len(set(covers))
        < len(covers)
    )


@pytest.mark.parametrize("seed", range(5))
def test_split_covers_at_least_a_quarter_of_cross_class_pairs(seed):
    counts = np.random.default_rng(seed).zipf(1.5, (64, 64)) - 1
    is_left = choose_left_classes(counts)
    assert 4 * counts[is_left][:, ~is_left].sum() >= counts.sum() - counts.trace()


def test_distributed_recompression_matches_single_batch(spark):
    texts = [generate_text(n, 7 * n) for n in range(30)] + ["a " * 99, "a b " * 99, ""]
    df = create_texts_df(spark, list(enumerate(texts)))
    df = df.select("doc_id", xxhash64("text").alias("text_hash"), "text").repartition(5)
    symbols_df, splits = recompress(df, 3, spool)
    words = TokenizedBatch(pa.array(texts))
    expected, expected_splits = run_parse_rounds(
        Symbols.of_words(words.hashes(), words.offsets), 3
    )
    assert np.array_equal(splits, expected_splits)
    assert [row.names for row in sorted(symbols_df.collect())] == expected.packed()[
        0
    ].to_pylist()
    assert len(expected.names) < 0.45 * len(words.ids)
    assert np.diff(expected.offsets)[[-3, -1]].tolist() == [1, 0]


def test_anchors_are_sparse_and_differ_for_unrelated_text():
    words = scramble(np.random.default_rng(0).integers(1, 50, 100_000, dtype=np.uint64))
    anchors = run_parse_rounds(to_single_text_symbols(words), rounds_for_window(50))[
        0
    ].window_anchors(50)
    assert len(run_offsets(anchors)) < len(words) / 12
    _, first_seen, inverse = np.unique(anchors, return_index=True, return_inverse=True)
    assert (np.arange(len(anchors)) - first_seen[inverse] < 50).all()


def test_removes_repeats_of_at_least_fifty_words_and_preserves_whitespace(spark):
    words = [f"w{n}" for n in range(50)]
    passage = " ".join(words)
    short_passage = " ".join(words[1:])
    tab_separated = " a\n\n" + "\t".join(words) + " b  c\n"
    rows = [(1, f"{passage} {passage}"), (2, tab_separated), (3, f"x {short_passage}")]
    assert remove_repeats(create_texts_df(spark, rows)).orderBy("doc_id").collect() == [
        (1, 100, 0, [], rows[0][1]),
        (2, 53, 50, [(1, 51)], " a\n\nb  c\n"),
        (3, 50, 0, [], rows[2][1]),
    ]


@pytest.mark.parametrize("window", [9, 50])
def test_matches_brute_force_on_repetitive_and_heavily_duplicated_text(
    spark, scattered, window
):
    rng = random.Random(window)
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 60)}"
        for n in range(1, 100)
    ]
    texts += [
        replace_random_words(generate_text(500, 300), 3, n) for n in range(40)
    ] + [generate_text(501, 60)] * 30
    for alphabet_size in (2, 4, 1000):
        words = list(map(str, generate_repetitive_words(rng, 4000, alphabet_size)))
        texts += [
            " ".join(words[n : n + rng.randrange(250)]) for n in range(0, 4000, 100)
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    assert run_repeat_removal(spark, rows, window) == brute_force_remove_repeats(
        rows, window
    )


def test_matches_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (90, replace_random_words(generate_text(1, 60_000), 900, 0))
    ]
    rows += [(91, generate_text(3, 60)), (92, generate_text(4, 60))]
    rows += [
        (91, generate_text(3, 60)),
        (91, generate_text(5, 60)),
        (None, generate_text(2, 70)),
    ]
    assert run_repeat_removal(spark, rows, 50) == brute_force_remove_repeats(rows, 50)


def test_handles_empty_input_and_rejects_too_short_window(spark):
    assert collect_sorted_rows(remove_repeats(create_texts_df(spark, []))) == []
    with pytest.raises(InvalidInputError):
        remove_repeats(create_texts_df(spark, []), 3)

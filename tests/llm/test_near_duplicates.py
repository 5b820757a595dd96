import string

import numpy as np
import pytest

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import scramble
from ebbline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from ebbline.llm.setsketch import BASE, estimate_jaccard, sketch_sets
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    brute_force_component_ids,
    create_texts_df,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_sketches(sets, registers=160):
    elements = scramble(
        np.concatenate([np.array(members, np.uint64) for members in sets])
    )
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    return sketch_sets(elements, set_indices, len(sets), registers)


def brute_force_near_duplicates(rows, shingle_size):
    tokenized_texts = [
        split_words((text or "").translate(ASCII_LOWERCASE_TABLE)) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]

    def is_similar(i, j):
        return (
            100 * len(shingle_sets[i] & shingle_sets[j])
            >= 80 * len(shingle_sets[i] | shingle_sets[j])
            > 0
        )

    ids = [doc_id for doc_id, _ in rows]
    assignments = zip(
        ids, shingle_sets, brute_force_component_ids(ids, is_similar), strict=True
    )
    return sort_rows(
        (i, len(shingles), component_id, i == component_id)
        for i, shingles, component_id in assignments
    )


def test_union_sketch_is_elementwise_max_of_sketches():
    singleton, large, union, empty = build_sketches(
        [[7], range(100, 5000), [7, 7, *range(100, 5000)], []]
    )
    assert np.maximum(singleton, large).tolist() == union.tolist()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize("size", [9, 900])
def test_registers_match_independently_with_jaccard_probability(size):
    starts = [pair * 10_000 + shift for pair in range(300) for shift in (0, size // 9)]
    sketches = build_sketches([range(start, start + size) for start in starts])
    matches = sketches[::2] == sketches[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(300, 32, 5).all(axis=2).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


@pytest.mark.parametrize(
    "other", [range(100, 1100), range(700), range(600, 3000), range(1000)]
)
def test_jaccard_estimate_maximizes_likelihood(other):
    sketch_a, sketch_b = build_sketches([range(1000), other], registers=1024)
    [estimate] = estimate_jaccard(
        sketch_a, 1000, sketch_b[None], np.array([len(other)])
    )
    jaccard = len({*range(1000)} & {*other}) / len({*range(1000), *other})
    assert estimate == pytest.approx(jaccard, abs=0.04)

    u = 1000 / (1000 + len(other))
    v = len(other) / (1000 + len(other))
    grid = np.linspace(0, min(u / v, v / u), 5000)[1:-1]
    exclusive_fractions = np.array([u - v * grid, v - u * grid])
    p_higher, p_lower = -np.log(1 - exclusive_fractions * (1 - 1 / BASE)) / np.log(BASE)
    counts = [
        (sketch_a > sketch_b).sum(),
        (sketch_a < sketch_b).sum(),
        (sketch_a == sketch_b).sum(),
    ]
    log_likelihood = np.dot(counts, np.log([p_higher, p_lower, 1 - p_higher - p_lower]))
    assert estimate == pytest.approx(grid[log_likelihood.argmax()], abs=0.002)


def test_edge_case_rows_and_threshold_pairs_match_brute_force(spark):
    texts = [
        "a b",
        "A\n B",
        "a b c",
        "É b",
        "é b",
        replace_random_words(generate_text(1, 60_000), 500, 0),
    ]
    for pair in range(30):
        words = [f"p{pair}w{n}" for n in range(53)]
        texts += [" ".join(words), " ".join(words[: 43 - pair % 2])]
    rows = make_edge_case_rows() + list(enumerate(texts, 100)) + [(None, "a b")]
    result = near_duplicates(
        create_texts_df(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(rows, 4)


def test_skewed_buckets_match_brute_force(spark, scattered):
    shared_passage = generate_text(0, 80)
    chain_words = [f"w{n}" for n in range(700)]
    texts = [replace_random_words(generate_text(1, 150), 1, n) for n in range(120)] + [
        generate_text(2, 40)
    ] * 150
    texts += [
        replace_random_words(generate_text(1, 150), 2 + n % 3, n)
        for n in range(200, 260)
    ]
    texts += [f"{shared_passage} {generate_text(n, 4 + n % 20)}" for n in range(80)]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 600, 10)]
    rows = [(n * 7919 % 1000, text) for n, text in enumerate(texts)]
    result = near_duplicates(
        create_texts_df(spark, rows), SimilarityConfig(block_bytes=20_000)
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(rows, 5)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (3, replace_random_words(text, 1, 0)),
        (5, text),
        (None, text),
        (4, other_text),
    ]
    docs = create_texts_df(
        spark, rows + [(6, None), (6, None), (7, ""), (None, generate_text(2, 30))]
    )
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs))
    assert [row[0] for row in deduplicated] == [None, 3, 4, 6, 7] and set(
        deduplicated
    ) <= set(collect_sorted_rows(docs))


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicates(create_texts_df(spark, [])).count() == 0
    with pytest.raises(InvalidInputError):
        SimilarityConfig(percent=101)

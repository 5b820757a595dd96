"""The repetitive texts in this file are synthetic test data."""

import hashlib
import random

import duckdb
import numpy as np
import pytest

from ebbline.errors import InvalidInputError
from ebbline.llm import diagonals
from ebbline.llm.arrays import lengths_to_offsets
from ebbline.llm.diagonals import RunRule, find_periodic_runs
from ebbline.llm.periodic import collapse_runs, find_runs
from ebbline.llm.queries import periodic_run_report
from ebbline.llm.queries_sql import RUN_REPORT
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_tables_equal, create_df, sort_rows, collect_sorted_rows


def brute_force_periodic_runs(items, rule):
    period_by_span = {}
    for lag in range(len(items) // 2, 0, -1):
        start = 0
        for position in range(len(items) - lag + 1):
            if position + lag == len(items) or items[position] != items[position + lag]:
                if position + lag - start >= max(
                    rule.min_length, rule.min_copies * lag
                ):
                    period_by_span[start, position + lag - start] = lag
                start = position + 1
    return sorted(
        ((*span, lag) for span, lag in period_by_span.items()), key=lambda r: r[::2]
    )


def loops(rng, alphabet_size, depth=3):
    """Generate a random sequence of nested repeats, some of them truncated."""
    if depth == 0:
        return rng.choices(range(alphabet_size), k=rng.randrange(4))
    unit = [
        item
        for _ in range(rng.randint(1, 2))
        for item in loops(rng, alphabet_size, depth - 1)
    ]
    return (unit * rng.randint(1, 4) + unit[: rng.randrange(len(unit) + 1)])[:240]


def assert_equals_brute_force(sequences, rule):
    offsets = lengths_to_offsets(np.array([len(items) for items in sequences]))
    expected = [
        [offset + start, length, period]
        for offset, items in zip(offsets.tolist(), sequences, strict=False)
        for start, length, period in brute_force_periodic_runs(items, rule)
    ]
    assert len(expected) > 50
    assert (
        find_periodic_runs(np.array(sum(sequences, [])), offsets, rule).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(2, 2), RunRule(9, 2), RunRule(7, 4)], ids=str
)
def test_periodic_runs_match_brute_force(rule):
    rng, fibonacci = random.Random(0), [[0], [0, 1]]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    boundary_cases = [
        (period, rule.shortest(period) - delta)
        for period in range(1, 45)
        for delta in (0, 1)
    ]
    boundary_sequences = [
        [i % period for i in range(length)] for period, length in boundary_cases
    ]
    random_sequences = [loops(rng, rng.choice([1, 2, 3, 50])) for _ in range(150)]
    assert_equals_brute_force(
        [[], *fibonacci, *boundary_sequences, *random_sequences, []], rule
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(diagonals, "scramble", np.zeros_like)
    rng = random.Random(1)
    assert_equals_brute_force([loops(rng, 3) for _ in range(80)], RunRule())


def test_seed_count_is_subquadratic_for_single_repeated_word():
    items = np.zeros(200_000, int)
    offsets = np.array([0, 200_000])
    assert find_periodic_runs(items, offsets, RunRule()).tolist() == [[0, 200_000, 1]]
    pair_count = sum(
        len(lags) for _, lags in diagonals._find_seeds(items, offsets, RunRule())
    )
    assert pair_count < 20 * len(items)


def test_collapse_keeps_first_period_and_surrounding_whitespace(spark):
    collapsed_by_text = {
        "Start:\n" + "é  b\t" * 12 + "é END\r\n": "Start:\né  b END\r\n",
        " x" * 23 + " ": " x" * 23 + " ",
        ("x " * 24 + "y ") * 3: "x y ",
        f"{generate_text(5, 20_000)} " * 3: f"{generate_text(5, 20_000)} ",
    }
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    docs = rows + [(0, text, len(text)) for text in collapsed_by_text]
    docs = add_conflicting_columns(
        create_df(spark, docs, "doc_id long, text string, n_chars long")
    )
    collapsed = collapse_runs(docs)
    assert collapsed.drop("runs").dtypes == docs.dtypes
    expected = rows + [(0, text, len(text)) for text in collapsed_by_text.values()]
    assert collect_sorted_rows(
        collapsed.select("doc_id", "text", "n_chars")
    ) == sort_rows(expected)

    nested_runs_row = find_runs(docs).filter("size(runs) > 1").first()
    assert nested_runs_row.text == list(collapsed_by_text)[2]
    assert nested_runs_row.runs == [(0, 24, 1), (0, 75, 25), (25, 24, 1), (50, 24, 1)]


def test_report_breaks_ties_by_start_and_includes_digests_when_no_runs(spark):
    tied_text = "a b " * 24 + "c " * 24
    report = collect_sorted_rows(
        periodic_run_report(
            create_texts_df(spark, [(1, tied_text), (None, None), (None, None)])
        )
    )
    empty_digest, runs_digest, collapsed_digest = (
        hashlib.sha256(text).hexdigest()
        for text in (b"", b"0,48,2\n48,24,1\n", b"a b c")
    )
    no_runs_row = (None, 0, None, None, None, None, empty_digest, empty_digest)
    assert report == [
        no_runs_row,
        no_runs_row,
        (1, 2, 0, 48, 2, 24_000, runs_digest, collapsed_digest),
    ]
    assert periodic_run_report(create_texts_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{item}" for item in loops(rng, rng.choice([2, 50])))
        for _ in range(60)
    ]
    docs = create_texts_df(spark, list(enumerate([None, "", *texts]))).select(
        "doc_id", "text"
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs.toArrow())
            .sql(RUN_REPORT)
            .to_arrow_table()
        )
    assert_tables_equal(periodic_run_report(docs), expected)


def test_run_rule_requires_at_least_two_copies():
    assert RunRule().seed_width == 16
    with pytest.raises(InvalidInputError):
        RunRule(min_copies=1)

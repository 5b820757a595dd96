from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from ebbline.errors import InvalidInputError
from ebbline.llm import queries
from ebbline.llm.corpus import build_mix_recipe
from ebbline.llm.mixing import MixRecipe, mix, mix_report
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(source_sizes):
    """Return per-source targets for weights 3, 1, 2, redistributing the excess from capped sources."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_on_target(report, rows):
    """Assert that the report meets the per-source targets. ``rows`` must have unique IDs."""
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(source_sizes)
    for (doc_id, text, source), row in zip(sort_rows(rows), report, strict=True):
        size = len(split_words(text))
        assert row[:4] == (
            doc_id,
            size,
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert row[4] in (0, size, 2 * size)
        sampled_words[source] += row[4]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source]
        for source in source_sizes
    )
    assert sampled_words.total() <= 1.5 * source_sizes.total()
    positions = sorted(position for row in report for position in row[5])
    assert positions == list(range(len(positions)))


def test_caps_small_sources_and_meets_targets_with_oversized_document(spark, scattered):
    sources = ["hot"] * 6 + ["a", "b", "B", "é", "\N{FULLWIDTH TILDE}", "🙂", "", None]
    rows = [
        (n, generate_text(n, n % 23), sources[n % len(sources)]) for n in range(500)
    ]
    rows += [
        (500, generate_text(0, 4000), "huge"),
        (501, None, "nothing"),
        (None, "a b", "tiny"),
    ]
    docs = add_conflicting_columns(create_df(spark, rows, SCHEMA))
    recipe = replace(build_mix_recipe(docs), stop_at_targets=True)
    assert_on_target(collect_sorted_rows(mix_report(docs, recipe)), rows)


def test_mix_matches_weighted_fair_queue_with_ties_broken_by_source(spark, scattered):
    rows = [(n, generate_text(n, 1 + n * n % 90), "abc"[n % 3]) for n in range(90)]
    rows += [
        (n, "five words in every text", ["x", "y", None][n % 3]) for n in range(90, 150)
    ]
    weights = [
        (source, 1.0 + (source == "a")) for source in ("a", "b", "c", "x", "y", None)
    ]
    docs = create_df(spark, rows, SCHEMA)
    recipe = MixRecipe(
        create_df(spark, weights, "source string, weight double"), budget=1.2
    )
    targets = dict(
        collect_sorted_rows(mix_report(docs, recipe).select("doc_id", "target"))
    )

    cumulative_words, queue = Counter(), []
    for epoch in (1, 2):
        sort_key = xxhash64(xxhash64("doc_id", "text"), lit(epoch), lit(recipe.seed))
        for _, doc_id, text, source in collect_sorted_rows(docs.select(sort_key, "*")):
            cumulative_words[source] += (size := len(split_words(text)))
            queue.append(
                (cumulative_words[source] / targets[doc_id], source or "", doc_id, size)
            )
    assert len({finish_time for finish_time, *_ in queue}) < len(queue) - 50
    queue.sort()
    while sum(size for *_, size in queue) > 1.2 * cumulative_words.total() / 2:
        queue.pop()
    assert [row.doc_id for row in mix(docs, recipe).collect()] == [
        entry[2] for entry in queue
    ]


def test_each_window_of_mix_has_target_proportions(spark):
    docs = create_df(spark, [(n, "text", "xyz"[n % 3]) for n in range(600)], SCHEMA)
    weights = [
        ("x", 1.0),
        ("x", 2.0),
        ("y", 1.0),
        ("z", None),
        ("z", -1.0),
        ("absent", 5.0),
    ]
    recipe = MixRecipe(
        create_df(spark, weights, "source string, weight double"), budget=0.6
    )
    mixed_rows = mix(docs, recipe, size=lit(5)).collect()
    assert Counter(row.source for row in mixed_rows) == {"x": 270, "y": 90}
    for start in range(0, 360, 20):
        assert [row.source for row in mixed_rows[start : start + 20]].count("y") == 5
    first_epoch = [row.doc_id for row in mixed_rows if row.source == "x"][:200]
    assert sorted(first_epoch) == list(range(0, 600, 3)) != first_epoch


def test_mix_preserves_schema_and_matches_report_for_edge_case_rows(spark):
    rows = [(i, text, "st"[len(text or "") % 2]) for i, text in make_edge_case_rows()]
    docs, reversed_docs = (
        add_conflicting_columns(create_df(spark, r, SCHEMA)) for r in (rows, rows[::-1])
    )
    mixed = mix(docs, build_mix_recipe(docs))
    report = collect_sorted_rows(mix_report(reversed_docs, build_mix_recipe(docs)))
    assert mixed.dtypes == docs.dtypes and len(report) == len(rows)
    expected = sorted((position, *row[:2]) for row in report for position in row[5])
    assert [
        (n, r.doc_id, len(split_words(r.text))) for n, r in enumerate(mixed.collect())
    ] == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "s")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    docs = create_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(mix_report(docs, build_mix_recipe(docs))) == [
        (r[0], 0, 0, 0.0, 0, []) for r in rows
    ]


def test_recipe_rejects_zero_epochs(spark):
    with pytest.raises(InvalidInputError):
        MixRecipe(create_df(spark, [], "source string, weight double"), epochs=0)


def test_source_mix_query_meets_targets(spark, sample):
    table = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    assert_on_target(
        collect_sorted_rows(queries.source_mix(spark, sample)),
        collect_sorted_rows(table),
    )

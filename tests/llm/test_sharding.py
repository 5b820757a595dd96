import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import coalesce, col, lit

from ebbline.llm import queries
from ebbline.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_edge_case_rows,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows


def run_shard_assignment(spark, sizes, edges, num_shards, **options):
    docs_df = add_conflicting_columns(
        create_df(spark, sizes, "doc_id long, bytes long")
    )
    edges = create_df(spark, edges, "doc_id long, other_id long")
    assigned_df = assign_shards(docs_df, edges, num_shards, col("bytes"), **options)
    assert assigned_df.columns == docs_df.columns
    return collect_sorted_rows(
        assigned_df.select("doc_id", coalesce("bytes", lit(1)), "shard", "slot")
    )


def assert_balanced_and_contiguous(assignments, num_shards):
    mean_shard_size = sum(row[1] for row in assignments) / num_shards
    max_doc_size = max(row[1] for row in assignments)
    assert {row[2] for row in assignments} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row[2] == shard]
        assert abs(sum(row[1] for row in shard_rows) - mean_shard_size) <= max_doc_size
        assert sorted(row[3] for row in shard_rows) == list(range(len(shard_rows)))


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(40)]

    def count_cut_edges(rounds):
        assignments = run_shard_assignment(
            spark, [(n, 1) for n in range(400)], edges, 4, max_rounds=rounds
        )
        assert Counter(row[2] for row in assignments) == dict.fromkeys(range(4), 100)
        return sum(assignments[src][2] != assignments[dst][2] for src, dst in edges)

    assert count_cut_edges(rounds=4) < count_cut_edges(rounds=0) / 4


def test_colocates_groups_when_every_document_has_duplicates(spark):
    sizes = [(n, 50 + n // 10 * 7919 % 400) for n in range(40_000)]
    assignments = run_shard_assignment(
        spark, sizes, [(n, n // 10 * 10) for n in range(40_000)], 8
    )
    assert_balanced_and_contiguous(assignments, 8)
    shards_per_group = Counter(
        group for group, _ in {(row[0] // 10, row[2]) for row in assignments}
    )
    assert (
        len(shards_per_group) == 4000
        and sum(count > 1 for count in shards_per_group.values()) <= 7
    )


def test_finds_minimum_bisection_of_two_bridged_cliques(spark):
    edges = [(src, dst) for src in range(12) for dst in range(src + 2, 12, 2)]
    edges += [(10, 11), (7, 8)]

    def count_cut_edges(shard_nodes):
        return sum((src in shard_nodes) != (dst in shard_nodes) for src, dst in edges)

    assignments = run_shard_assignment(spark, [(n, 1) for n in range(12)], edges, 2)
    first_shard = [row[0] for row in assignments if row[2] == 0]
    assert len(first_shard) == 6
    assert count_cut_edges(first_shard) == min(
        map(count_cut_edges, itertools.combinations(range(12), 6))
    )


def test_splits_oversized_group_and_assigns_edge_case_rows(spark, scattered):
    sizes = [(n, 10 + n % 7) for n in range(300)] + [
        (5, 12),
        (5, 12),
        (None, 9),
        (400, None),
    ]
    edges = [(n, 0) for n in range(120)] + [
        (1, 0),
        (0, 1),
        (None, 3),
        (200, 999),
        (200, 201),
    ]
    assignments = run_shard_assignment(spark, sizes, edges, 8, max_rounds=2)
    assert [row[:2] for row in assignments] == sort_rows(
        (i, size or 1) for i, size in sizes
    )
    assert_balanced_and_contiguous(assignments, 8)
    assert assignments == run_shard_assignment(
        spark, sizes[::-1], edges[::-1], 8, max_rounds=2
    )


def test_handles_empty_input_and_fewer_rows_than_shards(spark):
    assert run_shard_assignment(spark, [], [(1, 2)], 8) == []
    assert [
        row[3] for row in run_shard_assignment(spark, [(1, 1), (2, 1), (3, 1)], [], 8)
    ] == [0, 0, 0]


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        create_texts_df(spark, make_edge_case_rows()), str(tmp_path / "shards"), 2
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = sort_rows((*row, "mine") for row in make_edge_case_rows())
    assert collect_sorted_rows(stored_df.select("doc_id", "text", "size")) == expected
    assert stored_df.select("shard", "slot").distinct().count() == len(
        make_edge_case_rows()
    )


def test_query_balances_bytes_and_colocates_duplicates(spark, sample):
    texts = dict(
        collect_sorted_rows(pq.read_table(f"{sample}/documents.parquet").select([0, 1]))
    )
    result = collect_sorted_rows(queries.shard_assignment(spark, sample))
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes")
        for i, t in texts.items()
    ]
    assert [row[:4] for row in result] == expected
    assert_balanced_and_contiguous([(*row[:2], *row[4:6]) for row in result], 8)
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[texts[row[0]]].add(row[4])
    assert len(shards_by_text) < len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )

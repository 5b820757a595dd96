"""Tests for graph operators against plain Python, with edges partitioned as they would be at scale."""

import random

import pytest

from ebbline.errors import NotConvergedError
from ebbline.operators.graph import connected_components, resolve_terminal_targets
from tests.support import create_df, collect_sorted_rows

EDGES_SCHEMA = "book int, customer1 string, customer2 string"


def make_complex_graph_edges() -> list[tuple]:
    rng = random.Random(3)
    chain = [f"chain {i}" for i in rng.sample(range(150), 150)]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [("~hub", f"leaf {i}") for i in range(200)]
    edges += [(f"ring {i}", f"ring {(i + 1) % 9}") for i in range(9)]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(90)]
    edges += [("alone", "alone"), (None, "leaf 1"), ("", "𝔘"), ("～", "𝔘"), *edges[::9]]
    rng.shuffle(edges)
    return [(1, *edge) for edge in edges] + [
        (2, "chain 7", "leaf 7"),
        (2, "leaf 7", "ring 7"),
    ]


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components = {}
    for book, src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = components.get((book, src), {src}) | components.get(
                (book, dst), {dst}
            )
            components.update({(book, name): merged for name in merged})
    return sorted((*vertex, min(component)) for vertex, component in components.items())


@pytest.mark.parametrize("edges_per_chunk", [1, 37, 1000])
def test_connected_components_match_reference(spark, scattered, edges_per_chunk):
    edges_df = create_df(spark, make_complex_graph_edges(), EDGES_SCHEMA).repartition(5)
    components_df = connected_components(
        edges_df, ["book"], max_passes=10, edges_per_chunk=edges_per_chunk
    )
    assert collect_sorted_rows(components_df) == reference_connected_components(
        make_complex_graph_edges()
    )


def test_connected_components_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        connected_components(
            create_df(spark, make_complex_graph_edges(), EDGES_SCHEMA),
            max_passes=2,
            edges_per_chunk=1,
        )


def test_terminal_targets_resolve_for_long_chains_but_not_cycles(spark):
    rng = random.Random(4)
    mapping = {f"long {i}": f"long {i + 1}" for i in range(130)}
    mapping |= {f"n{i}": f"n{rng.randrange(70)}" for i in range(60)}
    mapping |= {"self": "self", "to self": "self", "a": "b", "b": "a", "into": "a"}

    def resolve_expected_target(name):
        for hops in range(len(mapping) + 1):
            if mapping.get(name, name) == name:
                return name, hops
            name = mapping[name]
        return None

    paths = resolve_terminal_targets(
        create_df(spark, list(mapping.items()), "name string, target string")
    ).collect()
    assert len(paths) == len(mapping)
    for path in paths:
        assert (
            (path.target, path.hops) if path.ended else None
        ) == resolve_expected_target(path.name)

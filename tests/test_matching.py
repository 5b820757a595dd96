"""Tests for the matching rules, and for the similarity join against a brute-force comparison.

All company names are fictional.
"""

import random
from dataclasses import replace
from difflib import SequenceMatcher
from itertools import combinations, product
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor

from ebbline.operators import anchors, candidates, pairing, zones
from ebbline.operators.candidates import APPROXIMATE, HIGH_CONFIDENCE_SEARCH, EXHAUSTIVE
from ebbline.operators.graph import connected_components
from ebbline.operators.matching import (
    find_high_confidence_clusters,
    find_added_duplicates,
    find_duplicates,
    grade_pairs,
)
from ebbline.queries.names import duplicate_pairs, duplicate_pairs_approx
from ebbline.schemas import DUPLICATE_PAIRS
from tests.books import NAME_VARIANTS
from tests.support import (
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    get_sample_data_dir,
)

PAIR_SCHEMA = "customer1 string, customer2 string"


def create_names_df(spark, names):
    return create_df(spark, [(name,) for name in names], "customer string")


def brute_force_graded_pairs(spark, names):
    graded_df = grade_pairs(
        create_df(spark, list(combinations(sorted(names), 2)), PAIR_SCHEMA).repartition(
            8
        )
    )
    return graded_df.dropna(subset="confidence").select(*DUPLICATE_PAIRS.names)


def generate_similar_names(
    seed: int, alphabet: str, lengths: range, num_groups: int, chars_per_edit: int = 2
) -> set[str]:
    """Generate groups of random name variants, with about as many edits as a similarity threshold allows."""
    rng, names = random.Random(seed), set()
    for _ in range(num_groups):
        original = rng.choices(alphabet, k=rng.choice(lengths))
        for _ in range(6):
            chars = original.copy()
            for _ in range(rng.randrange(len(original) // chars_per_edit + 2)):
                position = rng.randrange(len(chars) + 1)
                inserted = rng.choices(alphabet, k=rng.randrange(2))
                chars[position : position + rng.randrange(2)] = inserted
            names.add(" ".join("".join(chars).split()))
    return names - {""}


def make_similarity_boundary_names() -> set[str]:
    """Build name pairs just above the similarity threshold that share as few n-grams as possible."""
    chars = [chr(0x4E00 + n) for n in range(4000)]
    names = set()
    for size in [*range(1, 40), 107, 108, 109, 127, 200]:
        shared = [chars.pop() for _ in range(size)]
        num_insertions = (6 * size - 1) // 7
        longer = [
            chars.pop() + char if n < num_insertions else char
            for n, char in enumerate(shared)
        ]
        names |= {"".join(shared), "".join(longer)}
    return names


NAME_SETS = {
    "few letters": generate_similar_names(1, "AB", range(1, 12), 40),
    "like the marks": generate_similar_names(5, "A^$", range(1, 12), 30),
    "many letters": generate_similar_names(
        2, "ABCDEFGHIJKLMNOPQRSTUVWXYZ .(1", range(3, 45), 50
    ),
    "other scripts": generate_similar_names(3, "İΣΩЖЯ商事𝔘ÉAI ", range(2, 25), 30),
    "long": generate_similar_names(
        4, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 ", range(55, 290, 9), 12
    ),
    "barely similar": make_similarity_boundary_names(),
    "companies": {" ".join(name.split()).upper() for name in NAME_VARIANTS},
}


def test_grading_rules(spark):
    location_reason = "Location suffix variation"
    parenthetical_reason = "Parenthetical addition"
    cases = [
        (
            "NORTHWIND TRADER",
            "NORTHWIND TRADERS",
            32 / 33,
            "HIGH",
            "One name contains the other",
        ),
        ("ACME", "ACME INC", 8 / 12, "HIGH", "Legal suffix variation only"),
        ("ACME CORP", "ACME INC", 12 / 17, "HIGH", "Legal suffix variation only"),
        (
            "CONTOSO PHARMA",
            "CONTOSO PHRAMA",
            26 / 28,
            "HIGH",
            "Very high similarity (0.93)",
        ),
        (
            "FABRIKAM SUPPLIES",
            "FABRIKAM SUPPLIES - 5 WEST",
            34 / 43,
            "MEDIUM",
            location_reason,
        ),
        (
            "TAILSPIN AVIATION",
            "TAILSPIN AVIATION (EAST)",
            34 / 41,
            "MEDIUM",
            parenthetical_reason,
        ),
        (
            "WOODGROVE BANK",
            "WOODGROVE BANKING CO",
            28 / 34,
            "MEDIUM",
            "High similarity (0.82)",
        ),
        ("ABCDEFGH", "ABCDEFGX", 0.875, "MEDIUM", "High similarity (0.88)"),
        ("LITWARE LABS", "LITWARE MEDIA", 18 / 25, "LOW", "Moderate similarity (0.72)"),
        ("ABCD", "ABCX", 0.75, "LOW", "Moderate similarity (0.75)"),
        ("ABCDEFGHIJ", "ABCDEFGXYZ", 0.7, None, None),
        ("ALPHA TECHNOLOGIES INC", "OMEGA TECHNOLOGIES INC", 36 / 44, None, None),
    ]
    graded_df = grade_pairs(create_df(spark, [case[:2] for case in cases], PAIR_SCHEMA))
    assert collect_sorted_rows(graded_df.select(*DUPLICATE_PAIRS.names)) == sorted(
        cases
    )


@pytest.mark.parametrize("kind", NAME_SETS)
def test_join_finds_every_pair(spark, kind):
    names = NAME_SETS[kind]
    expected = brute_force_graded_pairs(spark, names).toArrow()
    assert expected.num_rows > 10
    actual_df = find_duplicates(
        create_names_df(spark, names), search=replace(EXHAUSTIVE, tile_size=16)
    )
    assert_tables_equal(actual_df, expected)


def test_candidates_include_all_pairs_above_threshold_in_random_name_sets(spark):
    rng, rows, expected = random.Random(0), [], set()
    for set_id in range(300):
        alphabet = "".join(
            rng.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZ012 ^$İΣЖ商𝔘", rng.randint(2, 30))
        )
        names = sorted(
            generate_similar_names(
                set_id, alphabet, range(1, rng.choice([8, 30, 70])), 3
            )
        )
        rows += [(set_id, name) for name in names]
        for left, right in combinations(names, 2):
            if SequenceMatcher(None, left.lower(), right.lower()).ratio() > 0.7:
                expected.add((set_id, left, right))
    candidates_df = candidates.find_candidate_pairs(
        create_df(spark, rows, "book int, customer string"), by=["book"]
    )
    assert len(expected) > 3000
    assert expected <= {
        (set_id, *sorted(pair)) for set_id, *pair in candidates_df.distinct().collect()
    }


def test_very_long_names_yield_each_candidate_pair_at_most_twice(spark):
    alphabet = "".join(map(chr, range(0x4E00, 0x4E80))) + " " * 40
    names = generate_similar_names(6, alphabet, range(2000, 3000), 3)
    grouped_pairs = candidates.find_candidate_pairs(
        create_names_df(spark, names)
    ).groupBy("customer", "counterpart")
    assert grouped_pairs.count().agg(F.max("count")).first()[0] <= 2
    expected = brute_force_graded_pairs(spark, names).toArrow()
    assert expected.num_rows > 10
    assert_tables_equal(find_duplicates(create_names_df(spark, names)), expected)


def test_incremental_matching_adds_exactly_the_missing_pairs(spark):
    names = sorted(NAME_SETS["many letters"] | NAME_SETS["companies"])
    existing_df = create_names_df(spark, names[::2])
    added_df = create_names_df(spark, names[1::2])
    incremental_df = find_duplicates(existing_df).union(
        find_added_duplicates(added_df, existing_df)
    )
    assert_tables_equal(incremental_df, brute_force_graded_pairs(spark, names))


def test_skewed_ngram_key_is_split_into_small_tiles(spark):
    names_df = pairing.union_name_sides(
        create_names_df(spark, [f"STORE {n}" for n in range(600)]), None, ()
    )
    join_ngrams_df = anchors._select_join_ngrams(
        anchors._extract_ngrams(names_df, 2), (), rarest=8
    )
    assert join_ngrams_df.agg(F.max("uses")).first()[0] == 600
    for side_df in pairing.build_tiled_join_sides(
        join_ngrams_df, among_names=True, size=50
    ):
        tile_sizes_df = side_df.groupBy("anchor", "tile_row", "tile_column").count()
        assert tile_sizes_df.agg(F.max("count")).first()[0] < 100


def test_approximate_search_has_high_recall_on_strong_matches(spark):
    data_dir = get_sample_data_dir("sf0.1")
    exact = grade_pairs(
        duplicate_pairs(spark, data_dir).select("customer1", "customer2")
    ).collect()
    approximate = collect_sorted_rows(duplicate_pairs_approx(spark, data_dir))

    def as_tuples(rows):
        return {tuple(row[name] for name in DUPLICATE_PAIRS.names) for row in rows}

    assert len(approximate) == len(set(approximate)) and set(approximate) <= as_tuples(
        exact
    )
    for max_miss_rate, pairs in [
        (0.00, [row for row in exact if row.reason == "Legal suffix variation only"]),
        (0.05, [row for row in exact if row.confidence == "HIGH"]),
        (0.15, [row for row in exact if row.distinctive_similarity > 0.8]),
    ]:
        assert pairs and len(as_tuples(pairs) - set(approximate)) <= ceil(
            max_miss_rate * len(pairs)
        )


def test_approximate_search_finds_numbered_branches(spark):
    names_df = create_names_df(
        spark, [f"HARBOUR BAKERY STORE {number}" for number in range(1, 9000, 61)]
    )
    exact = set(
        collect_sorted_rows(find_duplicates(names_df).filter("confidence = 'HIGH'"))
    )
    approximate = set(
        collect_sorted_rows(find_duplicates(names_df, search=APPROXIMATE))
    )
    assert len(exact) > 1000 and len(exact - approximate) <= 0.05 * len(exact)


def test_approximate_search_yields_unique_candidate_pairs(spark):
    names_df = create_names_df(
        spark, [f"HARBOUR BAKERY STORE {number}" for number in range(200)]
    )
    approximate, exhaustive = (
        collect_sorted_rows(
            candidates.find_candidate_pairs(
                names_df, search=replace(search, tile_size=64)
            )
        )
        for search in (APPROXIMATE, EXHAUSTIVE)
    )
    assert len(approximate) == len(set(map(frozenset, approximate)))
    assert len(exhaustive) == len(set(map(frozenset, exhaustive))) == 200 * 199 // 2


def test_zones_prune_only_pairs_excluded_by_length_and_position(spark):
    positions = [
        (length, offset)
        for length in [*range(1, 30), 109, 200]
        for offset in range(length + 1)
    ]
    positions_df = create_df(spark, positions, "length int, head int")
    positions_df = positions_df.withColumn(
        "zone", zones.zone(col("length"), col("head"))
    )
    zone_pairs_df = spark.range(zones.NUM_ZONES**2).select(
        floor(col("id") / zones.NUM_ZONES).alias("one"),
        (col("id") % zones.NUM_ZONES).alias("other"),
    )
    compatible_zones = set(
        collect_sorted_rows(
            zone_pairs_df.filter(zones.can_be_similar(col("one"), col("other"), 70))
        )
    )
    assert len(compatible_zones) < zones.NUM_ZONES**2 / 3
    positions = collect_sorted_rows(positions_df)
    for (left_len, left_offset, left_zone), (
        right_len,
        right_offset,
        right_zone,
    ) in product(positions, repeat=2):
        max_matched = min(left_offset, right_offset) + min(
            left_len - left_offset, right_len - right_offset
        )
        assert (
            left_zone,
            right_zone,
        ) in compatible_zones or 200 * max_matched <= 70 * (left_len + right_len)


def test_zone_pruning_preserves_all_pairs(spark):
    names_df = create_names_df(spark, NAME_SETS["few letters"])
    zoned, unzoned = (
        replace(APPROXIMATE, anchor_width=2, tile_size=size) for size in (3, 10**6)
    )
    assert_tables_equal(
        find_duplicates(names_df, search=zoned),
        find_duplicates(names_df, search=unzoned),
    )


def test_small_tiles_preserve_all_pairs_in_self_and_incremental_joins(spark):
    names = sorted(NAME_SETS["few letters"])
    search = replace(EXHAUSTIVE, tile_size=3)
    existing_df = create_names_df(spark, names[::2])
    added_df = create_names_df(spark, names[1::2])
    actual_df = find_duplicates(existing_df, (), search).union(
        find_added_duplicates(added_df, existing_df, (), search)
    )
    assert_tables_equal(actual_df, brute_force_graded_pairs(spark, names))


def test_tiles_are_bounded_and_yield_unique_pairs_pruned_by_length(spark):
    names = NAME_SETS["many letters"] | {
        f"STORE {number}" for number in range(1000, 1300)
    }
    names_df = pairing.union_name_sides(create_names_df(spark, names), None, ())
    tiles = replace(EXHAUSTIVE, tile_size=20).tiles(names_df, True, ()).collect()
    pairs = [
        frozenset(pair)
        for tile in tiles
        for pair in (
            product(tile.ones, tile.others)
            if tile.others
            else combinations(tile.ones, 2)
        )
    ]
    assert len(pairs) == len(set(pairs)) < 0.8 * len(names) * (len(names) - 1) / 2
    assert max(len(tile.ones) for tile in tiles) <= 40


def make_confidence_boundary_names() -> set[str]:
    """Build name pairs on either side of both HIGH thresholds, using a different character per edit."""
    rng, names = random.Random(8), set()
    for size in [*range(1, 66), 90, 199, 230]:
        shared = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=size))
        for num_insertions in ((6 * size - 1) // 17, (6 * size - 1) // 17 + 1):
            prefix_len = rng.randrange(num_insertions + 1)
            names |= {
                shared,
                "7" * prefix_len + shared + "8" * (num_insertions - prefix_len),
            }
        for num_insertions in ((2 * size - 1) // 9, (2 * size - 1) // 9 + 1):
            chars = list(shared)
            for i in range(num_insertions):
                chars.insert(rng.randrange(len(chars) + 1), "EAOIRNTSLCUDM"[i % 13])
            names.add("".join(chars))
    return names


HIGH_CONFIDENCE_NAME_SETS = {
    "barely": make_confidence_boundary_names(),
    "companies": NAME_SETS["companies"],
    "few letters": generate_similar_names(9, "AB", range(1, 30), 30, 8),
    "many letters": generate_similar_names(
        10, "ABCDEFGHIJKLMNOPQRSTUVWXYZ .(1\0\1", range(3, 75), 60, 6
    ),
    "other scripts": generate_similar_names(11, "İΣΩЖЯ商事𝔘ÉAI ", range(2, 45), 40, 6),
    "stores": {f"HARBOUR BAKERY STORE {number}" for number in range(1, 9000, 91)},
}


@pytest.fixture(scope="module")
def high_pairs(spark):
    """Grade all pairs within each of `HIGH_CONFIDENCE_NAME_SETS` and return those graded HIGH."""
    name_sets = HIGH_CONFIDENCE_NAME_SETS.items()
    rows = [
        (set_id, *pair)
        for set_id, names in name_sets
        for pair in combinations(sorted(names), 2)
    ]
    graded_df = grade_pairs(
        create_df(spark, rows, f"book string, {PAIR_SCHEMA}").repartition(8)
    )
    return (
        graded_df.filter("confidence = 'HIGH'")
        .select("book", *DUPLICATE_PAIRS.names)
        .toArrow()
    )


@pytest.fixture
def booked_names(spark):
    rows = [
        (set_id, name)
        for set_id, names in HIGH_CONFIDENCE_NAME_SETS.items()
        for name in names
    ]
    return create_df(spark, rows, "book string, customer string")


@pytest.mark.parametrize(
    "index",
    [HIGH_CONFIDENCE_SEARCH, replace(HIGH_CONFIDENCE_SEARCH, intact=3, tile_size=8)],
    ids=str,
)
def test_index_finds_exactly_the_high_confidence_pairs(booked_names, high_pairs, index):
    assert set(high_pairs["book"].to_pylist()) == set(HIGH_CONFIDENCE_NAME_SETS)
    assert_tables_equal(find_duplicates(booked_names, ["book"], index), high_pairs)


def test_index_finds_high_confidence_pairs_for_added_names(booked_names, high_pairs):
    existing_df, added_df = (
        booked_names.filter(crc32("customer") % 2 == bucket) for bucket in (0, 1)
    )
    index = replace(HIGH_CONFIDENCE_SEARCH, tile_size=16)
    group_cols = ["book"]
    actual_df = find_duplicates(existing_df, group_cols, index).union(
        find_added_duplicates(added_df, existing_df, group_cols, index)
    )
    assert_tables_equal(actual_df, high_pairs)


def test_index_clusters_match_brute_force_clusters(spark, booked_names, high_pairs):
    expected_df = connected_components(spark.createDataFrame(high_pairs), ["book"])
    assert_tables_equal(
        find_high_confidence_clusters(booked_names, ["book"]), expected_df
    )


def test_index_prunes_names_sharing_only_a_long_suffix_and_yields_unique_pairs(spark):
    rng = random.Random(12)
    stems = ["".join(rng.choices("ABCDEFGHIKLMNOPRSTUV", k=16)) for _ in range(1000)]
    names_df = pairing.union_name_sides(
        create_names_df(spark, [f"{stem} LIMITED" for stem in stems]), None, ()
    )
    for intact, max_fraction in [(2, 0.15), (3, 0.02)]:
        assert (
            replace(HIGH_CONFIDENCE_SEARCH, intact=intact).comparisons(names_df)
            < max_fraction * 1000 * 999 / 2
        )
    stores_df = create_names_df(spark, HIGH_CONFIDENCE_NAME_SETS["stores"])
    pairs = collect_sorted_rows(
        candidates.find_candidate_pairs(stores_df, search=HIGH_CONFIDENCE_SEARCH)
    )
    assert len(pairs) == len(set(map(frozenset, pairs))) > 1000

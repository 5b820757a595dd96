import itertools
import random

import numpy as np

from ebbline.llm.crowds import (
    GUEST_LABEL,
    find_skewed_groups,
    compute_partner_limits,
    select_boundary_rows,
    prune_members,
)
from ebbline.llm.tiles import build_cross_label_tiles
from ebbline.session import materialize
from tests.support import create_df, collect_sorted_rows

MEMBERS_SCHEMA = "group long, node long, label long, weight long"


def prune_bucket(spark, sets, labels):
    members = create_df(
        spark,
        [(0, node, label, 1) for node, label in enumerate(labels)],
        MEMBERS_SCHEMA,
    )
    elements = [
        (node, labels[node], element)
        for node, element_set in enumerate(sets)
        for element in element_set
    ]
    elements = create_df(spark, elements, "node long, label long, element long")
    sizes = create_df(spark, list(enumerate(map(len, sets))), "node long, size long")
    limits = compute_partner_limits(sizes, elements, 80)
    return materialize(
        prune_members(members.join(find_skewed_groups(members, 0), "group"), limits)
    )


def pages(count):
    """Return sets with a Jaccard similarity of 72% to each other and 84% to their shared template."""
    return [
        {*range(36), *range(100 + 7 * page, 107 + 7 * page)} for page in range(count)
    ]


def test_pruning_preserves_all_similar_pairs(spark, scattered):
    rng = random.Random(0)
    sets = [
        {
            *range(rng.randrange(30, 41)),
            *rng.sample(range(100, 9000), rng.randrange(14)),
        }
        for _ in range(200)
    ]
    sets += [set(range(-40, 0)), set(range(-50, 0))]
    labels = [rng.choice([0, node, node // 2]) for node in range(200)] + [200, 201]
    retained = {
        node: label
        for _, node, label, _ in collect_sorted_rows(prune_bucket(spark, sets, labels))
    }
    similar_pairs = [
        (i, j)
        for i, j in itertools.combinations(range(len(sets)), 2)
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
        and labels[i] != labels[j]
    ]
    assert (200, 201) in similar_pairs and all(
        retained[i] != retained[j] for i, j in similar_pairs
    )
    assert len(retained) < len(sets) and GUEST_LABEL in retained.values()


def test_prunes_pages_that_share_only_a_template(spark):
    assert prune_bucket(spark, pages(300), range(300)).isEmpty()


def test_page_to_template_comparisons_scale_linearly(spark):
    def count_tile_rows(page_count):
        members = prune_bucket(
            spark, [set(range(36)), *pages(page_count)], range(page_count + 1)
        )
        return build_cross_label_tiles(members, 10).count()

    assert 400 < count_tile_rows(400) <= 2.1 * count_tile_rows(200)


def test_single_label_bucket_is_not_skewed(spark):
    rows = [(group, node, node * group, 1) for group in (0, 1) for node in range(20)]
    assert collect_sorted_rows(
        find_skewed_groups(create_df(spark, rows, MEMBERS_SCHEMA), 10)
    ) == [(1, 19)]


def test_two_boundary_rows_per_shared_element_preserve_partner_limits(spark):
    sets = [{*page, -1 - node // 5} for node, page in enumerate(pages(100))]
    rows = [
        (node, node // 10, element)
        for node, element_set in enumerate(sets)
        for element in element_set
    ]
    boundary_rows = np.column_stack(select_boundary_rows(*np.array(rows).T)).tolist()
    assert len(boundary_rows) == 2 * (36 + 20) + 7 * 100
    sizes = create_df(spark, list(enumerate(map(len, sets))), "node long, size long")
    full_limits, boundary_limits = (
        collect_sorted_rows(
            compute_partner_limits(
                sizes,
                create_df(spark, input_rows, "node long, label long, element long"),
                80,
            )
        )
        for input_rows in (rows, boundary_rows)
    )
    assert boundary_limits == full_limits

"""Rule-based fuzzy matching of customer names, with a confidence level and reason per match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    greatest,
    least,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from ebbline.functions.arrays import evaluate_once
from ebbline.functions.classes import rank_by_order
from ebbline.functions.names import distinctive_name, legal_stem, normalize_name
from ebbline.functions.similarity import similarity
from ebbline.operators.candidates import (
    HIGH_CONFIDENCE_SEARCH,
    EXHAUSTIVE,
    SearchStrategy,
    find_candidate_pairs,
)
from ebbline.operators.graph import connected_components
from ebbline.operators.joins import lookup_join
from ebbline.operators.pairing import SIMILARITY_FLOOR_PCT
from ebbline.operators.segments import CONTAINED_PCT, VERY_SIMILAR_PCT, SegmentIndex
from ebbline.schemas import DUPLICATE_PAIRS
from ebbline.session import materialize

HIGH, MEDIUM, LOW = CONFIDENCES = ["HIGH", "MEDIUM", "LOW"]

# Increment this whenever the rules change, so that stored matches are recomputed.
RULES_VERSION = 1

# Similarity scores that a match must exceed. Tuples are (full name, distinctive part).
CONTAINMENT_THRESHOLD = CONTAINED_PCT / 100
VERY_SIMILAR_THRESHOLDS = (VERY_SIMILAR_PCT / 100, 0.60)
SIMILAR_THRESHOLDS = (0.75, 0.50)
FAIRLY_SIMILAR_THRESHOLDS = (SIMILARITY_FLOOR_PCT / 100, 0.50)

# Matches a branch address at the end of a lowercase name, such as " - 12 king st."
ADDRESS_SUFFIX_PATTERN = r" - \p{Nd}+ .*(st|street|ave|avenue|rd|road)\.?\z"


def ordered_pair_columns(left: Column | str, right: Column | str) -> dict[str, Column]:
    """Sort two non-null names into ``customer1`` and ``customer2``. Scores depend on this order."""
    return {"customer1": least(left, right), "customer2": greatest(left, right)}


def grade_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``similarity``, plus the ``confidence`` and ``reason`` of the first matching rule, if any.

    ``pairs`` must hold normalized, non-empty names ordered by `ordered_pair_columns`. Also adds
    ``distinctive_similarity``, the score of the names' distinctive parts, which prevents false
    positives such as "Alpha Technologies Inc" matching "Omega Technologies Inc".
    """
    left = lower("customer1")
    right = lower("customer2")
    score = col("similarity")

    def exceeds(thresholds: tuple[float, float]) -> Column:
        return (score > thresholds[0]) & (col("distinctive_similarity") > thresholds[1])

    def format_reason(label: str) -> Column:
        return concat(lit(f"{label} ("), format_number(score, 2), lit(")"))

    medium_reason = (
        when(
            left.rlike(ADDRESS_SUFFIX_PATTERN) | right.rlike(ADDRESS_SUFFIX_PATTERN),
            "Location suffix variation",
        )
        .when(left.contains("(") | right.contains("("), "Parenthetical addition")
        .otherwise(format_reason("High similarity"))
    )
    is_substring_match = (score > CONTAINMENT_THRESHOLD) & (
        left.contains(right) | right.contains(left)
    )
    rules = [
        (is_substring_match, HIGH, "One name contains the other"),
        (
            legal_stem("customer1") == legal_stem("customer2"),
            HIGH,
            "Legal suffix variation only",
        ),
        (exceeds(VERY_SIMILAR_THRESHOLDS), HIGH, format_reason("Very high similarity")),
        (exceeds(SIMILAR_THRESHOLDS), MEDIUM, medium_reason),
        (exceeds(FAIRLY_SIMILAR_THRESHOLDS), LOW, format_reason("Moderate similarity")),
    ]
    rule_results = [
        when(
            condition,
            struct(lit(confidence).alias("confidence"), lit(reason).alias("reason")),
        )
        for condition, confidence, reason in rules
    ]
    name_cols = ["customer1", "customer2"]
    scores = {
        "similarity": similarity(*name_cols),
        "distinctive_similarity": similarity(*map(distinctive_name, name_cols)),
    }
    graded = pairs.withColumns(scores).withColumn(
        "verdict", evaluate_once(coalesce(*rule_results))
    )
    return graded.select(*pairs.columns, *scores, "verdict.*")


def find_duplicates(
    names: DataFrame, by: Sequence[str] = (), search: SearchStrategy = EXHAUSTIVE
) -> DataFrame:
    """Return the unique pairs of ``names`` that match a rule, with similarity, confidence and reason.

    ``names`` holds distinct normalized names in ``customer`` and is scanned several times. With
    `HIGH_CONFIDENCE_SEARCH`, only HIGH pairs are returned.
    """
    return _filter_duplicate_pairs(
        _generate_candidates(names, by=by, search=search), by, search
    )


def find_high_confidence_clusters(
    names: DataFrame,
    by: Sequence[str] = (),
    index: SegmentIndex = HIGH_CONFIDENCE_SEARCH,
) -> DataFrame:
    """Return the `connected_components` of the HIGH pairs of `find_duplicates`, skipping the rest.

    Pairs are graded and collapsed in the task that generates them, so a dense cluster, such as a
    retail chain's numbered stores that all match one another, is never shuffled pair by pair.
    """
    pairs = _order_pair_names(_generate_candidates(names, by=by, search=index), by)
    return connected_components(
        grade_pairs(pairs).filter(col("confidence") == HIGH), by
    )


def find_added_duplicates(
    added: DataFrame,
    seen: DataFrame,
    by: Sequence[str] = (),
    search: SearchStrategy = EXHAUSTIVE,
) -> DataFrame:
    """Find duplicate pairs within the ``added`` names and between them and the ``seen`` names."""
    return _filter_duplicate_pairs(
        _generate_candidates(added, seen, by=by, search=search), by, search
    )


def update_duplicates(
    names: DataFrame,
    previous_names: DataFrame,
    previous_pairs: DataFrame,
    by: Sequence[str] = (),
    search: SearchStrategy = EXHAUSTIVE,
) -> DataFrame:
    """Run `find_duplicates` incrementally, reusing the pairs it found for ``previous_names``.

    A pair's result depends only on its two names, so only new names need to be matched.
    """
    join_keys = [*by, "customer"]
    names = names.select(*join_keys)
    retained_pairs = previous_pairs
    for name_col in ("customer1", "customer2"):
        retained_pairs = lookup_join(
            retained_pairs,
            names.withColumnRenamed("customer", name_col),
            [*by, name_col],
            "left_semi",
        )
    retained_pairs = retained_pairs.select(*by, *DUPLICATE_PAIRS.names)
    added = materialize(names.join(previous_names, join_keys, "left_anti"))
    if added.isEmpty():
        return retained_pairs
    seen = materialize(names.join(added, join_keys, "left_anti"))
    return retained_pairs.union(find_added_duplicates(added, seen, by, search))


def find_best_known_matches(names: DataFrame, mapping: DataFrame) -> DataFrame:
    """For each of ``names`` missing from ``mapping``, find the best match among the mapped names."""
    known_entries = materialize(
        mapping.select(
            normalize_name("customer_normalized").alias("counterpart"),
            col("customer_normalized").alias("best_match"),
            col("customer_master").alias("proposed_master"),
        )
    )
    mapped_names = known_entries.select(col("best_match").alias("customer"))
    new_names = materialize(
        names.select("customer").join(mapped_names, "customer", "left_anti")
    )
    reference_names = materialize(
        known_entries.select(col("counterpart").alias("customer")).distinct()
    )
    candidates = _generate_candidates(
        new_names, reference_names, among_names=False
    ).distinct()
    pairs = candidates.withColumns(ordered_pair_columns("customer", "counterpart"))
    matches = grade_pairs(pairs).dropna(subset="confidence")
    proposal = struct("best_match", "confidence", "similarity", "proposed_master")
    sort_key = struct(
        rank_by_order("confidence", CONFIDENCES), -col("similarity"), "best_match"
    )
    best_matches = (
        lookup_join(matches, known_entries, ["counterpart"])
        .groupBy("customer")
        .agg(min_by(proposal, sort_key).alias("best"))
    )
    return new_names.join(best_matches, "customer", "left").select("customer", "best.*")


def _generate_candidates(
    names: DataFrame,
    other_names: DataFrame | None = None,
    among_names: bool = True,
    by: Sequence[str] = (),
    search: SearchStrategy = EXHAUSTIVE,
) -> DataFrame:
    """Generate every (customer, counterpart) pair that could match a rule.

    Arguments are as for `find_candidate_pairs`. Only the legal suffix rule has no minimum
    similarity, so it needs a separate join. That join stays small for every stem, because legal
    suffixes have a fixed number of combinations.
    """
    names = names.filter(col("customer") != "")
    stem = legal_stem("customer").alias("stem")
    pairs = find_candidate_pairs(names, other_names, among_names, by, search)
    for side in (names if among_names else None, other_names):
        if side is not None:
            counterparts = side.select(*by, col("customer").alias("counterpart"), stem)
            stem_matches = names.select(*by, "customer", stem).join(
                counterparts, [*by, "stem"]
            )
            pairs = pairs.unionByName(stem_matches.drop("stem"))
    return pairs


def _order_pair_names(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    non_self_pairs = candidates.filter(col("customer") != col("counterpart"))
    ordered = non_self_pairs.withColumns(
        ordered_pair_columns("customer", "counterpart")
    )
    return ordered.select(*by, "customer1", "customer2")


def _filter_duplicate_pairs(
    candidates: DataFrame, by: Sequence[str], search: SearchStrategy
) -> DataFrame:
    accepted_confidences = [HIGH] if isinstance(search, SegmentIndex) else CONFIDENCES
    graded = grade_pairs(_order_pair_names(candidates, by).distinct())
    return graded.filter(col("confidence").isin(accepted_confidences)).select(
        *by, *DUPLICATE_PAIRS.names
    )

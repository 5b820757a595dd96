"""Predict whether candidate name pairs refer to the same customer, trained on reviewed pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    pmod,
    regexp_replace,
    size,
    split,
    when,
)

from ebbline.functions.names import distinctive_name, legal_stem
from ebbline.functions.similarity import similarity
from ebbline.models import fitting
from ebbline.operators.links import normalize_linked_pairs
from ebbline.plans.outputs import Outputs
from ebbline.session import materialize
from ebbline.sources.versions import Version

SCORED_LINKS = "links"
LABEL_COLUMN = "same_customer"
PROBABILITY = "match_probability"
# One in this many labelled links is held out as the test set.
TEST_SPLIT_MODULUS = 5


def _features() -> dict[str, Column]:
    """Build features from the two names only; ``words1`` and ``words2`` are their distinctive words."""
    left_name = col("customer1")
    right_name = col("customer2")
    words = [col("words1"), col("words2")]

    def word_edit_distance(index: int) -> Column:
        word_pair = [coalesce(get(side, index), lit("")) for side in words]
        return levenshtein(*word_pair) / greatest(*map(length, word_pair), lit(1))

    unmatched_counts = [size(array_except(*sides)) for sides in (words, words[::-1])]
    digits = [regexp_replace(name, r"\D+", "") for name in (left_name, right_name)]
    return {
        "similarity": similarity(left_name, right_name),
        "distinctive_similarity": similarity(
            *[array_join(side, " ") for side in words]
        ),
        "same_legal_stem": legal_stem(left_name) == legal_stem(right_name),
        "one_contains_other": left_name.contains(right_name)
        | right_name.contains(left_name),
        "first_word_distance": word_edit_distance(0),
        "second_word_distance": word_edit_distance(1),
        "words_replaced": log1p(least(*unmatched_counts)),
        "words_added": log1p(F.abs(unmatched_counts[0] - unmatched_counts[1])),
        "numbers_differ": digits[0] != digits[1],
    }


def publish_match_model(links_df: DataFrame, outputs: Outputs) -> Version:
    """Train and publish the model, each link's ``role`` and match probability, and test metrics."""
    role = (
        when(isnull(LABEL_COLUMN), "unreviewed")
        .when(pmod("link_id", TEST_SPLIT_MODULUS) == 0, "test")
        .otherwise("train")
    )
    features = _features()
    word_cols = {
        f"words{side}": split(distinctive_name(f"customer{side}"), " ") for side in "12"
    }
    examples_df = materialize(
        normalize_linked_pairs(links_df)
        .withColumns(word_cols)
        .withColumns(
            {"role": role, "features": fitting.feature_vector(features.values())}
        )
        .select("link_id", "role", LABEL_COLUMN, "features")
    )
    model = fitting.fit_classifier(
        examples_df.filter("role = 'train'"), LABEL_COLUMN, len(features)
    )
    scored_df = fitting.with_probability(model, examples_df, PROBABILITY).drop(
        "features"
    )
    with outputs.match_model.publishing(features=list(features)) as version:
        model.save(version.path_of(fitting.MODEL))
        version.write(SCORED_LINKS, scored_df)
        test_df = version.read(SCORED_LINKS).filter("role = 'test'")
        version.write(
            fitting.QUALITY,
            fitting.evaluate_classifier(test_df, PROBABILITY, LABEL_COLUMN),
        )
    return version

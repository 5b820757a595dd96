"""Ratcliff/Obershelp string similarity, for which Spark has no built-in function."""

from collections.abc import Callable
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf
from pyspark.sql.types import DoubleType

from ebbline.functions.alignment import (
    WORD_BITS,
    EncodedTexts,
    count_matching_chars,
    lcs_upper_bounds,
)

# Second-text length at which difflib's autojunk stops frequent characters from starting a match.
LONG_TEXT_THRESHOLD = 200


def similarity(first: Column | str, second: Column | str) -> Column:
    """Return case-insensitive similarity from 0 to 1; null if either is null. Not symmetric."""
    return _score_lowercase(_batch_ratios, first, second)


def similarity_upper_bound(first: Column | str, second: Column | str) -> Column:
    """Return a cheap upper bound on the `similarity` of two non-empty texts, in either order."""
    return _score_lowercase(_batch_ratio_bounds, first, second)


def _score_lowercase(
    score_fn: Callable, first: Column | str, second: Column | str
) -> Column:
    # The UDF is deterministic; the flag only stops Catalyst from re-evaluating it for each filter.
    score_udf = pandas_udf(score_fn, DoubleType()).asNondeterministic()
    return score_udf(lower(first), lower(second))


def ratio(first: str, second: str) -> float:
    """Return the ``difflib`` similarity ratio for a single pair of texts of any length."""
    if len(second) >= LONG_TEXT_THRESHOLD:
        return SequenceMatcher(None, first, second).ratio()
    if first == second:
        return 1.0
    return 2.0 * _count_matches_by_search(first, second) / (len(first) + len(second))


def _count_matches_by_search(first: str, second: str) -> int:
    """Count the characters in the earliest longest common substring, then recurse on both sides."""
    start = size = offset = 0
    while offset + size < len(first):
        if first[offset : offset + size + 1] in second:
            start, size = offset, size + 1
        else:
            offset += 1
    if size == 0:
        return 0
    second_start = second.find(first[start : start + size])
    left_matches = _count_matches_by_search(first[:start], second[:second_start])
    right_matches = _count_matches_by_search(
        first[start + size :], second[second_start + size :]
    )
    return left_matches + size + right_matches


def _batch_ratios(firsts: pd.Series, seconds: pd.Series) -> pd.Series:
    """Vectorized `ratio`. The few pairs too long for a machine word are scored one at a time."""
    non_null_idx = np.flatnonzero(firsts.notna() & seconds.notna())
    first_texts = firsts.to_numpy()[non_null_idx]
    second_texts = seconds.to_numpy()[non_null_idx]
    texts = EncodedTexts([*first_texts, *second_texts])
    ratios = np.full(len(firsts), np.nan)
    lengths = texts.lengths.reshape(2, -1)
    vectorizable = (
        (lengths[1] > 0)
        & (lengths[1] <= WORD_BITS)
        & (lengths[0] < LONG_TEXT_THRESHOLD)
    )
    pair_idx = np.flatnonzero(vectorizable)
    match_counts = count_matching_chars(texts, pair_idx, pair_idx + len(non_null_idx))
    ratios[non_null_idx[vectorizable]] = (
        2.0 * match_counts / lengths.sum(axis=0)[vectorizable]
    )
    ratios[non_null_idx[~vectorizable]] = list(
        map(ratio, first_texts[~vectorizable], second_texts[~vectorizable])
    )
    return pd.Series(ratios)


def _batch_ratio_bounds(firsts: pd.Series, seconds: pd.Series) -> pd.Series:
    """Return an upper bound on each pair's ratio, based on its longest common subsequence."""
    texts = EncodedTexts([*firsts.to_numpy(), *seconds.to_numpy()])
    pair_idx = np.arange(len(firsts))
    lcs_bounds = lcs_upper_bounds(texts, pair_idx, pair_idx + len(pair_idx))
    return pd.Series(2.0 * lcs_bounds / texts.lengths.reshape(2, -1).sum(axis=0))

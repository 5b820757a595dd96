"""All maximal periodic runs in sequences of integers, by seeding and extending diagonals.

A run of period ``q`` agrees with itself at the lag ``q`` over all but ``q`` of its items. The least
such overlap of any run that counts is the width of a *seed*: every run holds two equal grams of
that width, a period apart. So the grams are indexed, the pairs of equal ones within a sequence are
enumerated, and each is extended both ways along its diagonal. A table holds for every lag how far
it has been covered, so no stretch is extended twice.

A long period has many seeds in a row, and one is enough. A pair is therefore enumerated only at
places that are multiples of a power of two which grows with its lag. That loses no run, and leaves
``n log n`` pairs even if all ``n`` items are equal. This runs inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import GOLDEN_GAMMA, slice_by_weight, ranges, scramble

_PAIRS_PER_BATCH = 2**12


@dataclass(frozen=True)
class RunRule:
    """A run counts from ``min_length`` items and ``min_copies`` of its smallest period."""

    min_length: int = 24
    min_copies: int = 3

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.min_copies < 2:
            raise InvalidInputError(
                "A run needs at least two items and two copies of its period"
            )

    def shortest(self, period: int) -> int:
        """The least length of a run with this ``period``."""
        return max(self.min_length, self.min_copies * period)

    @property
    def seed_width(self) -> int:
        """The overlap with itself that every run is sure to have."""
        return min(
            self.shortest(period) - period for period in range(1, self.min_length)
        )


def find_periodic_runs(
    items: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> np.ndarray:
    """The rows (start, length, period) of all runs, by start and then period.

    The sequences lie end to end in ``items``, at these ``offsets``; starts count through them all.
    """
    items, size, width = items.astype(np.uint32), len(items), rule.seed_width
    forwards = items.tobytes()
    backwards = items[::-1].tobytes()
    covered = np.zeros(np.diff(offsets).max(initial=0) + 1, np.int64)
    runs = []
    for places, lags in _find_seeds(items, offsets, rule):
        is_open = places >= covered[lags]
        places, lags = places[is_open], lags[is_open]
        after = np.searchsorted(offsets, places, "right")
        seeds = np.column_stack([places, lags, offsets[after - 1], offsets[after]])
        for place, lag, first, last in seeds.tolist():
            if place < covered[lag]:
                continue
            ahead = _match_length(forwards, place, lag, last - place - lag)
            if ahead < width:
                continue
            start = place - _match_length(
                backwards, size - place - lag, lag, place - first
            )
            end = place + ahead + lag
            covered[lag] = end - lag
            if end - start >= rule.shortest(lag):
                runs.append((start, end - start, lag))
                # The smallest period is always seeded first; its multiples give the same stretch.
                multiples = np.arange(2 * lag, end - place, lag)
                covered[multiples] = end - multiples
    return np.array(sorted(runs, key=lambda run: run[::2]), np.int64).reshape(-1, 3)


def _find_seeds(
    items: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags at which a gram's hash recurs in its sequence, by place and then lag."""
    width, lengths = rule.seed_width, np.diff(offsets)
    hashes = _ngram_hashes(items, width)
    # The index is one sorted array, with a gram's hash in the high bits and its place in the low.
    place_bits = np.uint64(len(items).bit_length())
    index = np.sort(
        hashes >> place_bits << place_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    entries = np.flatnonzero(
        np.diff(index) <= lengths.max(initial=0) // rule.min_copies
    )
    places = (index[entries] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(
        np.int64
    )
    by_place = np.argsort(places)
    entries, places = entries[by_place], places[by_place]

    # A run has (copies - 1) * lag - width + 1 seeds in a row. If they are at least twice the power
    # of two in this place's number, one of them has a rounder number and sees to that lag.
    roundness = (places + 1) & -(places + 1)
    owners = np.searchsorted(offsets, places, "right") - 1
    room = np.minimum(
        lengths[owners] // rule.min_copies, offsets[owners + 1] - width - places
    )
    reach = np.minimum((2 * roundness + width - 2) // (rule.min_copies - 1), room).clip(
        0
    )
    counts = (
        np.searchsorted(index, index[entries] + reach.astype(np.uint64), "right")
        - entries
        - 1
    )
    entries, places, counts = (
        values[counts > 0] for values in (entries, places, counts)
    )
    for part in slice_by_weight(counts, _PAIRS_PER_BATCH):
        partners = index[ranges(entries[part] + 1, counts[part])]
        lags = partners - np.repeat(index[entries[part]], counts[part])
        yield np.repeat(places[part], counts[part]), lags.astype(np.int64)


def _ngram_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive items, by doubling. A collision only costs time."""
    hashes = scramble(items.astype(np.uint64) + GOLDEN_GAMMA)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        factor = np.uint64(pow(int(GOLDEN_GAMMA), step, 2**64))
        hashes = hashes[:-step] * factor + hashes[step:]
        covered = covered + step
    return hashes


def _match_length(items: bytes, place: int, lag: int, most: int) -> int:
    """For how many four-byte ``items`` from ``place`` on, ``most`` at most, the lag holds."""
    agreed, step = 0, 64
    while agreed < most:
        start = 4 * (place + agreed)
        end = 4 * (place + min(agreed + step, most))
        one = items[start:end]
        other = items[start + 4 * lag : end + 4 * lag]
        if one != other:
            return agreed + int(
                np.argmax(np.frombuffer(one, "u4") != np.frombuffer(other, "u4"))
            )
        agreed, step = agreed + step, 2 * step
    return most

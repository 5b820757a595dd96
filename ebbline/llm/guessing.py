"""Password strength estimation by minimum-cost segmentation into patterns that attackers try.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation", 2016. Costs are in bits (log2
of the number of guesses), so they are additive. The dynamic program makes a single pass over the
value; at each position, every pattern yields its cheapest segment of any length that ends there.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np

from ebbline.llm.diagonals import RunRule, find_periodic_runs

MIN_WORD_LENGTH = 3

# Common passwords and placeholder words, most common first.
COMMON_WORDS = """
    password secret admin test example changeme default null none true false your here key token
    api pass user root guest login welcome letmein iloveyou master dragon monkey football baseball
    sunshine princess shadow superman hello love summer winter spring autumn change sample dummy
    demo placeholder redacted hidden required optional undefined unknown empty value string insert
    enter replace todo foo bar invalid incorrect wrong expired missing correct protected encrypted
""".split()

# Leetspeak substitutions: digits and symbols typed in place of letters.
_LEET_TABLE = str.maketrans("4@3105$7", "aaeiosst")
# Unshifted and shifted rows of a US keyboard; spaces are padding, not keys.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_MIN_WALK_LENGTH = 3

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)?[0-9]{2}"
# Each date format, with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile("(?:19|20)[0-9]{2}"), 200),
    (re.compile(rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}"), 200 * 365),
    (re.compile(rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}"), 200 * 365),
    (re.compile(rf"{_MONTH}([-/._]?){_DAY}\1{_YEAR}"), 200 * 365),
]
_DATE_LENGTHS = range(4, 11)
_REPEAT_RULE = RunRule(min_length=2, min_copies=2)

BRUTE_FORCE = "brute force"
# An attacker must also guess which of the five patterns comes next.
JOIN_BITS = math.log2(5)


class _Candidate(NamedTuple):
    """The total cost in ``bits`` of a prefix whose last segment is ``pattern`` from ``start``."""

    bits: float
    start: int
    pattern: str
    period: int = 0


# Yields a pattern's candidates for each end position from 1, given the minimum costs of all
# shorter prefixes.
_CandidateStream = Iterator[list[_Candidate]]


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


class StrengthEstimator:
    """Estimates guessing cost with a dictionary of `COMMON_WORDS` plus additional ``words``.

    ``words`` must be lowercase and ordered most common first.
    """

    def __init__(self, words: Sequence[str] = ()):
        self._dictionary = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, words)), 1):
            if len(word) >= MIN_WORD_LENGTH:
                self._dictionary.add_word(word, (len(word), rank))
        self._dictionary.make_automaton()

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the minimum cost of ``value`` in bits and the patterns of that segmentation.

        Segments that make up the first unit of a repeat are not listed separately.
        """
        costs, backpointers = [-JOIN_BITS], [None]
        streams = [
            _segment_candidates(self._words(value), "word", len(value), costs),
            _segment_candidates(_find_dates(value), "date", len(value), costs),
            _repeat_candidates(value, costs),
            _keyboard_walk_candidates(value, costs),
            _brute_force_candidates(value, costs),
        ]
        for candidates in zip(*streams, strict=True):
            backpointers.append(min(chain(*candidates)))
            costs.append(backpointers[-1].bits)

        path = []
        end = len(value)
        covered_from = len(value)
        while end:
            _, end, pattern, period = backpointers[end]
            if end < covered_from:
                path.append(pattern)
            covered_from = min(covered_from, end - period)
        return max(costs[-1], 0.0), path[::-1]

    def _words(self, value: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, bits) for each dictionary match.

        A word costs log2 of its rank, plus one bit per leet substitution and one per capital
        letter (a single bit if it is all uppercase).
        """
        normalized = "".join(
            character.lower()[0] for character in value.translate(_LEET_TABLE)
        )
        for last_idx, (length, rank) in self._dictionary.iter(normalized):
            token = value[last_idx + 1 - length : last_idx + 1]
            case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
            leet_bits = sum(ord(character) in _LEET_TABLE for character in token)
            yield last_idx + 1 - length, last_idx + 1, math.log2(
                rank
            ) + case_bits + leet_bits


class _StartFrontier:
    """Candidate start positions for a pattern that costs a fixed amount plus log2 of its length.

    The logarithm is concave, so a start that is dominated by an earlier one can never become
    optimal again and is pruned. The frontier stays small however long the pattern runs.
    """

    def __init__(self) -> None:
        self._open: list[tuple[int, float]] = []

    def cheapest(self, start: int, fixed_bits: float, end: int) -> tuple[float, int]:
        """Add ``start`` to the frontier and return the minimum cost up to ``end`` and its start."""
        entries = [entry for entry in self._open if entry[1] < fixed_bits]
        min_bits, self._open = math.inf, []
        for entry in [*entries, (start, fixed_bits)]:
            if (bits := entry[1] + math.log2(end - entry[0])) < min_bits:
                min_bits = bits
                self._open.append(entry)
        return min_bits, self._open[-1][0]


def _segment_candidates(
    segments: Iterable[tuple[int, int, float]],
    pattern: str,
    length: int,
    costs: list[float],
) -> _CandidateStream:
    by_end = defaultdict(list)
    for start, end, bits in segments:
        by_end[end].append((start, JOIN_BITS + bits))
    for end in range(1, length + 1):
        yield [
            _Candidate(costs[start] + bits, start, pattern)
            for start, bits in by_end.pop(end, [])
        ]


def _find_dates(value: str) -> Iterator[tuple[int, int, float]]:
    for start in (digit.start() for digit in re.finditer("[0-9]", value)):
        for regex, num_dates in _DATE_PATTERNS:
            for length in _DATE_LENGTHS if regex.match(value, start) else ():
                if start + length <= len(value) and regex.fullmatch(
                    value, start, start + length
                ):
                    yield start, start + length, math.log2(num_dates)


def _repeat_candidates(value: str, costs: list[float]) -> _CandidateStream:
    """Yield repeat candidates. Repeating the preceding unit costs only log2 of the total copies."""
    code_points = np.frombuffer(value.encode("utf-32-le"), "<u4")
    pending_runs = defaultdict(list)
    for run in find_periodic_runs(
        code_points, np.array([0, len(value)]), _REPEAT_RULE
    ).tolist():
        start, length, period = run
        pending_runs[start + 2 * period].append(
            (start + length, period, defaultdict(_StartFrontier))
        )
    active_runs = []
    for end in range(1, len(value) + 1):
        active_runs, candidates = [
            run for run in active_runs if run[0] >= end
        ] + pending_runs.pop(end, []), []
        for _, period, frontiers in active_runs:
            fixed_bits = costs[end - period] - math.log2(period)
            bits, unit_start = frontiers[end % period].cheapest(
                end - 2 * period, fixed_bits, end
            )
            candidates.append(_Candidate(bits, unit_start + period, "repeat", period))
        yield candidates


def _keyboard_walk_candidates(value: str, costs: list[float]) -> _CandidateStream:
    """Yield keyboard walk candidates.

    The cost covers the first key, the length, and the direction and position of every turn.
    """
    direction_bits = math.log2(len(_KEY_STEPS))
    initial_bits = JOIN_BITS + math.log2(len(_KEY_POSITIONS)) + direction_bits
    # Cumulative turn cost at each step of the current walk.
    turn_costs = []
    frontier = _StartFrontier()
    prev_step = None
    prev_key = None
    for end, key in enumerate(map(_KEY_POSITIONS.get, value), 1):
        step = key and prev_key and (key[0] - prev_key[0], key[1] - prev_key[1])
        prev_key = key
        if step in _KEY_STEPS:
            turn_costs.append(
                turn_costs[-1] + (step != prev_step) * (direction_bits + 1)
                if turn_costs
                else 0
            )
        elif turn_costs:
            turn_costs, frontier = [], _StartFrontier()
        prev_step = step
        if len(turn_costs) < _MIN_WALK_LENGTH - 1:
            yield []
            continue
        fixed_bits = (
            costs[end - _MIN_WALK_LENGTH]
            + initial_bits
            - turn_costs[1 - _MIN_WALK_LENGTH]
        )
        bits, start = frontier.cheapest(end - _MIN_WALK_LENGTH, fixed_bits, end)
        yield [_Candidate(bits + turn_costs[-1], start, "walk")]


def _brute_force_candidates(value: str, costs: list[float]) -> _CandidateStream:
    bits, start = math.inf, 0
    for position, character in enumerate(value):
        if costs[position] + JOIN_BITS < bits:
            bits = costs[position] + JOIN_BITS
            start = position
        bits += character_bits(character)
        yield [_Candidate(bits, start, BRUTE_FORCE)]

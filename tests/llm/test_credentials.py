"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
import string
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from ebbline.llm import queries
from ebbline.llm.credentials import find_common_words, find_secrets, redact_secrets
from ebbline.llm.guessing import (
    _KEY_STEPS,
    _KEY_POSITIONS,
    COMMON_WORDS,
    JOIN_BITS,
    StrengthEstimator,
    character_bits,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import create_arrow_table, create_df, sort_rows, collect_sorted_rows

WORDS = ["horse", "battery", "donaudampfschifffahrtsgesellschaft"]
GUESSER = StrengthEstimator(WORDS)
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def find_fixed_pattern_spans(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def find_secrets_by_text(spark, texts, words=()):
    rows = find_secrets(create_texts_df(spark, list(enumerate(texts))), words).collect()
    return {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    }


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("horsebattery", ["word", "word"]),
        ("Summer2019", ["word", "date"]),
        ("31.12.1987", ["date"]),
        ("x" * 500, ["repeat"]),
        ("horsehorsehorse", ["repeat"]),
        ("zxcvbnm", ["walk"]),
        ("1qazXSW@", ["walk"]),
        ("qwertyhorse", ["walk", "word"]),
        ("k7Qz%m2Vp", ["brute force"]),
    ],
)
def test_recognizes_password_patterns(value, patterns):
    assert GUESSER.cheapest(value)[1] == patterns


def is_date(text):
    days = {fmt.format(n) for n in range(1, 32) for fmt in ("{}", "{:02}")}
    months = {day for day in days if int(day) <= 12}
    years = {str(year)[offset:] for year in range(1900, 2100) for offset in (0, 2)}
    splits = [text.split(separator) for separator in "-/._"]
    splits += [
        [text[:i], text[i:j], text[j:]]
        for i, j in product(range(1, 8), repeat=2)
        if i < j
    ]
    orders = [(years, months, days), (days, months, years), (months, days, years)]
    return any(
        len(parts) == 3 and all(map(set.__contains__, order, parts))
        for parts, order in product(splits, orders)
    )


def reference_segment_bits(segment):
    """Return the cost in bits of a single segment, computed directly from each pattern's definition."""
    candidates = [sum(map(character_bits, segment))]
    vocabulary = COMMON_WORDS + WORDS
    if (
        word := segment.translate(str.maketrans("4@3105$7", "aaeiosst")).lower()
    ) in vocabulary:
        uppercase_bits = 1 if segment.isupper() else sum(map(str.isupper, segment))
        substitution_bits = sum(not character.isalpha() for character in segment)
        candidates.append(
            math.log2(vocabulary.index(word) + 1) + uppercase_bits + substitution_bits
        )
    if re.fullmatch("(19|20)[0-9][0-9]", segment):
        candidates.append(math.log2(200))
    if re.fullmatch("[-0-9/._]{4,10}", segment) and is_date(segment):
        candidates.append(math.log2(200 * 365))
    key_positions = [_KEY_POSITIONS.get(character, (99, 99)) for character in segment]
    steps = [
        (curr[0] - prev[0], curr[1] - prev[1]) for prev, curr in pairwise(key_positions)
    ]
    if len(steps) > 1 and set(steps) <= _KEY_STEPS:
        turns = sum(prev != curr for prev, curr in pairwise(steps))
        candidates.append(math.log2(len(_KEY_POSITIONS) * len(segment) * 6 * 12**turns))
    return min(candidates)


def reference_min_bits(value):
    costs = [-JOIN_BITS]
    for end in range(1, len(value) + 1):
        candidates = [
            costs[i] + JOIN_BITS + reference_segment_bits(value[i:end])
            for i in range(end)
        ]
        for start, period in ((s, p) for s in range(end) for p in range(1, s + 1)):
            unit = value[start - period : start]
            extra_copies = (end - start) // period
            if value[start:end] == unit * extra_copies and unit not in (unit * 2)[1:-1]:
                candidates.append(costs[start] + math.log2(extra_copies + 1))
        costs.append(min(candidates))
    return max(costs[-1], 0)


PASSWORD_FRAGMENTS = "horse P4ss asdf gh 1999 0102 1. aa ab ! é İ".split()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(PASSWORD_FRAGMENTS), st.integers(1, 4)), max_size=5
    )
)
def test_finds_minimum_cost_segmentation(parts):
    value = "".join(part * repeats for part, repeats in parts)
    assert GUESSER.cheapest(value)[0] == pytest.approx(reference_min_bits(value))


@pytest.mark.parametrize("period", [1, 16, 17, 300, 5000])
def test_repeat_cost_is_unit_cost_plus_log_count_for_any_period(period):
    unit = "".join(map(chr, range(0x4E00, 0x4E00 + period)))
    bits = GUESSER.cheapest(unit)[0] + math.log2(3)
    assert GUESSER.cheapest(unit * 3) == (pytest.approx(bits), ["repeat"])


def test_words_and_keyboard_walks_have_no_length_limit():
    keyboard_walk = "`1234567890-=][poiuytrewqasdfghjkl;'/.,mnbvcxz"
    for value, pattern in [(keyboard_walk, "walk"), (WORDS[-1], "word")]:
        assert GUESSER.cheapest(value) == (
            pytest.approx(reference_segment_bits(value)),
            [pattern],
        )


def test_partial_or_unclosed_placeholders_do_not_hide_secrets(spark):
    rng, alphabet = (
        random.Random(0),
        string.ascii_letters + string.digits + "!#$%&()*+<=>?@[]^_{}~",
    )
    passwords = [
        "<9fK#2xLq!7Zr",
        *("".join(rng.choices(alphabet, k=16)) for _ in range(2000)),
    ]
    password_by_text = {f"pwd = '{password}'": password for password in passwords}
    password_by_text |= {
        "pwd: Xk[9fq2Lm7Zr": "Xk[9fq2Lm7Zr",
        "token={id}&pwd=k7#Qz%m2Vp9!": "k7#Qz%m2Vp9!",
    }
    password_by_text["pwd=<my password is vqzkwjrtx>"] = "vqzkwjrtx"
    for text, secrets in find_secrets_by_text(spark, password_by_text).items():
        assert any(password_by_text[text] in value for _, value in secrets), text


def test_context_heuristic_flags_only_high_entropy_values(spark):
    expected = {
        "🙂 pwd: k7#Qz%m2, then": [("guess", "k7#Qz%m2")],
        "My password is Summer2019!x.": [("guess", "Summer2019!x")],
        "PASSPHRASE => 'vex quartz jumble'": [("guess", "vex quartz jumble")],
        "run --password t9!Lq2@w now": [("guess", "t9!Lq2@w")],
        "db://app:Zk3!pw9Q@host.invalid/x": [("guess", "Zk3!pw9Q")],
        "Authorization: Bearer Qm9ndXM7z": [("guess", "Qm9ndXM7z")],
        "password=h7Kq2z!9$Lm": [("assign", "h7Kq2z"), ("guess", "h7Kq2z!9$Lm")],
        f'token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "password=changeme": [("assign", "changeme")],
        "The password is required. pwd: ******** pwd=your_password": [],
        "secret: ${VAULT_X9} pwd=<fill in> pwd=$DB_PWD pwd = getpass() pwd = env['X']": [],
        "k7#Qz%m2 has no context": [],
    }
    assert find_secrets_by_text(spark, expected) == expected


def test_common_words_exclude_frequently_duplicated_passwords(spark):
    texts = ["Pwd: Erforderlich", *["Das ist erforderlich. pwd: vqzkwjrtx"] * 9, None]
    words = find_common_words(create_texts_df(spark, list(enumerate(texts))))
    assert words == ["das", "erforderlich", "ist"]
    expected = {texts[0]: [], texts[1]: [("guess", "vqzkwjrtx")], None: []}
    assert find_secrets_by_text(spark, texts, None) == expected


def test_keeps_only_most_frequent_words(spark):
    texts = ["rare " * 5, "tie " * 9, "also " * 9, "top " * 40]
    assert find_common_words(
        create_texts_df(spark, list(enumerate(texts))), count=2
    ) == ["top", "also"]
    docs_with_long_word = create_texts_df(
        spark, list(enumerate([*texts, f"{WORDS[-1]} " * 30]))
    )
    assert find_common_words(docs_with_long_word, count=3) == ["top", WORDS[-1]]


def test_redaction_changes_only_secrets_and_n_chars(spark):
    long_value = "".join(random.Random(0).choices(string.ascii_letters, k=50_000))
    redacted_by_text = {
        f'é token = "{HEX}" and {ACCESS}.': 'é token = "[REDACTED]" and [REDACTED].',
        f"{generate_text(0, 30_000)} secret={long_value}": f"{generate_text(0, 30_000)} secret=[REDACTED]",
    }
    rows = [(i, text, None) for i, text in make_edge_case_rows()] + [
        (1, text, 0) for text in redacted_by_text
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    expected = rows[:-2] + [(1, text, len(text)) for text in redacted_by_text.values()]
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted_rows(
        redacted.select("doc_id", "text", "n_chars")
    ) == sort_rows(expected)
    assert redact_secrets(docs.limit(0)).count() == 0


def test_secret_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "to\N{KELVIN SIGN}en",
        ": ",
        "abc",
        *'=" \n🙂',
    ]
    parts += ["secret=", "apikey' = '", HEX[:23], HEX[:24], ACCESS, ACCESS[:19]]
    rows = list(
        enumerate([None, *("".join(rng.choices(parts, k=12)) for _ in range(300))])
    )
    table = create_arrow_table(rows, StructType.fromDDL("doc_id long, text string"))
    pq.write_table(table, tmp_path / "documents.parquet")
    result = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    for (_, text), row in zip(rows, result, strict=True):
        spans = find_fixed_pattern_spans(text)
        counts = [
            sum(kind in span for span in spans) for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in row[5].split(",") if span and "guess" not in span
        ] == spans


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(0, f"🙂 token = '{HEX}'"), (1, f"{ACCESS}TOKEN=abcdef")]
    table = create_arrow_table(rows, StructType.fromDDL("doc_id long, text string"))
    pq.write_table(table, tmp_path / "documents.parquet")
    result = collect_sorted_rows(
        queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    )
    assert result == [(0, "assign:2:43,hex:11:43"), (1, "access:0:25,assign:20:32")]

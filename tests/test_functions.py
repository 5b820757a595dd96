"""Tests for column expressions against known values and Python reference implementations."""

import random
from decimal import Decimal
from difflib import SequenceMatcher

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ebbline.functions import classes, money, months, names
from ebbline.functions.similarity import _batch_ratio_bounds, _batch_ratios, ratio
from ebbline.thresholds import DEFAULT_THRESHOLDS
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks ``expression`` against ``cases`` (input columns -> expected value)."""

    def assert_expression_results(
        expression, cases: dict, schema: str = "value string"
    ) -> None:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = [
            row[0]
            for row in create_df(spark, rows, schema).select(expression).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression_results


def test_name_normalization_follows_full_unicode_rules(check):
    rng = random.Random(1)
    whitespace = "".join(filter(str.isspace, map(chr, range(0x10000))))
    alphabet = whitespace + "aZ.,ßﬁİıǆςéΩ商𝔘\u200b\u180e\ufeff"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)]
    check(
        names.normalize_name("value"),
        {text: " ".join(text.split()).upper() for text in texts},
    )
    check(names.trim_whitespace("value"), {text: text.strip() for text in texts})


def test_distinctive_name_keeps_the_first_word(check):
    cases = {
        "ORBIT TECHNOLOGIES INC.": "orbit",
        "GLOBAL SERVICES GROUP": "global",
        "ACME, .CO., LTD FOODS": "acme, foods",
        "ACME (CANADA) CO-OP": "acme (canada) co-op",
    }
    check(names.distinctive_name("value"), cases)


def test_legal_stem_strips_each_suffix_once_in_order(check):
    cases = {
        "X LTD INC": "x",
        "X INC LTD": "x inc",
        "X INC INC": "x inc",
        "X, INC.": "x,",
        "X LLC.": "x llc.",
        "X LLP. CORP.": "x",
        "ZINC": "zinc",
        "INC": "inc",
    }
    check(names.legal_stem("value"), cases)


def test_legal_stem_matches_sequential_suffix_stripping(check):
    rng, cases = random.Random(3), {}
    words = [
        "x",
        *names.LEGAL_SUFFIXES,
        *(f"{suffix}." for suffix in names.LEGAL_SUFFIXES),
    ]
    for _ in range(3000):
        stem = name = " ".join(rng.choices(words, k=rng.randint(1, 5)))
        for suffix in names.LEGAL_SUFFIXES:
            prefix, _, last_word = stem.rpartition(" ")
            if prefix and last_word in (
                suffix,
                suffix + "." * (suffix in names.DOTTED_SUFFIXES),
            ):
                stem = prefix
        cases[name.upper()] = stem
    check(names.legal_stem("value"), cases)


TEXTS = st.text("ab c商", max_size=30) | st.text(
    "abcdefghijklmnop ", min_size=60, max_size=260
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_ratio_matches_difflib(first, second):
    assert ratio(first, second) == SequenceMatcher(None, first, second).ratio()


ALPHABETS = ["ab", "abc \0𝔘", "".join(map(chr, range(0x4E00, 0x5E00)))]


@pytest.mark.parametrize("alphabet", ALPHABETS, ids=len)
def test_batch_ratios_match_difflib(alphabet):
    rng = random.Random(2)
    pairs = [("", ""), ("", "a"), ("a", ""), ("a" * 62,) * 2, ("a" * 63,) * 2]
    for _ in range(3000):
        text = "".join(
            rng.choices(alphabet, k=rng.choice([*range(30), 61, 62, 63, 210]))
        )
        split_points = sorted(rng.choices(range(len(text) + 1), k=3))
        substrings = [
            text[start:end]
            for start, end in zip(
                [0, *split_points], [*split_points, None], strict=True
            )
        ]
        pairs.append(
            (text, rng.choice(["", alphabet[0]]).join(rng.sample(substrings, 4)))
        )
    ratios = _batch_ratios(*map(pd.Series, zip(*pairs, strict=True)))
    assert ratios.tolist() == [SequenceMatcher(None, *pair).ratio() for pair in pairs]


def test_batch_ratios_handle_nulls_and_empty_input():
    assert _batch_ratios(pd.Series([None, "a"]), pd.Series(["a", None])).isna().all()
    assert _batch_ratios(pd.Series([None, "tide"]), pd.Series(["a", "diet"]))[1] == 0.25
    assert _batch_ratios(pd.Series([]), pd.Series([])).empty


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(TEXTS.filter(bool), TEXTS.filter(bool)), min_size=1, max_size=5)
)
def test_upper_bound_is_never_below_ratio(pairs):
    bounds = _batch_ratio_bounds(*map(pd.Series, zip(*pairs, strict=True)))
    for (first, second), bound in zip(pairs, bounds, strict=True):
        assert bound >= max(ratio(first, second), ratio(second, first))


def test_upper_bound_equals_longest_common_subsequence_ratio():
    first_texts = pd.Series(
        ["tide", "abc", "tide", "a" * 70 + "b" * 70, "a\0b", "a\0c"]
    )
    second_texts = pd.Series(
        ["diet", "xyzuv", "tide", "b" * 70 + "a" * 70, "a\0b", "a\0c"]
    )
    assert _batch_ratio_bounds(first_texts, second_texts).tolist() == [
        0.5,
        0.0,
        1.0,
        0.5,
        1.0,
        1.0,
    ]


def test_amount_parsing(check):
    valid_amounts = {
        "1.5": "1.5",
        "\xa0-2\t": "-2",
        "+.5": "0.5",
        "3.": "3",
        "1.2E+03": "1200",
    }
    valid_amounts |= {
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "9" * 22: "9" * 22,
    }
    valid_amounts |= {
        f"0.{'0' * 100_000}25e100001": "2.5",
        f"7{'0' * 100_000}e-100000": "7",
    }
    zero_equivalents = ["", " ", "-", "–", " — ", "0e99", "1e-999999999"]
    unparseable = ["1,200", "$5", "(5)", "12d", "nan", "inf", "#REF!", "٣", ".", "--"]
    unparseable += ["1e22", "1e999999999", "9" * 22 + ".9999995"]
    value_col = col("value")
    zero_cases = dict.fromkeys([None, *zero_equivalents, *unparseable], 0)
    check(
        money.amount(value_col),
        {text: Decimal(value) for text, value in valid_amounts.items()} | zero_cases,
    )
    check(
        money.is_unparseable_amount(value_col),
        {
            text: text in unparseable
            for text in [*valid_amounts, *zero_equivalents, *unparseable]
        },
    )


def test_month_label_parsing(check):
    cases = {"jan": 1, "may": 5, "sept": 9, "september": 9}
    cases |= {"jan-20": None, "feb.": None, None: None}
    check(months.parse_month_label(col("value")), cases)


def test_status_thresholds_are_inclusive(check):
    cases = {6: "Active", 7: "Inactive", 18: "Inactive", 19: "Churned", None: "Churned"}
    check(classes.status(col("value"), DEFAULT_THRESHOLDS), cases, "value long")


def test_is_high_value_when_either_threshold_is_met(check):
    cases = {
        (1_000_000, 0.0): True,
        (1, 0.02): True,
        (999_999, 0.019): False,
        (5, None): False,
    }
    schema = "lifetime_revenue long, peak_ttm_share double"
    check(classes.is_high_value(DEFAULT_THRESHOLDS), cases, schema)


def test_segment_classification(check):
    cases = {
        ("Active", 2_000_000, 36, 2_000_000): "Strategic",
        ("Active", 2_000_000, 35, 5_000_000): "Strategic",
        ("Active", 2_000_000, 35, 4_000_000): "High Value",
        ("Active", 999_999, 60, 9_000_000): "Mid Value",
        ("Active", None, 60, 9_000_000): "Mid Value",
        ("Inactive", 2_000_000, 60, 9_000_000): "",
    }
    schema = "status string, ttm_revenue_last long, tenure_months long, lifetime_revenue long"
    check(classes.segment(DEFAULT_THRESHOLDS), cases, schema)

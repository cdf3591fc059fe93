"""Test column functions on hand-picked values."""

import math
from datetime import datetime

import pytest
import regex
from pyspark.sql import functions as F

from curbsignal.functions import geo, parsing, rules, strings, tokens
from curbsignal.functions.expressions import deterministic_rand
from curbsignal.plans.businesses import CATEGORY_RULES, MEMBERSHIP_RULES
from curbsignal.plans.complaints import TOPIC_RULES
from curbsignal.plans.requests import SEVERITY_RULES
from tests.support import evaluate_column_function, create_df, settings


def check(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_whitespace_constant_matches_unicode_property():
    characters = "".join(map(chr, range(0x3100)))
    assert "".join(regex.findall(r"\p{White_Space}", characters)) == strings.WHITE_SPACE


def test_normalize_text_trims_unicode_whitespace(spark):
    cases = {
        "\u00a0 CAFÉ\tBar\u3000\r\n": "café\tbar",
        "\t": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    check(spark, strings.normalize_text, cases)


def test_fill_blank_replaces_only_null_or_blank_text(spark):
    cases = {None: "none", "": "none", "\u00a0\n": "none", " x ": " x "}
    check(spark, lambda text: strings.fill_blank(text, "none"), cases)


def test_simplify_name_does_not_trim_after_removing_characters(spark):
    cases = {
        " Rubbish / Recycling! ": "rubbish  recycling",
        "Café !": "caf ",
        "???": "",
        None: None,
    }
    check(spark, strings.simplify_name, cases)


def test_word_count(spark):
    check(spark, strings.word_count, {"": 0, " a\u00a0b - c\n": 4, None: None})


def test_title_case_capitalizes_each_letter_sequence(spark):
    cases = {
        "bar/nightlife": "Bar/Nightlife",
        "24HOUR élan": "24Hour Élan",
        "": "",
        None: None,
    }
    check(spark, strings.title_case, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_wall_clock_ignores_utc_offset(spark, ansi):
    timestamp = datetime(2025, 3, 9, 2, 30)
    cases = {
        "2025-03-09 02:30:00+05:30": timestamp,
        "\u00a02025-03-09T02:30:00Z\n": timestamp,
        "2025-03-09 02:30:00.9999999-05": timestamp.replace(microsecond=999_999),
        "2024-02-29": datetime(2024, 2, 29),
    }
    malformed = [
        "2025-02-29",
        "2025-03-09Z",
        "2025-3-9",
        "2025-03-09 02:30",
        "2025-03-09 02:30:60",
    ]
    cases |= dict.fromkeys([*malformed, "0000-01-01", "2025", "now", "", None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, parsing.parse_wall_clock, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    cases = {"\u00a0-75.5 ": -75.5, "3.99e+01": 39.9, ".5": 0.5, "+5.": 5.0}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "-1e999", "39,9", "1d", "0x1p3", ".", "", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, parsing.parse_number, cases)


def test_extract_zip_returns_first_five_digits(spark):
    cases = {
        "19104-1234": "19104",
        "191041234": "19104",
        "NJ 08102": "08102",
        "1910": None,
        None: None,
    }
    check(spark, parsing.extract_zip, cases)


def test_haversine_miles(spark):
    pairs = [
        (40.0, -75.0, 40.007, -75.0),
        (0.0, 179.999, 0.0, -179.999),
        (8.0, 0.0, -8.0, 180.0),
    ]
    df = create_df(
        spark, "a double, b double, c double, d double", [*pairs, (None, 0.0, 0.0, 0.0)]
    )
    miles = [
        row[0] for row in df.select(geo.haversine_miles(*map(F.col, "abcd"))).collect()
    ]
    assert miles == pytest.approx([0.4837, 0.1382, math.pi * 3958.8, None], abs=1e-3)


def test_snap_coordinate_rounds_half_to_even(spark):
    check(
        spark,
        geo.snap_coordinate,
        {0.0005: 0, 0.0015: 2, -0.0025: -2, 39.9526: 39953, 1e9: None},
        "double",
    )


@pytest.mark.parametrize(
    ("table", "cases"),
    [
        (
            SEVERITY_RULES,
            {"broken fire hydrant": "high", "leaky pipe": "medium", "graffiti": "-"},
        ),
        (
            TOPIC_RULES,
            {
                "cold food, slow service": "Service",
                "the waiter left": "Wait Time",
                "": "-",
            },
        ),
        (
            CATEGORY_RULES,
            {"steakhouses": "Cafe/Bakery", "convenience stores": "-", None: "-"},
        ),
    ],
)
def test_first_match_follows_rule_order_and_matches_substrings(spark, table, cases):
    check(spark, lambda text: rules.first_match(text, table, "-"), cases)


def test_all_matches_returns_groups_in_rule_order(spark):
    cases = {
        "barbers": ["Beauty", "Bar/Nightlife"],
        "convenience stores": ["Food Retail"],
        None: ["-"],
    }
    check(spark, lambda text: rules.all_matches(text, MEMBERSHIP_RULES, "-"), cases)


def test_bigrams_skip_stop_words_and_punctuation(spark):
    cases = {
        "Pizza was a COLD, cold mess": ["pizza cold", "cold cold", "cold mess"],
        "café_2 汤太": ["café_2 汤太"],
        "alone": [],
        None: [],
    }
    check(spark, lambda text: tokens.bigrams(tokens.tokenize(text, ["was"])), cases)


def test_tokenize_does_not_truncate_long_text(spark):
    def count_terms(text):
        return F.size(tokens.unigrams_and_bigrams(tokens.tokenize(text, [])))

    assert evaluate_column_function(spark, count_terms, ["word " * 200_000]) == [
        399_999
    ]


def test_deterministic_rand_is_uniform_and_uncorrelated_across_seeds(spark):
    first = deterministic_rand("id", seed=1)
    second = deterministic_rand("id", seed=2)
    minimum, mean, maximum, correlation = (
        spark.range(50_000)
        .agg(F.min(first), F.avg(first), F.max(first), F.corr(first, second))
        .first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02)

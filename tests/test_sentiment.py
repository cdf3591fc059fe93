"""Test sentiment rules against hand-computed scores. All sentences are synthetic."""

import math

import pytest

from curbsignal.functions.sentiment import (
    LexiconEntry,
    sentiment_label,
    sentiment_score,
)
from curbsignal.functions.sentiment_extended import extended_sentiment_score
from curbsignal.queries import reviews
from tests.support import evaluate_column_function

LEXICON = {
    "good": LexiconEntry("valence", 1.9),
    "bad": LexiconEntry("valence", -1.9),
    "kind": LexiconEntry("valence", 1.0),
    "très": LexiconEntry("booster", 0.293),
    "very": LexiconEntry("booster", 0.293),
    "barely": LexiconEntry("booster", -0.293),
    "not": LexiconEntry("negator", -0.74),
    "never": LexiconEntry("negator", -0.74),
    "without": LexiconEntry("negator", -0.74),
}

BASIC_RAW_SCORES = {
    "": 0,
    "table!!!": 0,
    '"(good)",': 1.9,
    "good-ish": 0,
    "«good»": 0,
    "not good": -0.74 * 1.9,
    "très\u00a0bad": -1.9 - 0.293,
    "barely a good": 1.9 - 0.293 * 0.95,
    "not very good": (1.9 + 0.293) * -0.74,
    "very not good": 1.9 * -0.74 - 0.293 * 0.95,
    "not - - good": -0.74 * 1.9,
    "not - - - good": 1.9,
    "good but bad but good": 0.5 * 1.9,
    "good bad!!": 0,
    "good!!!!!!": 1.9 + 4 * 0.292,
    "bad?": -1.9,
    "bad???": -1.9 - 0.54,
    "good?????": 1.9 + 0.96,
    "filler " * 50_000 + "good": 1.9,
}

EXTENDED_RAW_SCORES = {
    "so GOOD": 1.9 + 0.733,
    "SO GOOD": 1.9,
    "VERY bad": -1.9 - 0.293 - 0.733,
    "Bad  ass pizza": 1.5,
    "fries to die for": 3.0,
    "not the bomb": 3.0 * -0.74,
    "breathe bombastically": 0,
    "kind of good": 1.9 - 0.293,
    "never so good": 1.9 * 1.25,
    "without a doubt good": 1.9,
    "the least good": 1.9 * -0.74,
    "at least good": 1.9,
    "no good": 1.9 * -0.74,
    "ain’t good": 1.9 * -0.74,
    "late :-(": -1.9,
    "lunch👍👍🏽": 2 * 1.7,
}


def normalize_scores(raw_scores: dict) -> dict:
    return {
        text: round(score / math.sqrt(score**2 + 15), 4)
        for text, score in raw_scores.items()
    }


def score_texts(spark, score_fn, texts, lexicon=LEXICON) -> dict:
    return dict(
        zip(
            texts,
            evaluate_column_function(
                spark, lambda text: score_fn(text, lexicon), texts
            ),
        )
    )


@pytest.mark.parametrize("score", [sentiment_score, extended_sentiment_score])
def test_basic_rules(spark, score):
    assert score_texts(spark, score, BASIC_RAW_SCORES) == normalize_scores(
        BASIC_RAW_SCORES
    )


def test_extended_rules(spark):
    assert score_texts(
        spark, extended_sentiment_score, EXTENDED_RAW_SCORES
    ) == normalize_scores(EXTENDED_RAW_SCORES)


@pytest.mark.parametrize("size", [0, 20_000])
def test_supports_empty_and_large_lexicons(spark, size):
    lexicon = {f"w{i}": LexiconEntry("valence", 1.0) for i in range(size)}
    assert score_texts(spark, sentiment_score, ["w19999 w20000"], lexicon) == {
        "w19999 w20000": size / 80_000
    }


def test_label_thresholds_are_inclusive(spark):
    labels = evaluate_column_function(
        spark, sentiment_label, [0.05, 0.0499, -0.0499, -0.05], "double"
    )
    assert labels == ["positive", "neutral", "neutral", "negative"]


def test_extended_rules_change_a_minority_of_review_scores(spark, tiny_city):
    basic, extended = (
        {row.line_no: row.sentiment_score for row in query(spark, tiny_city).collect()}
        for query in (reviews.score_review_sentiment, reviews.sentiment_full_rules)
    )
    assert basic.keys() == extended.keys()
    assert (
        0
        < sum(basic[line_no] != extended[line_no] for line_no in basic)
        < len(basic) / 3
    )


def test_lexicon_supports_custom_phrases_and_emoticons(spark):
    custom_entries = {
        "good grief": LexiconEntry("valence", -1.0),
        "xd": LexiconEntry("valence", 1.5),
    }
    raw_scores = {"Good  grief": -1.0, "so good xd.": 1.9 + 1.5, "late :-(.": -1.9}
    assert score_texts(
        spark, extended_sentiment_score, raw_scores, LEXICON | custom_entries
    ) == normalize_scores(raw_scores)


def test_app_reviews_score_higher_with_more_stars(spark, tiny_city):
    scored_df = reviews.app_review_sentiment(spark, tiny_city)
    mean_by_stars = dict(scored_df.groupBy("stars").avg("sentiment_score").collect())
    assert mean_by_stars[1] < -0.3 < 0.3 < mean_by_stars[5]

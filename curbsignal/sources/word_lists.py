"""Default English stop words and sentiment lexicon."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover

from curbsignal.functions.sentiment import Lexicon, LexiconEntry

# Common opinion words grouped by valence on a -4 to 4 scale, plus boosters, dampeners and negators.
_SENTIMENT_WORDS = {
    LexiconEntry(
        "valence", 3.0
    ): "amazing awesome best excellent fantastic great love loved outstanding "
    "perfect superb wonderful",
    LexiconEntry(
        "valence", 2.0
    ): "beautiful delicious enjoyed favorite friendly good happy helpful lovely "
    "nice pleasant recommend tasty",
    LexiconEntry(
        "valence", 1.0
    ): "affordable clean decent fair fine fresh okay polite quick",
    LexiconEntry(
        "valence", -1.0
    ): "bland crowded expensive late mediocre noisy overpriced slow",
    LexiconEntry(
        "valence", -2.0
    ): "angry bad broken dirty disappointed disappointing poor rude stale "
    "unfriendly unhappy wrong",
    LexiconEntry(
        "valence", -3.0
    ): "awful disgusting filthy hate hated horrible nasty terrible worst",
    LexiconEntry(
        "booster", 0.293
    ): "absolutely completely extremely incredibly really so totally very",
    LexiconEntry("booster", -0.293): "almost barely hardly slightly somewhat",
    LexiconEntry(
        "negator", -0.74
    ): "can't cannot didn't doesn't don't isn't never not wasn't without won't",
}


def get_default_stop_words() -> list[str]:
    """Return Spark's built-in English stop words."""
    return sorted(StopWordsRemover.loadDefaultStopWords("english"))


def get_default_lexicon() -> Lexicon:
    """Return a small general-purpose lexicon. A domain-specific lexicon gives better results."""
    return {
        word: entry
        for entry, words in _SENTIMENT_WORDS.items()
        for word in words.split()
    }

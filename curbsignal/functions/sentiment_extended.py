"""Sentiment scoring with the full rule set: idioms, emoticons, emoji, all-caps words and special negations.

Text that uses none of these gets exactly the same score as under the basic rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsignal.functions.expressions import let
from curbsignal.functions.sentiment import (
    BARE_WORD_PATTERN,
    Lexicon,
    LexiconEntry,
    apply_context,
    boost_magnitude,
    build_lexicon_lookup,
    look_up,
    compound_score,
    sum_with_contrast,
)
from curbsignal.functions.strings import split_words

# Boost for an all-caps word, applied only if the text is not entirely uppercase.
CAPITALS_EMPHASIS = 0.733
# Multiplier for a negation, and the negative boost for a hedge such as "kind of".
NEGATION, HEDGE = -0.74, -0.293

# Idioms and other multi-word expressions. Each is treated as a single token.
PHRASES = {
    "bad ass": LexiconEntry("valence", 1.5),
    "broken heart": LexiconEntry("valence", -2.9),
    "cut the mustard": LexiconEntry("valence", 2.0),
    "hand to mouth": LexiconEntry("valence", -2.0),
    "hit the spot": LexiconEntry("valence", 2.0),
    "kiss of death": LexiconEntry("valence", -1.5),
    "let down": LexiconEntry("valence", -1.8),
    "rip off": LexiconEntry("valence", -2.4),
    "second to none": LexiconEntry("valence", 3.0),
    "the bomb": LexiconEntry("valence", 3.0),
    "to die for": LexiconEntry("valence", 3.0),
    "top notch": LexiconEntry("valence", 2.8),
    "yeah right": LexiconEntry("valence", -2.0),
    "just enough": LexiconEntry("booster", HEDGE),
    "kind of": LexiconEntry("booster", HEDGE),
    "sort of": LexiconEntry("booster", HEDGE),
    # These look like negations, but either amplify the following words or leave them unchanged.
    "never so": LexiconEntry("negator", 1.25),
    "never this": LexiconEntry("negator", 1.25),
    "at least": LexiconEntry("negator", 1.0),
    "very least": LexiconEntry("negator", 1.0),
    "no doubt": LexiconEntry("negator", 1.0),
    "without a doubt": LexiconEntry("negator", 1.0),
    "without doubt": LexiconEntry("negator", 1.0),
}

# Emoticons (lowercased) and emoji, grouped by valence.
EMOTICONS_BY_VALENCE = {
    2.8: "<3 ❤ 💕 😍 🥰 🤩 💯",
    2.3: ":d :-d =d \\o/ 😀 😁 😃 😄 😂 😋 🎉 🙌 👏",
    1.7: ":) :-) =) (: ^_^ 🙂 😊 ☺ 😎 👍 👌",
    1.0: ";) ;-) :p :-p 😉 😛",
    -1.2: ":/ :-/ :| -_- 😕 😐 😒 🙄",
    -1.9: ":( :-( =( ): 🙁 ☹ 😞 😟 👎",
    -2.8: ":'( >:( </3 💔 😢 😭 😠 😡 🤢 🤮",
}

_PHRASE_SEPARATOR = "\u00b7"
# Matches an emoji with any trailing skin tone modifiers or variation selectors.
_EMOJI_PATTERN = r"(\p{So})[\x{1F3FB}-\x{1F3FF}\x{FE0F}]*+"


def extended_sentiment_score(text: Column, lexicon: Lexicon) -> Column:
    """Score ``text`` in its original case from -1 to 1, rounded to four decimals.

    In addition to the basic rules, phrases, emoticons and emoji count as words; all caps amplifies a
    valence word or booster; "no" and any word ending in "n't" negate; and "least" negates the next word.
    ``lexicon`` may also contain phrases and symbols, and its entries override the built-in ones.
    """
    entries = {**_built_in_entries(), **lexicon}

    def annotate_tokens(pretokenized: Column) -> Column:
        bare_words = F.regexp_extract_all(
            F.lower(pretokenized), F.lit(BARE_WORD_PATTERN), 1
        )
        return let(
            build_lexicon_lookup(
                {
                    token.replace(" ", _PHRASE_SEPARATOR): entry
                    for token, entry in entries.items()
                }
            ),
            lambda table: F.zip_with(
                split_words(pretokenized), bare_words, partial(_annotate_token, table)
            ),
        )

    def sum_valences(tokens: Column) -> Column:
        caps_emphasis = F.when(text.rlike(r"\p{Ll}"), CAPITALS_EMPHASIS).otherwise(0.0)
        valences = let(
            caps_emphasis, lambda emphasis: _contextual_valences(tokens, emphasis)
        )
        return sum_with_contrast(valences, tokens["word"])

    return compound_score(
        let(let(_pretokenize(text, entries), annotate_tokens), sum_valences), text
    )


def _built_in_entries() -> dict[str, LexiconEntry]:
    entries = dict(PHRASES)
    for valence, symbols in EMOTICONS_BY_VALENCE.items():
        entries.update(dict.fromkeys(symbols.split(), LexiconEntry("valence", valence)))
    return entries | dict.fromkeys(("no", "n't"), LexiconEntry("negator", NEGATION))


def _pretokenize(text: Column, tokens: Iterable[str]) -> Column:
    """Pad each emoji with spaces and join each known phrase into a single token."""
    spaced = F.regexp_replace(
        F.replace(text, F.lit("’"), F.lit("'")), _EMOJI_PATTERN, " $1 "
    )
    single_spaced = F.regexp_replace(spaced, r"(?U)\s+", " ")
    # Match spaces inside a phrase using lookarounds for the words on either side.
    phrase_lookarounds = "|".join(
        rf"(?={' '.join(words[i:])}\b)(?<=\b{' '.join(words[:i])} )"
        for words in (list(map(re.escape, token.split())) for token in tokens)
        for i in range(1, len(words))
    )
    return F.regexp_replace(
        single_spaced, f"(?i) (?:{phrase_lookarounds})", _PHRASE_SEPARATOR
    )


def _annotate_token(table: Column, written: Column, word: Column) -> Column:
    """Return a word with its lexicon entry and all-caps flag.

    The token as written is looked up first, because emoticons need their punctuation to match.
    """
    contraction = F.when(word.endswith("n't"), look_up(table, F.lit("n't")))
    symbol = F.rtrim(F.lower(written), F.lit(".,!?"))
    entry = F.coalesce(look_up(table, symbol), look_up(table, word), contraction)
    is_all_caps = (written != F.lower(written)) & (written == F.upper(written))
    return F.struct(
        word.alias("word"), entry.alias("entry"), is_all_caps.alias("is_loud")
    )


def _contextual_valences(tokens: Column, emphasis: Column) -> Column:
    def get_weight(word: Column) -> Column:
        weight = word["entry"]["weight"]
        return F.when(word["is_loud"], boost_magnitude(weight, emphasis)).otherwise(
            weight
        )

    def compute_valence(word: Column, index: Column) -> Column:
        def apply_modifier(value: Column, distance: Column, decay: Column) -> Column:
            preceding = F.get(tokens, index - distance)
            kind = preceding["entry"]["kind"]
            return (
                F.when(
                    kind == "booster",
                    boost_magnitude(value, get_weight(preceding) * decay),
                )
                .when(kind == "negator", value * preceding["entry"]["weight"])
                .when(
                    (preceding["word"] == "least") & (distance == 1), value * NEGATION
                )
                .otherwise(value)
            )

        return F.when(
            word["entry"]["kind"] == "valence",
            apply_context(get_weight(word), apply_modifier),
        )

    return F.transform(tokens, compute_valence)

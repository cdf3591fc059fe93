"""String cleaning functions that handle all Unicode whitespace consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WORD_PATTERN = r"(?U)\S+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only whitespace. The result is never null."""
    return F.coalesce(strip(text), F.lit("")) == ""


def fill_blank(text: Column, default: Column | str) -> Column:
    """Replace blank text with ``default``. Other values are returned untrimmed."""
    return F.when(is_blank(text), default).otherwise(text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``."""
    return F.lower(strip(text))


def standardize_name(name: Column | str) -> Column:
    """Trim and lowercase a column name or key, and replace each space with an underscore."""
    return F.replace(normalize_text(name), F.lit(" "), F.lit("_"))


def simplify_name(name: Column | str) -> Column:
    """Normalise a name and keep only ``a-z``, ``0-9`` and whitespace, so that spelling variants match."""
    return F.regexp_replace(normalize_text(name), r"(?U)[^a-z0-9\s]", "")


def split_words(text: Column | str) -> Column:
    """Split ``text`` on whitespace, keeping punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in ``text``; 0 for an empty string."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def title_case(text: Column | str) -> Column:
    """Every run of letters capitalised, so that ``bar/nightlife`` becomes ``Bar/Nightlife``."""
    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")

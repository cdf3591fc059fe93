"""Parse typed values from dirty strings. Invalid input returns null regardless of the session's ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::\d\d)?"

_ISO_TIMESTAMP_PATTERN = rf"\A{_PADDING_PATTERN}({_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d++)?|(?![Z+-])))(?:{_OFFSET_PATTERN})?{_PADDING_PATTERN}\z"
_LOCAL_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN} {_TIME_PATTERN})\z"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_PADDING_PATTERN}\z"


def parse_wall_clock(text: Column | str) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``. Any UTC offset is dropped, not applied."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse a string formatted exactly as ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return F.regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``inf`` and ``1d``."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    # Drop overflows (infinities) via a single-element array, since a conditional would parse the text twice.
    return F.get(
        F.array_remove(F.array_remove(F.array(number), math.inf), -math.inf), 0
    )


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(number, F.lit(None))


def extract_zip(text: Column | str) -> Column:
    """Extract the first five consecutive ASCII digits, as a string to preserve leading zeros."""
    return F.regexp_substr(text, F.lit("[0-9]{5}"))

"""Parsing for JSON Lines input, where each line should contain exactly one object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsignal.functions.expressions import let
from curbsignal.functions.strings import standardize_name


def parse_strict_json_object(
    line: Column, data_type: str, allow_nan: bool = False
) -> Column:
    """Parse a line as a map or a struct with a ``text`` field; null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the line is wrapped
    in an array and followed by a sentinel it cannot itself contain, which must parse as the second element.
    """
    sentinel = F.xxhash64(line).cast("string")
    json_array = F.concat(F.lit("["), line, F.lit(',{"text":"'), sentinel, F.lit('"}]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": str(allow_nan)}
    return let(
        F.from_json(json_array, f"array<{data_type}>", options),
        lambda items: F.when(
            line.rlike(r"\A\s*\{") & (F.get(items, 1)["text"] == sentinel),
            F.get(items, 0),
        ),
    )


def parse_normalized_fields(line: Column, allow_nan: bool = False) -> Column:
    """Parse a line into ``key``/``value`` pairs with normalised keys and string values; null if malformed.

    Keys are normalised per line, so their spelling may vary within a file.
    """
    return F.transform(
        F.map_entries(parse_strict_json_object(line, "map<string, string>", allow_nan)),
        lambda field: field.withField("key", standardize_name(field["key"])),
    )


def get_field_value(fields: Column, name: str) -> Column:
    """Return the last non-null value for the key ``name`` in the output of :func:`parse_normalized_fields`."""
    matches = F.filter(
        fields, lambda field: (field["key"] == name) & field["value"].isNotNull()
    )
    return F.try_element_at(matches, F.lit(-1))["value"]

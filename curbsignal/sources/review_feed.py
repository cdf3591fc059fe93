"""Parse the JSON Lines review feed, which may contain malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import with_pushdown_barrier, let
from curbsignal.functions.json_lines import (
    get_field_value,
    parse_strict_json_object,
    parse_normalized_fields,
)
from curbsignal.functions.parsing import parse_number, parse_local_timestamp

REVIEW_FIELDS = ["review_id", "business_id", "stars", "text", "date"]

# Read every field as a string first so that one invalid value does not affect the other fields.
_STRING_FIELDS_SCHEMA = "struct<{}>".format(
    ", ".join(f"{name}: string" for name in REVIEW_FIELDS)
)


def parse_review_feed(feed_df: DataFrame, any_spelling: bool = False) -> DataFrame:
    """Parse the JSON ``payload`` column into ``is_valid`` and the typed review columns.

    A line is valid if it is exactly one well-formed JSON object. An invalid value nulls only its own
    column. With ``any_spelling``, keys are normalized so that variants such as ``Review Id`` also match.
    Rows are parsed independently, so this needs no shuffle and supports streaming.
    """
    payload = F.col("payload")
    review = F.col("_review")
    fields = (
        let(parse_normalized_fields(payload), _build_review_struct)
        if any_spelling
        else parse_strict_json_object(payload, _STRING_FIELDS_SCHEMA)
    )
    columns = {
        "is_valid": review.isNotNull(),
        "review_id": review["review_id"],
        "business_id": review["business_id"],
        "stars": parse_number(review["stars"]),
        "text": review["text"],
        "date": parse_local_timestamp(review["date"]),
    }
    parsed_df = feed_df.withColumn("_review", with_pushdown_barrier(fields))
    return parsed_df.withColumns(columns).drop("_review")


def select_valid_reviews(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines with the raw review columns plus ``file_name``."""
    return parsed_df.filter("is_valid").select("line_no", "file_name", *REVIEW_FIELDS)


def select_invalid_lines(
    parsed_df: DataFrame, position_column: str = "line_no"
) -> DataFrame:
    """Return invalid lines for quarantine, with their source location and raw payload."""
    return parsed_df.filter(~F.col("is_valid")).select(
        "file_name", position_column, "payload"
    )


def _build_review_struct(fields: Column) -> Column:
    review = F.struct(
        *(get_field_value(fields, name).alias(name) for name in REVIEW_FIELDS)
    )
    return F.when(fields.isNotNull(), review)

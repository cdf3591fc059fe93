"""Parse daily CSV exports of service requests, whose headers vary between files.

Spark's ``from_csv`` requires a fixed schema and tolerates unclosed quotes and extra fields. Here
each record carries its own header and must be rejected if malformed, so fields are split by regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import with_pushdown_barrier, let
from curbsignal.functions.strings import empty_to_null, standardize_name
from curbsignal.sources.schemas import SERVICE_REQUESTS

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# Matches a field and its comma. \G anchors each match to the previous one, so matching stops at an unclosed quote.
_FIELD_PATTERN = rf'\G((?:{_QUOTED_PATTERN}|(?!"))[^,]*+),'

REQUEST_FIELDS = [name for name in SERVICE_REQUESTS.types if name != "line_no"]


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse the ``header`` and ``record`` columns into ``is_valid`` and the raw request columns.

    A record is invalid if it is empty, has an unclosed quote, has a different field count from its
    header, or has duplicate header names. Invalid records, empty fields and missing fields yield
    nulls. Rows are parsed independently, so this needs no shuffle and supports streaming.
    """
    header_names = F.transform(_split_fields(F.col("header")), standardize_name)
    split_record = F.struct(
        header_names.alias("names"), _split_fields(F.col("record")).alias("values")
    )
    parsed_df = exports_df.withColumn(
        "_fields", with_pushdown_barrier(let(split_record, _map_fields_by_header))
    )
    columns = {
        name: empty_to_null(F.try_element_at("_fields", F.lit(name))).try_cast(
            SERVICE_REQUESTS.types[name]
        )
        for name in REQUEST_FIELDS
    }
    return parsed_df.withColumns(
        {"is_valid": F.col("_fields").isNotNull(), **columns}
    ).drop("_fields")


def filter_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return valid records with the raw service request columns plus ``file_name``."""
    return parsed_df.filter("is_valid").select("line_no", "file_name", *REQUEST_FIELDS)


def filter_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records for quarantine, with their source location and raw text."""
    return parsed_df.filter(~F.col("is_valid")).select(
        "file_name", "line_no", "header", "record"
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if it is empty or has an unclosed quote."""
    return let(
        F.regexp_extract_all(
            F.concat(empty_to_null(record), F.lit(",")), F.lit(_FIELD_PATTERN), 1
        ),
        lambda fields: F.when(
            F.array_join(fields, ",") == record, F.transform(fields, _unquote)
        ),
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes, keeping any text after the closing quote."""

    def strip_quotes(end_pos: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, end_pos - 2), F.lit('""'), F.lit('"')
        )
        return F.concat(unescaped, F.substr(field, end_pos + 1))

    closing_quote_pos = F.length(F.regexp_substr(field, F.lit(_QUOTED_PATTERN)))
    return F.when(
        field.startswith('"'), let(closing_quote_pos, strip_quotes)
    ).otherwise(field)


def _map_fields_by_header(cut: Column) -> Column:
    names, values = cut["names"], cut["values"]
    is_valid = (F.array_size(values) == F.array_size(names)) & (
        F.array_distinct(names) == names
    )
    return F.when(is_valid, F.map_from_arrays(names, values))

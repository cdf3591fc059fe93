"""CSV, JSON Lines and Parquet I/O that avoids schema inference and preserves text exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Use RFC 4180 quoting. By default, Spark escapes with backslashes and trims whitespace on write.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Snappy-compressed Parquet and return a DataFrame that reads from it."""
    rows.write.parquet(path, mode="overwrite", compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per row, including null fields."""
    writer = rows.write.options(ignoreNullFields=False, timestampNTZFormat=_TIME_FORMAT)
    writer.json(path, mode="overwrite")


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that have a header, serializing nested columns as JSON.

    Sort order is preserved when the part files are read in file name order.
    """
    json_columns = {
        field.name: F.to_json(_column(field))
        for field in _get_nested_fields(rows.schema)
    }
    writer = rows.withColumns(json_columns).write.options(**_CSV_DIALECT)
    writer.option("timestampNTZFormat", _TIME_FORMAT).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output. Values round-trip, except that empty top-level strings become null."""
    nested_fields = _get_nested_fields(schema)
    flat_fields = [
        StructField(f.name, StringType() if f in nested_fields else f.dataType)
        for f in schema
    ]
    df = (
        spark.read.schema(StructType(flat_fields))
        .options(**CSV_READ_OPTIONS)
        .csv(path, mode="FAILFAST")
    )
    return df.withColumns(
        {f.name: F.from_json(_column(f), f.dataType) for f in nested_fields}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if _is_nested(field.dataType)]


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType | MapType | StructType)


def _column(field: StructField) -> Column:
    return F.col("`{}`".format(field.name.replace("`", "``")))

"""Read raw inputs with their declared types, regardless of file format or column naming style.

Files supply only the column names. Types come from the declared schema, so ZIP codes stay strings
and no scan is needed for type inference. Supported formats are ``parquet``, ``csv`` with a header,
``json`` lines, and ``text``, where each line becomes the ``payload`` of a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from curbsignal.functions.expressions import with_pushdown_barrier
from curbsignal.functions.json_lines import get_field_value, parse_normalized_fields
from curbsignal.functions.strings import is_blank, standardize_name
from curbsignal.operators.columns import (
    require_columns,
    normalize_column_name,
    standardize_columns,
)
from curbsignal.sources.files import CSV_READ_OPTIONS
from curbsignal.sources.numbering import SOURCE_POSITION_COLUMN, with_source_position
from curbsignal.sources.schemas import SourceSchema

# Holds the raw text of a record that cannot be parsed; null for well-formed records.
CORRUPT_RECORD_COLUMN = "_malformed"

# The most frequent undeclared JSON keys are promoted to columns. The rest go into one JSON string column.
MAX_EXTRA_COLUMNS = 100
EXTRA_FIELDS_COLUMN = "other_fields"

# With a null sentinel that no file contains, unquoted empty fields are null and quoted ones stay empty.
# Column pruning is disabled because Spark validates the field count only when it parses every field.
_CSV_OPTIONS = {
    **CSV_READ_OPTIONS,
    "nullValue": "\0null\0",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}


@dataclass(frozen=True)
class RawFormat:
    """Defines how a source's files are scanned and parsed into typed rows, in batch or streaming mode.

    ``layout`` is the file schema: the original column names (standardized keys for JSON) with declared types.
    """

    source: SourceSchema
    file_format: str
    layout: StructType
    options: dict[str, object] = field(default_factory=dict)

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        source: SourceSchema,
        paths: str | list[str],
        file_format: str,
        **options: object,
    ) -> RawFormat:
        """Discover the columns in ``paths``, raising an error if a required column is missing.

        JSON has no header, so every line is scanned for keys. ``options`` are passed to the Spark reader.
        """
        file_schema = declared_schema = StructType.fromDDL(source.ddl)
        if file_format == "json":
            file_schema = (
                _infer_json_schema(spark.read.text(paths), source) or declared_schema
            )
        elif file_format != "text":
            default_options = _CSV_OPTIONS if file_format == "csv" else {}
            file_schema = (
                spark.read.load(paths, file_format, **default_options | options).schema
                or declared_schema
            )
        require_columns(
            [normalize_column_name(name) for name in file_schema.names],
            source.required,
            str(paths),
        )
        declared_types = {column.name: column.dataType for column in declared_schema}
        typed_fields = [
            StructField(
                column.name,
                declared_types.get(normalize_column_name(column.name), column.dataType),
            )
            for column in file_schema
        ]
        return cls(source, file_format, StructType(typed_fields), options)

    @classmethod
    def of_json(cls, source: SourceSchema, column_names: Sequence[str]) -> RawFormat:
        """Build a JSON Lines format with the given declared columns, whether or not the data has them."""
        declared_schema = StructType.fromDDL(source.ddl)
        return cls(
            source, "json", StructType([declared_schema[name] for name in column_names])
        )

    @property
    def names(self) -> list[str]:
        """The standardized names of the columns in the files."""
        return [normalize_column_name(name) for name in self.layout.names]

    @property
    def needs_numbers(self) -> bool:
        """Whether ``line_no`` must be derived from record order."""
        return (
            self.file_format == "text"
            or "line_no" in self.source.types.keys() - self.names
        )

    def scan(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        """Load one row per record with a batch or streaming reader, skipping blank lines in JSON."""
        if self.file_format == "parquet":
            return reader.load(paths, "parquet", self.layout, **self.options)
        if self.file_format == "csv":
            string_schema = _build_string_schema(
                [*self.layout.names, CORRUPT_RECORD_COLUMN]
            )
            return reader.load(
                paths, "csv", string_schema, **_CSV_OPTIONS | self.options
            )
        lines_df = reader.load(paths, "text")
        return (
            lines_df.filter(~is_blank("value"))
            if self.file_format == "json"
            else lines_df
        )

    def parse(self, scanned_df: DataFrame) -> DataFrame:
        """Standardize names, cast to the declared types and add ``CORRUPT_RECORD_COLUMN``. Failed casts are null."""
        null_string = F.lit(None).cast("string")
        types = {name: column.dataType for name, column in zip(self.names, self.layout)}
        if self.file_format == "parquet":
            return standardize_columns(scanned_df).withColumn(
                CORRUPT_RECORD_COLUMN, null_string
            )
        if self.file_format == "text":
            provenance_columns = {
                name: F.col(SOURCE_POSITION_COLUMN)[name]
                for name in ("file_name", "position")
            }
            return scanned_df.withColumnRenamed("value", "payload").withColumns(
                {**provenance_columns, CORRUPT_RECORD_COLUMN: null_string}
            )
        if self.file_format == "csv":
            df = standardize_columns(scanned_df)
            typed_columns = {
                name: F.col(name).try_cast(types[name])
                for name in self.source.types
                if name in types
            }
            # Spark disallows scanning only the corrupt record column, so always reference a data column too.
            corrupt_record = F.when(
                F.col(CORRUPT_RECORD_COLUMN).isNotNull() | df[0].isNull(),
                F.col(CORRUPT_RECORD_COLUMN),
            )
            return df.withColumns(
                {**typed_columns, CORRUPT_RECORD_COLUMN: corrupt_record}
            )
        fields = F.col("_fields")
        typed_columns = {
            name: get_field_value(fields, name).try_cast(data_type)
            for name, data_type in types.items()
        }
        if EXTRA_FIELDS_COLUMN in typed_columns:
            typed_columns[EXTRA_FIELDS_COLUMN] = _serialize_extra_fields(
                fields, [name for name in types if name != EXTRA_FIELDS_COLUMN]
            )
        parsed_df = scanned_df.withColumn(
            "_fields",
            with_pushdown_barrier(
                parse_normalized_fields(F.col("value"), allow_nan=True)
            ),
        )
        flagged_df = parsed_df.withColumn(
            CORRUPT_RECORD_COLUMN, F.when(fields.isNull(), F.col("value"))
        ).drop("value")
        return flagged_df.withColumns(typed_columns).drop("_fields")

    def read(self, spark: SparkSession, paths: str | list[str]) -> DataFrame:
        """Read all records, including malformed ones. A missing ``line_no`` is set to the 1-based position."""
        scanned_df = self.scan(spark.read, paths)
        if not self.needs_numbers:
            return self.parse(scanned_df)
        return (
            self.parse(with_source_position(scanned_df))
            .select(f"{SOURCE_POSITION_COLUMN}.line_no", "*")
            .drop(SOURCE_POSITION_COLUMN)
        )


def filter_well_formed(df: DataFrame, null_markers: Sequence[str] = ()) -> DataFrame:
    """Return the successfully parsed records, replacing any ``null_markers``, such as ``NA``, with null."""
    valid_df = df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
        CORRUPT_RECORD_COLUMN
    )
    return valid_df.replace(list(null_markers), None) if null_markers else valid_df


def filter_malformed(df: DataFrame, *provenance_columns: str) -> DataFrame:
    """Return malformed records for quarantine, with ``provenance_columns`` and the raw text as ``record``."""
    return df.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
        *provenance_columns, F.col(CORRUPT_RECORD_COLUMN).alias("record")
    )


def _infer_json_schema(lines_df: DataFrame, source: SourceSchema) -> StructType:
    keys_df = lines_df.select(
        F.posexplode(F.json_object_keys("value")).alias("place", "key")
    )
    key_stats_df = keys_df.groupBy(standardize_name("key").alias("name")).agg(
        F.max("place").alias("place"), F.count("*").alias("uses")
    )
    name = F.col("name")
    is_declared = F.col("name").isin(list(source.types))
    is_valid_name = name.rlike(r"\A[a-z][a-z0-9_]*\z") & (name != EXTRA_FIELDS_COLUMN)
    ranked_df = key_stats_df.withColumn("is_plain", is_valid_name).orderBy(
        ~is_declared, ~is_valid_name, F.desc("uses"), name
    )
    top_keys = ranked_df.take(len(source.types) + MAX_EXTRA_COLUMNS + 1)
    if not top_keys and not lines_df.filter(~is_blank("value")).isEmpty():
        raise ValueError(f"The files of {source.name} hold no JSON objects.")

    extra_keys = [
        key
        for key in top_keys
        if key.name not in source.types and source.carries_other_columns
    ]
    promoted_keys = [key for key in extra_keys[:MAX_EXTRA_COLUMNS] if key.is_plain]
    columns = sorted(
        (key.place, key.name)
        for key in top_keys
        if key.name in source.types or key in promoted_keys
    )
    return _build_string_schema(
        [name for _, name in columns]
        + [EXTRA_FIELDS_COLUMN] * (len(extra_keys) > len(promoted_keys))
    )


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _serialize_extra_fields(fields: Column, known_columns: list[str]) -> Column:
    extra_fields = F.filter(fields, lambda entry: ~entry["key"].isin(known_columns))
    return F.nullif(F.to_json(extra_fields), F.lit("[]"))

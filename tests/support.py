"""Helpers for building test data, running queries and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbsignal.queries import catalog


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as plain dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def run_queries(
    spark: SparkSession, data_dir: str, names: list[str]
) -> dict[str, list[Row]]:
    """Collect the named queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str) -> list[Row]:
        return catalog()[name](spark, data_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(names, pool.map(run_query, names)))


def evaluate_column_function(
    spark: SparkSession, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to each of ``values`` and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    result_df = df.select("place", function(df["value"]))
    return [
        result for _, result in sorted(result_df.collect(), key=lambda row: row.place)
    ]


def run_duckdb_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _agree(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns}: {actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not _extract_floats(value)
    ]
    return non_float_values, [_extract_floats(value) for value in row.values()]


def _agree(left, right) -> bool:
    left_floats = _extract_floats(left)
    right_floats = _extract_floats(right)
    if left_floats and len(left_floats) == len(right_floats):
        return all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(left_floats, right_floats)
        )
    return type(left) is type(right) and left == right


def _extract_floats(value) -> list[float]:
    if isinstance(value, str) and value.startswith("POINT ("):
        return [
            float(number)
            for number in value.removeprefix("POINT (").removesuffix(")").split()
        ]
    return [value] if isinstance(value, float) else []

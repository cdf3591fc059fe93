"""Schema-agnostic helpers for adding result columns to documents and looking up documents by key."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import with_pushdown_barrier
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Skew threshold: the maximum number of copies of one row that a single task should produce.
MAX_COPIES_PER_TASK = 10_000

# This type survives a Parquet round trip, so joins on the key avoid a cast and the extra shuffle it would cause.
_KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, digest: bigint>"


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_name = f"record_{uuid.uuid4().hex}"
    staged = df.withColumn(temp_name, with_pushdown_barrier(struct_col))
    fields = staged.schema[temp_name].dataType.names
    return staged.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def row_key(docs: DataFrame) -> Column:
    """Build a compact surrogate key that is equal for identical rows and sorts by ``doc_id``, nulls last.

    Operators sort, group and join on these keys, and fetch the text only once their results are final.
    """
    columns = [F.col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
    digest = F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )
    return F.struct(F.isnull("doc_id"), "doc_id", digest).cast(_KEY_TYPE)


def fetch_rows_by_key(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``results`` to one document on ``key``, keeping the row's other columns.

    Deduplication and the join share a single shuffle of the documents. The join gets its own shuffle
    only when a key is heavily skewed, so that the key can be split across tasks.
    """
    keyed = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    deduplicated = keep_first(keyed, ["key"], order_by=["key"])
    result_cols = [name for name in results.columns if name != "key"]
    doc_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    if (
        results.groupBy("key")
        .count()
        .filter(F.col("count") > MAX_COPIES_PER_TASK)
        .count()
    ):
        return join_with_lookup(results, deduplicated, ["key"], "inner").select(
            *doc_cols, *result_cols
        )
    return results.join(deduplicated, "key").select(*doc_cols, *result_cols)

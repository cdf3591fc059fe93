"""Test that skew joins split a hot key holding at least a third of the rows across many tasks."""

import pytest
from pyspark.sql import functions as F

from curbsignal.llm import components, decontamination, simhash
from curbsignal.scratch import materialize
from tests.support import get_executed_plan, settings

# Lower the thresholds so that a few thousand rows are planned like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def stars(spark):
    """Return skewed star graphs: every third node points to root 0, and the rest to one of 100 other roots."""
    root = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100 + 1)
    nodes_df = spark.range(60_000, numPartitions=8)
    return materialize(
        nodes_df.select(F.abs(F.xxhash64("id")).alias("node"), root.alias("root")),
        "stars",
    )


def test_star_operations_use_skew_join_for_high_degree_node(spark, stars):
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(components._large_star(stars))
        assert "skew=true" in get_executed_plan(
            components._small_star(stars.toDF("root", "node"))
        )


def test_representative_selection_uses_skew_join_for_large_duplicate_group(
    spark, stars
):
    components_df = stars.select(
        F.col("node").alias("fingerprint"), F.col("node").alias("key"), "root"
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            simhash._select_representatives(components_df)
        )


def test_flag_leaks_uses_skew_join_for_heavily_duplicated_row(spark):
    doc_id = F.when(F.col("id") < 200, F.col("id")).otherwise(0).alias("doc_id")
    docs_df = spark.range(200_000, numPartitions=8).select(
        doc_id, doc_id.cast("string").alias("text")
    )
    leaks_df = docs_df.distinct().selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "1.0D AS bm25"
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            decontamination.flag_leaks(docs_df, materialize(leaks_df, "leaks"))
        )

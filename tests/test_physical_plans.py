"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from curbsignal.functions.expressions import deterministic_rand
from curbsignal.functions.geo import COORDINATES
from curbsignal.operators import cube_index
from curbsignal.operators.cube_index import CubeIndex
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first
from curbsignal.operators.spatial_joins import join_nearest
from curbsignal.queries import catalog
from tests.support import get_executed_plan, settings

# Disable auto-broadcast and lower the AQE thresholds so small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def facts(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(90_000, numPartitions=8).select(
        F.col("id").alias("line_no"),
        skewed_key.alias("key"),
        F.md5(F.col("id").cast("string")),
    )


def test_skew_join_applies_across_consecutive_operations_on_same_key(spark, facts):
    lookup_df = facts.groupBy("key").agg(F.min("line_no").alias("first"))
    with settings(spark, LARGE_TABLE_CONF):
        matched_df = join_with_lookup(
            facts, lookup_df.select("key"), ["key"], "left_semi"
        )
        aggregated_df = (
            join_with_lookup(matched_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max(F.hash("*")))
        )
        assert get_executed_plan(aggregated_df).count("skew=true") == 2


def test_spatial_join_handles_skew_when_index_cannot_be_broadcast(
    spark, facts, monkeypatch
):
    def with_random_coordinates(df, width):
        return df.withColumns(
            {
                axis: deterministic_rand("line_no", seed=seed) * width
                for seed, axis in enumerate(COORDINATES)
            }
        )

    monkeypatch.setattr(cube_index, "MAX_BROADCAST_CUBES", 0)
    points = with_random_coordinates(
        facts, F.when(F.col("key") == 0, 0.001).otherwise(1.0)
    )
    places = with_random_coordinates(
        spark.range(2_000).toDF("line_no"), 1.0
    ).withColumnRenamed("line_no", "place")
    # Each point probes eight cubes, so a dense cube only registers as skewed with many partitions.
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "200"}):
        plan = get_executed_plan(
            join_nearest(points, CubeIndex.build(places), "place", 0.5).agg(
                F.max("place")
            )
        )
    assert re.search(r"Join\(skew=true\) .*_cube", plan)


def test_broadcast_hint_depends_on_index_level_size(spark, monkeypatch):
    monkeypatch.setattr(cube_index, "MAX_BROADCAST_CUBES", 100)
    points = spark.range(2_000).select(
        deterministic_rand("id"), deterministic_rand("id", seed=1)
    )
    index = CubeIndex.build(points.toDF(*COORDINATES))
    plans = [
        index.boxes(level, level)._jdf.queryExecution().logical().toString()
        for level in (-3, 0)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_keep_first_partially_deduplicates_before_shuffle(facts):
    plan = get_executed_plan(keep_first(facts, ["key"]))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_business_any_distance",
        "requests_around_businesses",
        "business_scorecard",
        "complaint_topics_by_category",
        "popularity_bootstrap_band",
        "request_keywords",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, tiny_city, name):
    plan = get_executed_plan(catalog()[name](spark, tiny_city))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_city):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        centroids_plan = get_executed_plan(
            catalog()["approx_zip_centroids"](spark, tiny_city)
        )
        categories_plan = get_executed_plan(
            catalog()["business_category_counts"](spark, tiny_city)
        )
    assert "ReadSchema: struct<zipcode:string,lat:string,lon:string>" in centroids_plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(latitude,-90.0\)", categories_plan
    )

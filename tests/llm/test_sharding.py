"""Test shard assignment against a sequential reference implementation."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbsignal.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents
from tests.support import create_df, settings


def compute_expected_shards(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int, int]]:
    offset, row_counts, assignments = 0, Counter(), []
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((size, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    return assignments


@pytest.mark.parametrize("shards", [1, 7, 5_000])
def test_sharding_across_range_partitions_matches_sequential_reference(spark, shards):
    texts = [None, "", "é" * 900, *("x" * (n * n % 97) for n in range(600))]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_rows = (
            assign_shards(documents(spark, texts, partitions=5), shards)
            .orderBy("doc_id")
            .collect()
        )
    expected = compute_expected_shards(
        [len((text or "").encode()) + 8 for text in texts], shards
    )
    assert [(row.size, row.shard, row.slot) for row in sharded_rows] == expected
    assert [row.text for row in sharded_rows] == texts


@pytest.mark.parametrize("copies_per_task", [10, 1_000])
def test_duplicate_rows_are_distributed_across_all_shards(
    spark, monkeypatch, copies_per_task
):
    monkeypatch.setattr("curbsignal.llm.rows.MAX_COPIES_PER_TASK", copies_per_task)
    sharded_df = assign_shards(
        create_df(spark, "doc_id long, text string", [(1, "same")] * 90), 3
    )
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        divmod(n, 30) for n in range(90)
    ]


def test_written_shards_preserve_sort_order(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, ["text"] * 40), 2, order_by=[-F.col("doc_id")]
    )
    write_shards(sharded_df, f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(39, -1, -1))
    assert {file.parent.name for file in files} == {"shard=0", "shard=1"}

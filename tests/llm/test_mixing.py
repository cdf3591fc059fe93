"""Test per-source targets, the splitting tree's distribution, and the sampled data mix."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsignal.llm.mixing import mix_sources, allocate_capped_shares
from curbsignal.llm.splitting_tree import allocate_blocks, sample_hypergeometric
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import create_df


def test_capped_shares_redistribute_excess_to_other_sources():
    assert allocate_capped_shares(120, [3, 1, 2], [999, 999, 999]) == [60, 20, 40]
    assert allocate_capped_shares(120, [3, 1, 2], [30, 999, 50]) == [30, 40, 50]
    assert allocate_capped_shares(120, [1, 1], [0, 10]) == [0, 10]


@pytest.mark.parametrize(
    ("good", "population", "draws"), [(3, 10, 5), (9, 10, 4), (5, 5, 5), (4, 9, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, population, draws):
    args = [F.lit(value).cast("long") for value in (good, population, draws)]
    outcome_counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*args, F.col("id")))
        .count()
        .collect()
    )
    for outcome in range(draws + 1):
        combinations = math.comb(good, outcome) * math.comb(
            population - good, draws - outcome
        )
        assert outcome_counts.get(outcome, 0) / 20_000 == pytest.approx(
            combinations / math.comb(population, draws), abs=0.012
        )
        assert (outcome in outcome_counts) == (combinations > 0)


def test_allocates_exact_disjoint_quotas_with_variance_of_random_shuffle(spark):
    quotas, num_shards = [30_000, 0, 1, 70_006], 300
    runs = allocate_blocks(spark, quotas, num_shards, seed=1).collect()
    block_counts = np.zeros((num_shards, len(quotas)))
    for run in runs:
        block_counts[run.shard, run.source] = run.blocks
    for source, quota in enumerate(quotas):
        block_ranges = [
            range(run.first, run.first + run.blocks)
            for run in runs
            if run.source == source
        ]
        assert sorted(
            block_id for block_range in block_ranges for block_id in block_range
        ) == list(range(quota))
    assert np.ptp(block_counts.sum(axis=1)) == 1
    assert block_counts[:, 0].var() == pytest.approx(
        sum(quotas) / num_shards * 0.3 * 0.7, rel=0.25
    )


def test_mix_meets_targets_in_every_shard_and_is_independent_of_partitioning(spark):
    sources = ["hot"] * 1_500 + ["small"] * 100 + [None] * 400 + ["unlisted"] * 50
    rows = [
        (n, "word " * (1 + n % 19), "en", source) for n, source in enumerate(sources)
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows)
    weights = {"hot": 2, "small": 3, None: 1}
    mix, repartitioned_mix = (
        mix_sources(docs_df.repartition(n), weights, shards=5, block_size=30)
        for n in (1, 4)
    )
    sampled_rows = mix.rows.collect()
    assert sampled_rows == repartitioned_mix.rows.collect()

    source_sizes = Counter()
    sampled_words = defaultdict(Counter)
    doc_counts = Counter(row.doc_id for row in sampled_rows)
    for _, text, _, source in rows[:2_000]:
        source_sizes[source] += len(text.split())
    for row in sampled_rows:
        sampled_words[row.source][row.shard] += len(row.text.split())
    remaining_budget = source_sizes.total() - 2 * source_sizes["small"]
    targets = {
        "small": 2 * source_sizes["small"],
        "hot": remaining_budget * 2 / 3,
        None: remaining_budget / 3,
    }
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        targets
    )
    assert {
        source: words.total() for source, words in sampled_words.items()
    } == pytest.approx(targets, abs=19 / 2)
    assert list(sampled_words["hot"].values()) == pytest.approx(
        [targets["hot"] / 5] * 5, rel=0.2
    )
    for source, expected_counts in {
        "hot": {0, 1},
        "small": {2},
        None: {1, 2},
        "unlisted": {0},
    }.items():
        assert {
            doc_counts[row[0]] for row in rows if row[3] == source
        } == expected_counts
    assert [row.shard for row in sampled_rows] == sorted(
        row.shard for row in sampled_rows
    )
    assert (
        abs(np.corrcoef(range(300), [row.doc_id for row in sampled_rows[:300]])[0, 1])
        < 0.25
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_df(spark, DOCUMENT_SCHEMA, []), {"a": -1})

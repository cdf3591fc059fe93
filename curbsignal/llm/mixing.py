"""Mix sources by target weight into shards that are each a representative sample of the mixture.

Each source's documents are randomly ordered, repeated for as many epochs as its target requires, and split
into blocks of roughly equal size. A splitting tree allocates the exact block quotas to the shards, a
permutation maps each shard's contiguous index range to scattered blocks, and rows are shuffled within each shard.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.functions.expressions import SEED, create_literal_df
from curbsignal.llm.prefix_sums import with_prefix_sums
from curbsignal.llm.rows import fetch_rows_by_key, row_key, sanitized_text, word_count
from curbsignal.llm.splitting_tree import allocate_blocks
from curbsignal.scratch import materialize

SHARD_SIZE = 2**25
MIN_SHARDS = 32

_SOURCE_SCHEMA = "source string, source_size long, target double"


class MixResult(NamedTuple):
    """The sampled documents, and each weighted source's ``source_size`` and ``target``."""

    rows: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    volume: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    shards: int | None = None,
    block_size: int = 4096,
    seed: int = SEED,
) -> MixResult:
    """Sample whole documents so that each ``source`` contributes in proportion to ``weights``.

    The output size is ``volume`` times the total size of the weighted sources; document size is the word
    count unless ``size`` is given. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the others by weight. Each source is within half a document of its target, and no
    document is repeated until all documents from that source have been used.

    Adds ``epoch`` (0 for a document's first use) and ``shard`` columns. Each shard is one randomly ordered
    partition; by default there is one per ``SHARD_SIZE``. Null is treated as a regular source. Sources with
    no weight or zero size are excluded, and duplicate rows are sampled separately.
    """
    if min([volume, max_epochs, *weights.values()]) < 0 or block_size < 1:
        raise ValueError(
            "Weights, volume and max_epochs must not be negative, nor block_size below 1."
        )
    spark = docs.sparkSession
    source_names = [name for name, weight in weights.items() if weight > 0]
    keys_df = _build_sampling_keys(
        docs, source_names, word_count(sanitized_text()) if size is None else size, seed
    )

    size_by_source = dict(keys_df.groupBy("source").agg(F.sum("size")).collect())
    sizes = [size_by_source.get(source, 0) for source in range(len(source_names))]
    limits = [max_epochs * source_size for source_size in sizes]
    targets = allocate_capped_shares(
        volume * sum(sizes), [weights[name] for name in source_names], limits
    )
    shards = shards or max(MIN_SHARDS, math.ceil(sum(targets) / SHARD_SIZE))

    quotas = [math.ceil(target / block_size) for target in targets]
    block_shards_df = materialize(
        _map_blocks_to_shards(spark, quotas, shards, seed), "block-owners"
    )
    sampled_keys_df = _sample_documents(keys_df, sizes, targets, block_size).join(
        block_shards_df, ["source", "block"]
    )
    sampled_df = fetch_rows_by_key(
        sampled_keys_df.select("key", "epoch", "shard"), docs
    )
    sort_key = F.xxhash64(F.lit(seed), F.lit("within shard"), row_key(sampled_df))
    summary_df = create_literal_df(
        spark, zip(source_names, sizes, targets), _SOURCE_SCHEMA
    )
    return MixResult(
        sampled_df.repartitionById(shards, "shard").sortWithinPartitions(sort_key),
        summary_df,
    )


def allocate_capped_shares(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Split ``total`` by positive weights, capping each share at its limit and redistributing the excess."""
    order = sorted(
        range(len(weights)), key=lambda index: limits[index] / weights[index]
    )
    remaining_weights = list(accumulate(weights[index] for index in reversed(order)))
    shares = [0.0] * len(weights)
    for index in order:
        shares[index] = float(
            min(limits[index], total * weights[index] / remaining_weights.pop())
        )
        total -= shares[index]
    return shares


def _build_sampling_keys(
    docs: DataFrame, source_names: Sequence[str | None], size: Column, seed: int
) -> DataFrame:
    """Return each document's row key, size, source ID and random sort key."""
    source_ids_df = create_literal_df(
        docs.sparkSession, enumerate(source_names), "source int, listed string"
    )
    keys_df = docs.select(
        row_key(docs).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.col("source").cast("string").alias("name"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    joined_df = keys_df.join(
        F.broadcast(source_ids_df), F.col("name").eqNullSafe(F.col("listed"))
    )
    return materialize(joined_df.drop("name", "listed"), "sizes")


def _sample_documents(
    keys_df: DataFrame, sizes: Sequence[int], targets: Sequence[float], block_size: int
) -> DataFrame:
    """Return a row, with its block, per document and epoch whose midpoint offset is below the source's target."""
    sources_df = create_literal_df(
        keys_df.sparkSession,
        zip(range(len(sizes)), accumulate(sizes, initial=0), sizes, targets),
        "source int, source_start long, source_size long, target double",
    )
    offsets_df, _ = with_prefix_sums(keys_df, ["source", "draw", "size", "key"])
    num_epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    candidates_df = offsets_df.join(
        F.broadcast(sources_df.filter("target > 0")), "source"
    )
    candidates_df = candidates_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1))
    )
    source_offset = (
        F.col("epoch") * F.col("source_size") + F.col("offset") - F.col("source_start")
    )
    sampled_df = candidates_df.filter(
        source_offset + F.col("size") / 2 < F.col("target")
    )
    return sampled_df.select(
        "key", "source", "epoch", F.floor(source_offset / block_size).alias("block")
    )


def _map_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Map every ``(source, block)`` to a shard, scattering each allocated range with an affine permutation."""
    rng = random.Random(seed)
    permutations_df = create_literal_df(
        spark,
        [
            (source, quota, *_affine_permutation(quota, rng))
            for source, quota in enumerate(quotas)
            if quota
        ],
        "source int, quota long, stride long, shift long",
    )
    allocations_df = allocate_blocks(spark, quotas, shards, seed).join(
        F.broadcast(permutations_df), "source"
    )
    block_indices = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    block = (
        F.col("number").cast("decimal(18)") * F.col("stride") + F.col("shift")
    ) % F.col("quota")
    repartitioned_df = allocations_df.repartitionById(
        min(shards, spark.sparkContext.defaultParallelism), "shard"
    )
    return repartitioned_df.withColumn("number", block_indices).select(
        "source", block.cast("long").alias("block"), "shard"
    )


def _affine_permutation(length: int, rng: random.Random) -> tuple[int, int]:
    """Return a random stride and shift such that ``(stride * n + shift) % length`` permutes ``range(length)``."""
    while math.gcd(stride := rng.randrange(1, length + 1), length) != 1:
        pass
    return stride, rng.randrange(length)

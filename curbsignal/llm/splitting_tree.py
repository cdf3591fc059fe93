"""Randomly allocate exact source quotas across shards using multivariate hypergeometric splits.

Shuffling all blocks and splitting them into equal shards would give each shard multivariate hypergeometric
per-source counts. The tree samples the same distribution from the counts alone: the root holds every
source's quota, and each node splits its blocks between the two halves of its shard range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.functions.expressions import create_literal_df, let, deterministic_rand

_BLOCK_RANGES_TYPE = "array<struct<source:int,first:bigint,blocks:bigint>>"

# Outcomes this many standard deviations from the mean have negligible probability at double precision.
_WINDOW_STDDEVS = 10


def allocate_blocks(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return ``(shard, source, first, blocks)`` rows giving the range of each source's blocks in each shard.

    Sources are identified by their index in ``quotas``. A source's ranges are disjoint and cover its quota
    exactly, and shard totals differ by at most one block.
    """
    ranges = [
        {"source": source, "first": 0, "blocks": quota}
        for source, quota in enumerate(quotas)
        if quota
    ]
    nodes = create_literal_df(
        spark,
        [(0, num_shards, ranges)],
        f"low int, high int, runs {_BLOCK_RANGES_TYPE}",
    )
    blocks_per_shard, remainder = divmod(sum(quotas), num_shards)

    def block_offset(shard: Column) -> Column:
        return shard.cast("long") * blocks_per_shard + F.least(shard, F.lit(remainder))

    low, high = F.col("low"), F.col("high")
    middle = low + F.shiftright(high - low, 1)
    node_size, left_size = (
        block_offset(end) - block_offset(low) for end in (high, middle)
    )
    left_counts = _sample_multivariate_hypergeometric(
        F.col("runs"), node_size, left_size, F.xxhash64(F.lit(seed), low, high)
    )
    children = let(
        left_counts,
        lambda left: F.array(
            _child_node(low, middle, _range_head, left),
            _child_node(middle, high, _range_tail, left),
        ),
    )
    for _ in range((num_shards - 1).bit_length()):
        nodes = nodes.select(F.inline(children)).filter(low < high)
    return nodes.select(low.alias("shard"), F.inline("runs"))


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``successes`` appear in ``draws`` draws from ``population``, seeded by ``key``.

    Uses the Gumbel-max trick: one pass over the possible outcomes derives each log-probability from the
    previous one, adds Gumbel noise, and keeps the argmax.
    """
    mean = successes.cast("double") * draws / population
    half_width = _WINDOW_STDDEVS * (F.sqrt(mean) + 2)
    min_outcome = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - half_width)
    )
    max_outcome = F.least(successes, draws, F.ceil(mean + half_width))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        score = acc.level - F.log(-F.log(deterministic_rand(key, outcome)))
        pmf_ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
        pmf_ratio /= population - successes - draws + outcome + 1
        argmax = F.when(score > acc.best, outcome).otherwise(acc.winner)
        return _named_struct(
            level=acc.level + F.log(pmf_ratio),
            best=F.greatest(score, acc.best),
            winner=argmax,
        )

    initial = _named_struct(
        level=F.lit(0.0), best=F.lit(float("-inf")), winner=min_outcome
    )
    return F.aggregate(
        F.sequence(min_outcome, max_outcome), initial, update_argmax
    ).winner


def _sample_multivariate_hypergeometric(
    ranges: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of blocks drawn from each range, conditioning each count on the previous ones."""

    def sample_range(acc: Column, run: Column) -> Column:
        return let(
            sample_hypergeometric(
                run.blocks, acc.population, acc.draws, F.xxhash64(key, run.source)
            ),
            lambda drawn: _named_struct(
                population=acc.population - run.blocks,
                draws=acc.draws - drawn,
                counts=F.array_append(acc.counts, drawn),
            ),
        )

    initial = _named_struct(
        population=population, draws=draws, counts=F.array().cast("array<bigint>")
    )
    return F.aggregate(ranges, initial, sample_range).counts


def _child_node(low: Column, high: Column, slice_range, drawn: Column) -> Column:
    ranges = F.filter(
        F.zip_with("runs", drawn, slice_range), lambda run: run.blocks > 0
    )
    return _named_struct(low=low, high=high, runs=ranges)


def _range_head(run: Column, drawn: Column) -> Column:
    return _named_struct(source=run.source, first=run.first, blocks=drawn)


def _range_tail(run: Column, drawn: Column) -> Column:
    return _named_struct(
        source=run.source, first=run.first + drawn, blocks=run.blocks - drawn
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))

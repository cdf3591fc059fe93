"""Euclidean k-means in which all restarts and values of k share each pass over the data.

MLlib's ``KMeans`` has no restarts, so the best of ten restarts for six values of k would scan the data
sixty times per iteration. Here one pass updates every run that has not converged. Initial centroids are
sampled from all points, also in shared passes, so a small, distant cluster is found regardless of table
size. Only centroids and per-cluster sums are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import register_pickle_by_value
from curbsignal.functions.expressions import SEED, nested_literal
from curbsignal.operators.feature_blocks import (
    FeatureBlock,
    BlockAggregation,
    passes_over,
)
from curbsignal.scratch import materialize

register_pickle_by_value(__name__)

# Squared distances below this threshold are treated as floating-point rounding error.
_SAME_POINT = 1e-13


@dataclass(frozen=True)
class KMeansResult:
    """A clustering: rows are assigned to the nearest of ``centres``, giving ``means`` and ``sizes``.

    ``inertia`` is the sum of squared distances to the nearest of ``means``, set once the run has finished.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float = math.inf


class _ClusterStats(NamedTuple):
    """Sums over the rows nearest to each mean; ``strays`` counts rows reassigned from another cluster."""

    sizes: np.ndarray
    inertia: np.ndarray
    strays: np.ndarray
    vector_sums: np.ndarray

    @classmethod
    def from_table(cls, table: np.ndarray) -> _ClusterStats:
        """Unpack the ``np.column_stack`` layout used to aggregate the statistics across tasks."""
        return cls(*table[:, :3].T, table[:, 3:])


def fit_kmeans(
    rows: DataFrame,
    width: int,
    k_values: Sequence[int],
    starts: int = 10,
    max_iterations: int = 300,
    seed: int = SEED,
) -> list[KMeansResult]:
    """Return the lowest-inertia clustering out of ``starts`` runs for each of ``k_values``.

    ``rows`` must have a unique ``line_no`` and ``features`` of ``width`` dimensions. A clustering has
    fewer than k clusters only if there are fewer than k distinct points. Empty input gives an empty list.
    A run stops when no cluster assignment would change, or after ``max_iterations``.
    """
    # Each point's label seeds its random draws, making them independent of partitioning.
    point_hash = F.xxhash64(F.lit(seed), F.min("line_no")).alias("label")
    distinct_df = rows.groupBy("features").agg(F.count("*").alias("weight"), point_hash)
    points_df = materialize(distinct_df, "distinct-points")
    point_count = points_df.count()
    if not point_count:
        return []

    with passes_over(points_df, point_count) as aggregate_blocks:
        centroids = _spread_seeds(
            [k for k in k_values for _ in range(starts)], width, aggregate_blocks
        )
        runs = _run_lloyd_iterations(centroids, aggregate_blocks, max_iterations)
    runs_by_k = (
        runs[offset : offset + starts] for offset in range(0, len(runs), starts)
    )
    return [min(candidates, key=lambda run: run.inertia) for candidates in runs_by_k]


def assign_clusters(rows: DataFrame, clustering: KMeansResult) -> DataFrame:
    """Add ``cluster_id`` and the ``squared_distance`` to that cluster's mean.

    Clusters are numbered from 0 by descending size, with ties broken by smallest ``line_no``.
    """
    centroids = clustering.centres
    means = clustering.means

    @F.arrow_udf("struct<cluster: int, distance: double>")
    def find_nearest_cluster(batch: pa.Array) -> pa.Array:
        block = FeatureBlock.from_arrow(batch)
        cluster = _squared_distances(block, centroids).argmin(axis=0)
        distance = np.take_along_axis(
            _squared_distances(block, means), cluster[None], axis=0
        )[0]
        fields = [pa.array(cluster, pa.int32()), pa.array(distance)]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    assigned_df = rows.withColumn("_located", find_nearest_cluster("features"))
    cluster = F.col("_located.cluster")
    sizes = clustering.sizes.tolist()
    has_ties = len(set(sizes)) < len(sizes)
    min_line_nos = (
        dict(assigned_df.groupBy(cluster).min("line_no").collect()) if has_ties else {}
    )
    order = sorted(
        range(len(sizes)),
        key=lambda old_id: (-sizes[old_id], min_line_nos.get(old_id, 0)),
    )
    new_ids = nested_literal(np.argsort(order).tolist(), "array<int>")
    return assigned_df.withColumns(
        {"cluster_id": new_ids[cluster], "squared_distance": F.col("_located.distance")}
    ).drop("_located")


def cluster_rows(rows: DataFrame, width: int, k: int, seed: int = SEED) -> DataFrame:
    """Fit ``k`` clusters and assign the rows to them. ``rows`` is scanned more than once."""
    clusterings = fit_kmeans(rows, width, [k], seed=seed)
    if not clusterings:
        return rows.withColumns(
            {"cluster_id": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    return assign_clusters(rows, clusterings[0])


def _spread_seeds(
    k_values: Sequence[int], width: int, aggregate_blocks: BlockAggregation
) -> list[np.ndarray]:
    """Initialize centroids with greedy k-means++, for one run per entry in ``k_values``.

    At each step, one pass samples candidates for all runs and a second picks the lowest-inertia one per run.
    """
    centroids = [np.empty((0, width))] * len(k_values)
    for step in range(max(k_values)):
        active = {
            run: centroids[run]
            for run, k in enumerate(k_values)
            if step < k and len(centroids[run]) == step
        }
        counts = {
            run: 2 + int(math.log(k_values[run])) if step else 1 for run in active
        }
        candidates = _sample_candidate_centroids(
            active, counts, width, aggregate_blocks
        )
        if not candidates:
            break
        selected = (
            _select_best_candidates(active, candidates, aggregate_blocks)
            if step
            else candidates
        )
        for run, point in selected.items():
            centroids[run] = np.vstack([centroids[run], point])
    return centroids


def _sample_candidate_centroids(
    centroids: dict[int, np.ndarray],
    counts: dict[int, int],
    width: int,
    aggregate_blocks: BlockAggregation,
) -> dict[int, np.ndarray]:
    """Sample points per run in proportion to weight times squared distance to the nearest centroid.

    Runs with no remaining points to sample are omitted.
    """

    def compute_priorities(block: FeatureBlock) -> Iterable[np.ndarray]:
        for run, run_centroids in centroids.items():
            min_distances = (
                _squared_distances(block, run_centroids).min(axis=0)
                if len(run_centroids)
                else 1.0
            )
            sampling_weights = (
                block.weights * min_distances * (min_distances > _SAME_POINT)
            )
            for trial in range(counts[run]):
                yield sampling_weights / _exponential_noise(
                    block.labels, [run, len(run_centroids), trial]
                )

    samples = np.split(
        _select_top_priority_points(compute_priorities, width, aggregate_blocks),
        np.cumsum(list(counts.values()))[:-1],
    )
    return {
        run: points[:, 1:]
        for run, points in zip(centroids, samples)
        if points[0, 0] > 0
    }


def _select_best_candidates(
    centroids: dict[int, np.ndarray],
    candidates: dict[int, np.ndarray],
    aggregate_blocks: BlockAggregation,
) -> dict[int, np.ndarray]:
    def compute_inertias(block: FeatureBlock) -> np.ndarray:
        min_distances = {
            run: _squared_distances(block, centroids[run]).min(axis=0)
            for run in candidates
        }
        updated = (
            np.minimum(min_distances[run], _squared_distances(block, points))
            for run, points in candidates.items()
        )
        return np.concatenate([distances @ block.weights for distances in updated])

    inertias = np.split(
        aggregate_blocks(compute_inertias),
        np.cumsum(list(map(len, candidates.values())))[:-1],
    )
    return {
        run: points[inertia.argmin()]
        for (run, points), inertia in zip(candidates.items(), inertias)
    }


def _select_top_priority_points(
    priority_fn: Callable[[FeatureBlock], Iterable[np.ndarray]],
    width: int,
    aggregate_blocks: BlockAggregation,
) -> np.ndarray:
    """Return one row per array from ``priority_fn``: the maximum priority, followed by its point."""

    def select_block_maxima(block: FeatureBlock) -> np.ndarray:
        maxima, row_indices = zip(
            *(
                (priorities.max(), priorities.argmax())
                for priorities in priority_fn(block)
            )
        )
        return np.column_stack([maxima, _to_dense_rows(block, row_indices, width)])

    return aggregate_blocks(
        select_block_maxima, lambda a, b: np.where(a[:, :1] >= b[:, :1], a, b)
    )


def _exponential_noise(hashes: np.ndarray, salt: Sequence[int]) -> np.ndarray:
    """Map each hash to an exponentially distributed value that differs for each ``salt``."""
    xor_mask, multiplier = np.random.SeedSequence(salt).generate_state(2, np.uint64)
    mixed = (hashes.view(np.uint64) ^ xor_mask) * (multiplier | np.uint64(1))
    return -np.log(((mixed >> np.uint64(12)) + 0.5) / 2.0**52)


def _run_lloyd_iterations(
    initial_centroids: Sequence[np.ndarray],
    aggregate_blocks: BlockAggregation,
    max_iterations: int,
) -> list[KMeansResult]:
    """Run Lloyd's algorithm for all runs at once. Each run is evaluated one last time before it stops."""
    runs = [
        KMeansResult(centroids, centroids, np.zeros(len(centroids)))
        for centroids in initial_centroids
    ]
    for iteration in range(max_iterations + 1):
        active = {
            index: run for index, run in enumerate(runs) if math.isinf(run.inertia)
        }
        if not active:
            break
        run_stats = _compute_run_stats(list(active.values()), aggregate_blocks)
        for (index, run), stats in zip(active.items(), run_stats):
            converged = run.sizes.all() and not stats.strays.any()
            if converged or iteration == max_iterations:
                runs[index] = replace(run, inertia=float(stats.inertia.sum()))
            else:
                runs[index] = KMeansResult(
                    run.means, _update_centroids(stats, aggregate_blocks), stats.sizes
                )
    return runs


def _compute_run_stats(
    runs: Sequence[KMeansResult], aggregate_blocks: BlockAggregation
) -> list[_ClusterStats]:
    """Compute cluster statistics for all ``runs`` in a single pass."""
    pairs = [(run.centres, run.means) for run in runs]

    def compute_stats(block: FeatureBlock) -> np.ndarray:
        return np.vstack(
            [np.column_stack(_compute_block_stats(block, *pair)) for pair in pairs]
        )

    offsets = np.cumsum([len(run.means) for run in runs])
    return [
        _ClusterStats.from_table(table)
        for table in np.split(aggregate_blocks(compute_stats), offsets[:-1])
    ]


def _compute_block_stats(
    block: FeatureBlock, centroids: np.ndarray, means: np.ndarray
) -> _ClusterStats:
    distances = _squared_distances(block, means)
    nearest = distances.argmin(axis=0)
    membership = (np.arange(len(means))[:, None] == nearest) * block.weights
    return _ClusterStats(
        sizes=membership.sum(axis=1),
        inertia=membership @ distances.min(axis=0),
        strays=membership
        @ (nearest != _squared_distances(block, centroids).argmin(axis=0)),
        vector_sums=block.combine_rows(membership, means.shape[1]),
    )


def _update_centroids(
    totals: _ClusterStats, aggregate_blocks: BlockAggregation
) -> np.ndarray:
    """Compute cluster means, reinitializing each empty cluster at the point farthest from its nearest mean."""
    means = totals.vector_sums / np.maximum(totals.sizes, 1)[:, None]
    has_mean = totals.sizes > 0

    def compute_min_distances(block: FeatureBlock) -> Iterable[np.ndarray]:
        yield _squared_distances(block, means[has_mean]).min(axis=0)

    for cluster in np.flatnonzero(~has_mean):
        means[cluster] = _select_top_priority_points(
            compute_min_distances, means.shape[1], aggregate_blocks
        )[0, 1:]
        has_mean[cluster] = True
    return means


def _squared_distances(block: FeatureBlock, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (
        block.row_sums(block.values**2) + (centroids**2).sum(axis=1)[:, None]
    )
    return np.maximum(squared_norms - 2 * block.dot(centroids), 0)


def _to_dense_rows(
    block: FeatureBlock, row_indices: Sequence[int], width: int
) -> np.ndarray:
    points = np.zeros((len(row_indices), width))
    for point, row in zip(points, row_indices):
        entries = slice(*block.rows.searchsorted([row, row + 1]))
        point[block.columns[entries]] = block.values[entries]
    return points

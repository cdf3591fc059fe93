"""A hierarchical index for Hamming-distance search over fingerprints in Gray order (Tang et al., 2015).

Adjacent values in Gray order share long prefixes, even where a high bit changes. Each index node stores
the bits common to all its descendants as a mask and a pattern, excluding bits already stored by its
ancestors. A search accumulates the Hamming distance as it descends and prunes a subtree as soon as the
distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.llm.components import EDGE_SCHEMA, contract_edges
from curbsignal.operators.ranking import with_global_row_number
from curbsignal.scratch import materialize

FAN_OUT = 4
MIN_PAGE, MAX_PAGE = 2**10, 2**16

# The top-level index is sent to every task, at about 20 bytes per page. Page size grows to stay within this cap.
MAX_PAGES = 2**21

_MAX_FRONTIER_SIZE = 2**14
_PROBE_SCHEMA = "page int, home int, fingerprints array<long>"


class GrayIndex:
    """An index over leaves in Gray order. A leaf's mask marks its known bits (all bits for a fingerprint)."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        self.leaves = len(patterns)
        patterns = patterns.view(np.uint64)
        masks = ~np.zeros_like(patterns) if masks is None else masks.view(np.uint64)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        while (level_size := len(patterns)) > 1 or not self.levels:
            padded = np.pad(
                [patterns, masks], [(0, 0), (0, -level_size % FAN_OUT)], "edge"
            )
            patterns, masks = padded.reshape(2, -1, FAN_OUT)
            common_mask = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            if len(patterns) == 1:
                common_mask[:] = 0
            self.levels.insert(0, (level_size, patterns, masks & ~common_mask[:, None]))
            patterns, masks = patterns[:, 0], common_mask

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and leaf indices of all pairs within ``max_distance``, in bounded batches."""
        queries, num_queries = queries.view(np.uint64), len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, np.intp),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (depth, *(column[_MAX_FRONTIER_SIZE:] for column in frontier))
                )
            query_ids, nodes, distances = (
                column[:_MAX_FRONTIER_SIZE] for column in frontier
            )
            if depth == len(self.levels):
                yield query_ids, nodes
                continue
            level_size, patterns, masks = self.levels[depth]
            differing_bits = (
                patterns.take(nodes, axis=0) ^ queries[query_ids, None]
            ) & masks.take(nodes, axis=0)
            distances = np.bitwise_count(differing_bits) + distances[:, None]
            children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (children < level_size)
            )
            stack.append(
                (
                    depth + 1,
                    query_ids[candidates // FAN_OUT],
                    children.take(candidates),
                    distances.take(candidates),
                )
            )


def with_gray_rank(df: DataFrame, bits: Column) -> DataFrame:
    """Add a signed ``rank`` column that sorts the 64-bit ``bits`` values in reflected Gray code order."""
    df = df.withColumn("rank", bits)
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return df.withColumn("rank", F.col("rank").bitwiseXOR(-(2**63)))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, page_size: int | None = None
) -> DataFrame:
    """Return ``(node, root)`` edges that connect fingerprints within ``max_distance`` bits, directly or transitively.

    The input must be materialized and have distinct ``fingerprint`` values. These are sorted by Gray rank and
    split into equal-sized pages, so dense clusters of near-duplicates do not cause skew. The top-level index,
    with one leaf per page, routes each fingerprint to the later pages that could contain a neighbour. Each
    page indexes its own fingerprints, searches the incoming probes, and contracts the matches to star graphs.
    """
    spark = fingerprints_df.sparkSession
    num_fingerprints = fingerprints_df.count()
    if num_fingerprints == 0:
        return spark.createDataFrame([], EDGE_SCHEMA)
    target_page_size = (
        num_fingerprints // (2 * spark.sparkContext.defaultParallelism) + 1
    )
    page_size = max(
        page_size or min(max(target_page_size, MIN_PAGE), MAX_PAGE),
        -(-num_fingerprints // MAX_PAGES),
    )
    pages = materialize(_build_pages(fingerprints_df, page_size), "gray-pages")

    summaries = pages.select("page", "pattern", "mask").toArrow().sort_by("page")
    top_index = GrayIndex(summaries["pattern"].to_numpy(), summaries["mask"].to_numpy())
    partitioned_pages = pages.select("page", "fingerprints").repartitionById(
        top_index.leaves, "page"
    )
    probes = partitioned_pages.mapInArrow(
        partial(_route_probes, top_index, max_distance), _PROBE_SCHEMA
    )
    partitioned_probes = probes.repartitionById(
        top_index.leaves, "page"
    ).sortWithinPartitions(F.desc("home"))
    return partitioned_probes.mapInArrow(
        partial(_search_page, max_distance), EDGE_SCHEMA
    )


def _build_pages(fingerprints_df: DataFrame, page_size: int) -> DataFrame:
    ranked = with_gray_rank(fingerprints_df.select("fingerprint"), F.col("fingerprint"))
    numbered = with_global_row_number(ranked, ["rank"], "position")
    and_bits = F.bit_and("fingerprint")
    or_bits = F.bit_or("fingerprint")
    return numbered.groupBy(
        F.expr(f"int((position - 1) div {page_size})").alias("page")
    ).agg(
        and_bits.alias("pattern"),
        F.bitwise_not(and_bits.bitwiseXOR(or_bits)).alias("mask"),
        F.sort_array(
            F.collect_list(F.struct("position", "fingerprint"))
        ).fingerprint.alias("fingerprints"),
    )


def _route_probes(
    top: GrayIndex, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own page and to every later page that may contain a neighbour."""
    for batch in batches:
        for source_page, fingerprints in zip(
            batch["page"].to_pylist(), batch["fingerprints"]
        ):
            fingerprints = fingerprints.values.to_numpy()
            matches = top.search(fingerprints, max_distance)
            probe_keys = np.sort(
                np.concatenate(
                    [
                        (page * len(fingerprints) + idx)[page >= source_page]
                        for idx, page in matches
                    ]
                )
            )
            page_ids, fingerprint_ids = np.divmod(probe_keys, len(fingerprints))
            target_pages, offsets = np.unique(page_ids, return_index=True)
            probes = pa.ListArray.from_arrays(
                np.append(offsets, len(probe_keys)), fingerprints[fingerprint_ids]
            )
            source_pages = np.full(len(target_pages), source_page, np.int32)
            yield pa.record_batch(
                {
                    "page": target_pages.astype(np.int32),
                    "home": source_pages,
                    "fingerprints": probes,
                }
            )


def _search_page(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match probes against one page. The first row must hold the page's own fingerprints, which are also probes."""
    index = None
    for batch in batches:
        if index is None:
            page_fingerprints = batch["fingerprints"][0].values.to_numpy()
            index = GrayIndex(page_fingerprints)
        probes = batch["fingerprints"].flatten().to_numpy()
        for probe_ids, match_ids in index.search(probes, max_distance):
            yield contract_edges(probes[probe_ids], page_fingerprints[match_ids])

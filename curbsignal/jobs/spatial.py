"""Jobs that match requests to businesses and analyse the matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import run_concurrently
from curbsignal.functions.geo import COORDINATES
from curbsignal.operators.binning import Extent
from curbsignal.operators.joins import overall
from curbsignal.plans import clusters, hotspots, matching
from curbsignal.sources.folders import OutputFolder


def match_requests(
    requests: DataFrame,
    businesses: DataFrame,
    outputs: OutputFolder,
    radius_miles: float = matching.RADIUS_MILES,
) -> DataFrame:
    """Match requests to the nearest business within the radius, write the matches and report the match rate."""
    index = matching.business_index(businesses)
    matches = outputs.publish(
        "matches", matching.match_requests(requests, index, radius_miles)
    )
    located_count = matching.located_requests(requests).count()
    matched_count = matches.count()
    outputs.report(
        "matches",
        radius_miles=radius_miles,
        located=located_count,
        matched=matched_count,
        match_percent=100 * matched_count / located_count if located_count else None,
    )
    return matches


def hotspot_report(stored_matches: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the hotspot, trend and category tables, and return one row of summary metrics.

    The ``closest_categories`` table is skipped if the matches have no ``distance_miles`` column.
    """
    matches = hotspots.prepare_matches(stored_matches)
    extent = Extent.of(matches.select(*COORDINATES))
    base_tables = {
        "grid_counts": hotspots.grid_counts(matches, extent),
        "hexbin_counts": hotspots.hexbin_counts(matches, extent),
        "complaints_per_business": hotspots.complaints_per_business(matches),
        "cell_density": hotspots.cell_density(matches),
        "top_categories": hotspots.top_categories(matches),
    }
    if "distance_miles" in matches.columns:
        base_tables["closest_categories"] = hotspots.closest_categories(matches)
    tables = _publish_all(base_tables, outputs)
    derived_tables = {
        "top_hotspots": hotspots.top_hotspots(tables["grid_counts"]),
        "popularity_trend": hotspots.popularity_trend(
            tables["complaints_per_business"]
        ),
        "density_trend": hotspots.density_trend(tables["cell_density"]),
    }
    tables |= _publish_all(derived_tables, outputs)
    summary = outputs.write_table("headlines", _summary_metrics(tables))
    outputs.report("headlines", **summary.first().asDict())
    return summary


def cluster_report(
    matches: DataFrame,
    stop_words: Sequence[str],
    outputs: OutputFolder,
    cluster_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Cluster matches by text, write the assignments and summaries, and return the category-by-cluster table.

    Each cluster is named after its most frequent service, unless ``cluster_names`` has an entry for its id.
    """
    input_df = matches.select(
        "line_no", "service_name", "full_text", matching.NEAREST_CATEGORY
    )
    clustered = clusters.cluster_by_text(input_df, stop_words).drop("full_text")
    clustered = outputs.publish("request_clusters", clustered)
    summaries = clusters.summarize_clusters(clustered, cluster_names)
    tables = {
        "clusters": summaries,
        "cluster_top_services": clusters.cluster_top_services(clustered),
        "category_patterns": clusters.category_patterns(clustered, summaries),
    }
    return _publish_all(tables, outputs)["category_patterns"]


def _publish_all(
    tables: Mapping[str, DataFrame], outputs: OutputFolder
) -> dict[str, DataFrame]:
    writes = [partial(outputs.publish, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(outputs.spark, writes)))


def _summary_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    row_count = F.count("*")
    top_category = F.min_by("category", "rank")
    metrics = {
        "matched": ("grid_counts", F.zeroifnull(F.sum("request_count"))),
        "occupied_cells": ("grid_counts", row_count),
        "hexagons": ("hexbin_counts", row_count),
        "businesses": ("complaints_per_business", row_count),
        "density_cells": ("cell_density", row_count),
        "top_cell_count": ("grid_counts", F.max("request_count")),
        "popularity_slope": ("popularity_trend", F.max("slope")),
        "density_slope": ("density_trend", F.max("slope")),
        "density_correlation": ("density_trend", F.max("correlation")),
        "top_category": ("top_categories", top_category),
        "closest_category": ("closest_categories", top_category),
    }
    null_string = F.lit(None).cast("string")
    columns = [
        (overall(tables[table], aggregate) if table in tables else null_string).alias(
            name
        )
        for name, (table, aggregate) in metrics.items()
    ]
    return tables["grid_counts"].sparkSession.range(1, numPartitions=1).select(*columns)

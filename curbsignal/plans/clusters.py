"""Cluster matched requests by text, location and numeric features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import collect_bounded
from curbsignal.functions.expressions import nested_literal, create_literal_df
from curbsignal.functions.rules import Rules, contains_any
from curbsignal.operators.counting import (
    most_frequent,
    top_values_per_group,
    zero_filled_counts,
)
from curbsignal.operators.feature_blocks import dense_features, sparse_features
from curbsignal.operators.kmeans import cluster_rows, fit_kmeans
from curbsignal.operators.statistics import with_z_scores
from curbsignal.operators.vectorizer import Vectorizer
from curbsignal.plans.classification import with_request_terms
from curbsignal.plans.hotspots import TOP_SERVICES, impute_business_attributes
from curbsignal.plans.matching import NEAREST_CATEGORY
from curbsignal.scratch import materialize

CLUSTER_COUNT = 5
ELBOW_CLUSTER_COUNTS = range(2, 8)
TEXT_VOCABULARY_SIZE = 1_000

# Standardised feature names mapped to their source columns.
LOCATION_FEATURES = {"z_latitude": "latitude", "z_longitude": "longitude"}
MATCH_FEATURES = {
    **LOCATION_FEATURES,
    "z_distance": "distance_miles",
    "z_stars": "nearest_stars",
    "z_review_count": "nearest_review_count",
}

# Themes used to label text clusters, mapped to the substrings that match each theme.
THEME_RULES: Rules = {
    "Infrastructure": (
        "road",
        "pothole",
        "street l",
        "lamp",
        "signal",
        "drain",
        "hydrant",
        "curb",
    ),
    "Maintenance": (
        "maintenance",
        "upkeep",
        "repair",
        "graffiti",
        "mowing",
        "weeds",
        "paint",
    ),
    "Illegal Dumping": ("dump", "litter", "debris", "derelict", "abandoned"),
    "Information Requests": ("information", "inquiry", "question", "callback"),
    "Waste Collection": (
        "trash",
        "rubbish",
        "recycl",
        "pickup",
        "collection",
        "garbage",
    ),
}


def cluster_by_text(
    matches: DataFrame, stop_words: Sequence[str], k: int = CLUSTER_COUNT
) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` from k-means on the TF-IDF of ``full_text``."""
    documents = with_request_terms(matches, stop_words)
    documents = materialize(documents, "request-terms")
    vectorizer = Vectorizer.fit(documents, TEXT_VOCABULARY_SIZE)
    vectors = vectorizer.transform(documents).withColumn(
        "features", sparse_features("vector")
    )
    vectors = materialize(vectors.drop("terms", "vector"), "request-vectors")
    return cluster_rows(vectors, len(vectorizer.terms), k).drop("features")


def summarize_clusters(
    clustered: DataFrame, names: Mapping[int, str] | None = None
) -> DataFrame:
    """Return each cluster's size and its name from ``names``, defaulting to its most frequent service."""
    service_counts = clustered.groupBy("cluster_id", "service_name").count()
    cluster_name = F.coalesce(
        _lookup_cluster_name(names or {}), most_frequent("service_name", "count")
    )
    return service_counts.groupBy("cluster_id").agg(
        cluster_name.alias("cluster_name"), F.sum("count").alias("cluster_size")
    )


def cluster_top_services(clustered: DataFrame, k: int = TOP_SERVICES) -> DataFrame:
    """Return the ``k`` most frequent services in each cluster."""
    top_services = top_values_per_group(clustered, ["cluster_id"], "service_name", k)
    return top_services.select(
        "cluster_id",
        "rank",
        "service_name",
        F.col("count").alias("request_count"),
        F.col("group_size").alias("cluster_size"),
    )


def category_patterns(clustered: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count requests per business category and cluster, including zero counts.

    ``clusters`` is the output of :func:`summarize_clusters`.
    """
    counts = clustered.groupBy(NEAREST_CATEGORY, "cluster_id").count()
    filled_counts = zero_filled_counts(counts, NEAREST_CATEGORY, "cluster_id")
    return _join_cluster_attributes(filled_counts, clusters).select(
        F.col(NEAREST_CATEGORY).alias("category"),
        "cluster_id",
        "cluster_name",
        F.col("count").alias("request_count"),
        "cluster_size",
        F.col("row_total").alias("category_total"),
    )


def assign_themes(clustered: DataFrame, themes: Rules = THEME_RULES) -> DataFrame:
    """Assign a distinct ``theme`` to each cluster, maximising the total ``fit_share``.

    Cluster IDs are arbitrary, so a fixed list of names would mislabel them. ``fit_share`` is the
    share of a cluster's requests whose service name or text matches its theme. Every cluster gets a
    theme, so a low share indicates an unreliable label.
    """
    request_texts = clustered.select(
        "cluster_id",
        F.lower(F.concat_ws(" ", "service_name", "full_text")).alias("wording"),
    )
    share_aggs = [
        F.avg(contains_any(F.col("wording"), substrings).cast("int")).alias(theme)
        for theme, substrings in themes.items()
    ]
    scores = sorted(
        collect_bounded(
            request_texts.groupBy("cluster_id").agg(*share_aggs),
            len(themes),
            "clusters",
        )
    )
    best_assignment = max(
        permutations(themes, len(scores)),
        key=lambda assignment: sum(
            row[theme] for row, theme in zip(scores, assignment)
        ),
    )
    theme_rows = [
        (row.cluster_id, theme, row[theme])
        for row, theme in zip(scores, best_assignment)
    ]
    return create_literal_df(
        clustered.sparkSession,
        theme_rows,
        "cluster_id int, theme string, fit_share double",
    )


def summarize_themes(clustered: DataFrame, themes: Rules = THEME_RULES) -> DataFrame:
    """Return each cluster's theme, size, ``fit_share`` and most frequent service."""
    return _join_cluster_attributes(
        summarize_clusters(clustered), assign_themes(clustered, themes)
    ).select(
        "cluster_id",
        "theme",
        F.col("cluster_size").alias("request_count"),
        "fit_share",
        F.col("cluster_name").alias("commonest_service"),
    )


def with_themes(clustered: DataFrame, themes: Rules = THEME_RULES) -> DataFrame:
    """Add the ``theme`` and ``fit_share`` of each request's cluster. ``clustered`` is read twice."""
    return _join_cluster_attributes(clustered, assign_themes(clustered, themes))


def build_theme_crosstab(
    themed: DataFrame, themes: Sequence[str] = tuple(THEME_RULES)
) -> DataFrame:
    """Return one row per business category, with a zero-filled request count column per theme.

    ``fit_share`` is averaged over the category's requests.
    """
    theme_counts = [
        F.count_if(F.col("theme") == theme).alias(theme.lower().replace(" ", "_"))
        for theme in themes
    ]
    mean_fit_share = F.avg("fit_share").alias("fit_share")
    return themed.groupBy(F.col(NEAREST_CATEGORY).alias("category")).agg(
        *theme_counts, mean_fit_share
    )


def standardize_match_features(matches: DataFrame) -> DataFrame:
    """Add the z-scores of :data:`MATCH_FEATURES`. ``matches`` is read more than once."""
    return with_z_scores(impute_business_attributes(matches), MATCH_FEATURES)


def cluster_by_location(matches: DataFrame, k: int = CLUSTER_COUNT) -> DataFrame:
    """Add each request's geographic cluster, with the cluster's size and centroid in degrees."""
    clustered = _cluster_by_features(
        with_z_scores(matches, LOCATION_FEATURES), LOCATION_FEATURES, k
    )
    clustered = materialize(clustered, "location-clusters")
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
    )
    return _join_cluster_attributes(clustered, cluster_stats)


def segment_matches(matches: DataFrame, k: int = CLUSTER_COUNT) -> DataFrame:
    """Cluster on all numeric features and return each cluster's size and unscaled feature means."""
    standardized = standardize_match_features(matches).fillna(0.0, list(MATCH_FEATURES))
    clustered = _cluster_by_features(
        materialize(standardized, "match-features"), MATCH_FEATURES, k
    )
    means = [
        F.avg(column).alias(name.replace("z_", "mean_"))
        for name, column in MATCH_FEATURES.items()
    ]
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), *means
    )


def compute_location_elbow(
    matches: DataFrame, ks: Sequence[int] = ELBOW_CLUSTER_COUNTS
) -> DataFrame:
    """Return the geographic clusters and inertia per k, skipping any k with too few distinct points."""
    standardized = with_z_scores(matches, LOCATION_FEATURES)
    points = standardized.withColumn("features", dense_features(*LOCATION_FEATURES))
    rows = []
    for k, model in zip(ks, fit_kmeans(points, len(LOCATION_FEATURES), ks)):
        if len(model.sizes) == k:
            clusters_by_size = sorted(
                zip(map(int, model.sizes), model.means.tolist()), reverse=True
            )
            for cluster_id, (size, centroid) in enumerate(clusters_by_size):
                rows.append((k, cluster_id, size, *centroid, model.inertia))
    return create_literal_df(
        matches.sparkSession,
        rows,
        "k int, cluster_id int, cluster_size bigint, "
        "center_z_lat double, center_z_lon double, inertia double",
    )


def _cluster_by_features(
    df: DataFrame, features: Mapping[str, str], k: int
) -> DataFrame:
    points = df.withColumn("features", dense_features(*features))
    return cluster_rows(points, len(features), k).drop("features", *features)


def _join_cluster_attributes(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join on ``cluster_id``. ``clusters`` has only one row per cluster, so it is safe to broadcast."""
    return df.join(F.broadcast(clusters), "cluster_id")


def _lookup_cluster_name(names: Mapping[int, str]) -> Column:
    ordered_names = [
        names.get(cluster_id) for cluster_id in range(max(names, default=0) + 1)
    ]
    return F.get(nested_literal(ordered_names, "array<string>"), F.col("cluster_id"))

"""Test invariants of the clustering queries, since clustering has no single correct result."""

from collections import Counter

import numpy as np
import pytest

from curbsignal.plans.clusters import (
    THEME_RULES,
    assign_themes,
    summarize_clusters,
    summarize_themes,
)
from curbsignal.queries import (
    catalog,
    clusters,
    clusters_sql,
    matching_sql,
    requests_sql,
    shared_sql,
)
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    run_queries,
    run_duckdb_sql,
)

TEXT_WEIGHTS_SQL = f"""
WITH texts AS (
    SELECT * FROM ({requests_sql.REQUEST_SEVERITY}) SEMI JOIN ({matching_sql.MATCH_REQUESTS}) USING (line_no)
), tokens_found AS (SELECT * FROM ({shared_sql.terms("texts", "full_text")}) WHERE words = 1),
chosen AS ({shared_sql.vocabulary("tokens_found", "texts", 1000)})
{shared_sql.weights("tokens_found", "chosen")}
"""


def sort_by_line_no(rows: list) -> list:
    return sorted(rows, key=lambda row: row["line_no"])


def compute_squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def assert_converged(points: np.ndarray, rows: list) -> np.ndarray:
    """Assert there are five clusters in descending size order, with almost all rows at their nearest centroid.

    Return each row's squared distance to its assigned centroid.
    """
    cluster_ids = np.array([row["cluster_id"] for row in rows])
    sizes = list(np.bincount(cluster_ids))
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    distances = compute_squared_distances(
        points, [points[cluster_ids == i].mean(axis=0) for i in range(5)]
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.999
    return distances[np.arange(len(points)), cluster_ids]


@pytest.fixture(scope="module")
def matches(city):
    return sort_by_line_no(run_duckdb_sql(matching_sql.MATCH_REQUESTS, city))


@pytest.fixture(scope="module")
def z_points(city):
    z_scores = sort_by_line_no(
        run_duckdb_sql(clusters_sql.STANDARDIZE_MATCH_FEATURES, city)
    )
    return np.array([(row["z_latitude"], row["z_longitude"]) for row in z_scores])


@pytest.fixture(scope="module")
def answers(spark, city):
    names = [name for name in catalog() if "cluster" in name or "theme" in name]
    return run_queries(spark, city, names)


@pytest.fixture(scope="module")
def text_clusters(answers):
    return sort_by_line_no(answers["cluster_request_text"])


def test_text_clusters_converge(city, matches, text_clusters):
    row_index = {row["line_no"]: i for i, row in enumerate(matches)}
    assert [row["line_no"] for row in text_clusters] == list(row_index)
    vectors = np.zeros((len(row_index), 1_000))
    term_index = {}
    for entry in run_duckdb_sql(TEXT_WEIGHTS_SQL, city):
        vectors[
            row_index[entry["line_no"]],
            term_index.setdefault(entry["term"], len(term_index)),
        ] = entry["weight"]
    distances = assert_converged(vectors, text_clusters)
    assert [row["squared_distance"] for row in text_clusters] == pytest.approx(
        distances
    )


def test_reports_match_cluster_assignments(answers, matches, text_clusters):
    categories = [row["nearest_primary_category"] for row in matches]
    cluster_ids = [row["cluster_id"] for row in text_clusters]
    rows_with_service = [
        row for row in text_clusters if row["service_name"] is not None
    ]
    service_counts = Counter(
        (row["cluster_id"], row["service_name"]) for row in rows_with_service
    )
    ranked = {
        cluster: sorted(
            (-count, name)
            for (cluster_id, name), count in service_counts.items()
            if cluster_id == cluster
        )
        for cluster in range(5)
    }
    crosstab = Counter(zip(categories, cluster_ids))
    assert sorted(answers["cluster_report"]) == [
        (
            category,
            cluster,
            ranked[cluster][0][1],
            crosstab[category, cluster],
            cluster_ids.count(cluster),
            total,
        )
        for category, total in sorted(Counter(categories).items())
        for cluster in range(5)
    ]
    assert sorted(answers["cluster_top_services"]) == [
        (cluster, rank, name, -negated_count, cluster_ids.count(cluster))
        for cluster in range(5)
        for rank, (negated_count, name) in enumerate(ranked[cluster][:5], 1)
    ]


def test_each_theme_is_assigned_to_one_cluster(answers, text_clusters):
    themes = answers["name_cluster_themes"]
    assert sorted(row.theme for row in themes) == sorted(THEME_RULES)
    sizes = Counter(row["cluster_id"] for row in text_clusters)
    assert {row.cluster_id: row.request_count for row in themes} == sizes
    crosstab = answers["category_theme_crosstab"]
    for row in themes:
        assert (
            sum(counts[row.theme.lower().replace(" ", "_")] for counts in crosstab)
            == row.request_count
        )


def test_cluster_names_are_derived_from_content_unless_overridden(spark):
    clustered_df = create_df(
        spark,
        "cluster_id int, service_name string, full_text string",
        [
            (0, "other", "Trash dumped"),
            (1, "trash pickup", None),
            (1, "bins", "trash"),
            (2, None, "Pothole"),
        ],
    )
    themes = dict(assign_themes(clustered_df).drop("fit_share").collect())
    assert themes == {0: "Illegal Dumping", 1: "Waste Collection", 2: "Infrastructure"}
    summary_df = summarize_clusters(clustered_df, {0: "Mine"})
    assert sorted(summary_df.collect()) == [
        (0, "Mine", 1),
        (1, "bins", 2),
        (2, None, 1),
    ]


def test_cluster_matching_no_theme_has_zero_fit_share(spark):
    requests = [(0, "bins", "trash")] * 3 + [
        (0, "other", "hello"),
        (1, "dog licence", "renewal"),
    ]
    clustered_df = create_df(
        spark, "cluster_id int, service_name string, full_text string", requests
    )
    matched, unmatched = sorted(summarize_themes(clustered_df).collect())
    assert matched == (0, "Waste Collection", 4, 0.75, "bins")
    assert (unmatched.fit_share, unmatched.commonest_service) == (0, "dog licence")


def test_location_clusters_converge_and_are_deterministic(
    spark, city, answers, z_points
):
    rows = sort_by_line_no(answers["cluster_locations"])
    assert_converged(z_points, rows)
    for cluster in range(5):
        members = [row for row in rows if row["cluster_id"] == cluster]
        expected_centroid = np.mean(
            [(row["latitude"], row["longitude"]) for row in members], axis=0
        )
        ((size, *centroid),) = {
            (row["cluster_size"], row["center_lat"], row["center_lon"])
            for row in members
        }
        assert size == len(members) and centroid == pytest.approx(
            expected_centroid, rel=1e-12
        )
    assert_same_rows(
        records(clusters.cluster_locations(spark, city)), [row.asDict() for row in rows]
    )


def test_inertia_decreases_as_k_increases(answers, z_points):
    rows = sorted(answers["cluster_elbow"])
    inertias = []
    for k in range(2, 8):
        k_rows = [row for row in rows if row.k == k]
        sizes = [row.cluster_size for row in k_rows]
        assert [row.cluster_id for row in k_rows] == list(range(k))
        assert sum(sizes) == len(z_points) and sizes == sorted(sizes, reverse=True)
        distances = compute_squared_distances(
            z_points, [(row.center_z_lat, row.center_z_lon) for row in k_rows]
        )
        assert sizes == pytest.approx(
            np.bincount(distances.argmin(axis=1)), abs=len(z_points) / 1_000
        )
        inertias.append(distances.min(axis=1).sum())
        assert [row.inertia for row in k_rows] == pytest.approx([inertias[-1]] * k)
    assert inertias == sorted(inertias, reverse=True)


def test_segment_totals_reconcile_with_matches(answers, matches):
    segments = answers["cluster_match_features"]
    assert len(segments) == 5 and sum(row.cluster_size for row in segments) == len(
        matches
    )
    total_miles = sum(row.cluster_size * row.mean_distance for row in segments)
    assert total_miles == pytest.approx(sum(row["distance_miles"] for row in matches))

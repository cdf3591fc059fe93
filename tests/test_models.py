"""Test classifiers and k-means against MLlib, synthetic clusters and held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkContext, TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from curbsignal.filesystem import Location
from curbsignal.operators import classifiers, feature_blocks, kmeans
from curbsignal.operators.feature_blocks import dense_features, passes_over
from curbsignal.operators.kmeans import cluster_rows, fit_kmeans
from curbsignal.operators.linear_models import (
    Shape,
    fit_linear_model,
    logistic_loss,
    squared_hinge_loss,
)
from curbsignal.operators.tfidf import fit_vocabulary, compute_tfidf_weights
from curbsignal.operators.vectorizer import Vectorizer
from curbsignal.plans import classification
from curbsignal.queries import catalog, complaints_sql, models, requests_sql
from curbsignal.sources.saved_models import (
    has_saved_classifier,
    load_classifier,
    save_classifier,
)
from tests.support import create_df, run_queries, run_duckdb_sql

DOCUMENT_SCHEMA = "line_no long, topic string, terms array<string>"
TRAINERS = [classifiers.train_logistic, classifiers.train_svm, classifiers.train_forest]


@pytest.fixture(scope="module")
def noisy_classes(spark):
    """Generate three overlapping classes with four sparse features and non-uniform sample weights."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 300)
    weights = rng.uniform(0.5, 3, 300)
    points = (np.eye(4)[labels] + rng.normal(0, 0.7, (300, 4))) * (
        rng.random((300, 4)) < 0.6
    )
    rows = [
        (
            {"indices": np.flatnonzero(point), "values": point[point != 0]},
            point,
            label,
            weight,
        )
        for point, label, weight in zip(points, labels, weights)
    ]
    sparse_type = "struct<indices: array<int>, values: array<double>>"
    train_df = create_df(
        spark,
        f"features {sparse_type}, point array<double>, label int, weight double",
        rows,
    )
    return train_df, points, labels, weights


def test_logistic_regression_matches_mllib(noisy_classes):
    train_df, _, _, weights = noisy_classes
    coefficients = fit_linear_model(
        train_df, Shape(300, 3, 4), logistic_loss, tolerance=1e-10
    ).coefficients
    estimator = LogisticRegression(
        regParam=1 / weights.sum(), standardization=False, weightCol="weight", tol=1e-10
    )
    mllib_model = estimator.fit(
        train_df.withColumn("features", array_to_vector("point"))
    )
    assert coefficients[:, :-1] == pytest.approx(
        mllib_model.coefficientMatrix.toArray(), abs=1e-3
    )
    assert coefficients[:, -1] == pytest.approx(
        mllib_model.interceptVector.toArray(), abs=1e-3
    )


@pytest.mark.parametrize("loss", [logistic_loss, squared_hinge_loss])
def test_default_tolerance_predictions_match_strict_tolerance(noisy_classes, loss):
    train_df, points, _, _ = noisy_classes
    fits = [
        fit_linear_model(train_df, Shape(300, 3, 4), loss, **opts)
        for opts in ({}, {"tolerance": 1e-10})
    ]
    default_preds, strict_preds = (
        (np.c_[points, np.ones(300)] @ fit.coefficients.T).argmax(axis=1)
        for fit in fits
    )
    assert np.mean(default_preds != strict_preds) <= 0.01


def test_svm_coefficients_minimize_objective(noisy_classes):
    train_df, points, labels, weights = noisy_classes
    optimum = fit_linear_model(
        train_df, Shape(300, 3, 4), squared_hinge_loss, tolerance=1e-10
    ).coefficients

    def objective(coefficients: np.ndarray) -> float:
        margins = (2 * np.eye(3)[labels] - 1) * (
            points @ coefficients[:, :-1].T + coefficients[:, -1]
        )
        losses = (np.maximum(1 - margins, 0) ** 2).sum(axis=1)
        return weights @ losses + (coefficients[:, :-1] ** 2).sum() / 2

    perturbations = 1e-3 * np.vstack([np.eye(15), -np.eye(15)]).reshape(30, 3, 5)
    assert all(
        objective(optimum + delta) > objective(optimum) for delta in perturbations
    )


def test_multi_stage_aggregation_survives_cache_eviction(spark, monkeypatch):
    def weighted_sum(block):
        return np.array([block.weights @ block.values])

    monkeypatch.setattr(feature_blocks, "_ROWS_PER_TASK", (1, 1))
    features_df = spark.range(40).select(
        dense_features("id").alias("features"), F.lit(2).alias("weight")
    )
    with passes_over(features_df, 40) as aggregate_blocks:
        assert aggregate_blocks(weighted_sum) == [1_560]
        spark.catalog.clearCache()
        assert aggregate_blocks(weighted_sum) == [1_560]


@pytest.fixture
def collected_sums(spark, monkeypatch):
    """Record how many aggregates each pass collects to the driver, using 100 rows per task."""
    row_counts, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        row_counts.append(len(table))
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    monkeypatch.setattr(feature_blocks, "_ROWS_PER_TASK", (100, 100))
    return row_counts


def test_pass_runs_on_all_partitions_and_collects_one_aggregate(spark, collected_sums):
    features_df = spark.range(500).select(dense_features("id").alias("features"))
    with passes_over(features_df, 500) as aggregate_blocks:
        partition_ids = aggregate_blocks(
            lambda _: np.array([TaskContext.get().partitionId()]), np.append
        )
    assert (partition_ids.tolist(), collected_sums) == ([0, 1, 2, 3, 4], [1])


@pytest.mark.parametrize("loss", [logistic_loss, squared_hinge_loss])
def test_distributed_fit_collects_one_gradient_per_pass(
    noisy_classes, collected_sums, loss
):
    fit_linear_model(noisy_classes[0], Shape(300, 3, 4), loss, max_iterations=1)
    assert set(collected_sums) == {1}


def test_vectorizer_output_matches_tfidf_weights(spark):
    documents = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "", ["b", "a", "b", "z"]), (2, "", ["a", "c"]), (3, "", [])],
    )
    vectorizer = Vectorizer.fit(documents, 3)
    vectors = dict(
        vectorizer.transform(documents)
        .select("line_no", vector_to_array("vector"))
        .collect()
    )
    expected = {line_no: [0.0] * 3 for line_no in vectors}
    for row in compute_tfidf_weights(documents, fit_vocabulary(documents, 3)).collect():
        expected[row.line_no][vectorizer.terms.index(row.term)] = pytest.approx(
            row.weight
        )
    assert vectors == expected


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([(1, "only", ["a"])], "only"),
        ([(n, "xy"[n < 2], []) for n in range(20)], "x"),
    ],
    ids=["no rows", "one class", "no terms"],
)
def test_classifiers_handle_degenerate_training_data(spark, train, training, expected):
    classifier = train(
        classifiers.TrainingSet.from_documents(
            create_df(spark, DOCUMENT_SCHEMA, training), "topic", 9
        )
    )
    predictions_df = classifier.predict(
        create_df(spark, DOCUMENT_SCHEMA, [(1, None, ["new"])]), "guess"
    )
    assert predictions_df.first().guess == expected


def test_balanced_classifier_predicts_minority_class_after_save_and_load(
    spark, tmp_path
):
    samples = (
        [("common", ["shared"])] * 6
        + [("common", ["own"])] * 60
        + [("", ["shared"])] * 3
    )
    documents = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(line_no, *sample) for line_no, sample in enumerate(samples)],
    )
    dataset = classifiers.TrainingSet.from_documents(documents, "topic", 9)
    model_path = Location(spark, str(tmp_path))
    assert not has_saved_classifier(model_path)
    save_classifier(classifiers.train_logistic(dataset, balanced=True), model_path)

    def predict_shared_term(classifier) -> str:
        return (
            classifier.predict(documents.filter("line_no = 0"), "guess").first().guess
        )

    assert predict_shared_term(classifiers.train_logistic(dataset)) == "common"
    assert predict_shared_term(load_classifier(model_path)) == ""


def test_logistic_regression_supports_thousands_of_classes(spark):
    rows = [(n, f"class {n}", [f"a{n // 45}", f"b{n % 45}"]) for n in range(2_001)]
    documents = create_df(spark, DOCUMENT_SCHEMA, rows)
    classifier = classifiers.train_logistic(
        classifiers.TrainingSet.from_documents(documents, "topic", 90)
    )
    assert (
        classifier.predict(documents, "guess").filter("guess = topic").count() == 2_001
    )


def create_noisy_documents(spark, count: int):
    rng = np.random.default_rng(2)
    rows = [
        (n, str(rng.integers(3)), list(map(str, rng.integers(0, 30, 5))))
        for n in range(count)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def test_random_forest_caps_training_rows_and_is_independent_of_parallelism(
    spark, monkeypatch
):
    documents = create_noisy_documents(spark, 8_000)
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        dataset = classifiers.TrainingSet.from_documents(
            documents.repartition(cores), "topic", 30
        )
        forest = classifiers.train_forest(
            dataset, trees=3, max_depth=4, max_training_rows=6_500
        )
        predictions.append(
            dict(
                forest.predict(documents, "guess").select("line_no", "guess").collect()
            )
        )
    assert (
        predictions[0] == predictions[1]
        and len(predictions[0]) == 8_000
        and None not in predictions[0].values()
    )
    assert (
        classifiers.train_forest(
            dataset, trees=1, max_training_rows=10
        ).model.totalNumNodes
        < 20
    )


def test_held_out_rows_do_not_leak_into_features_or_model(spark):
    split = F.when(F.col("line_no") < 150, "train").otherwise("test")
    documents = (
        create_noisy_documents(spark, 200)
        .withColumnRenamed("topic", "category")
        .withColumn("split", split)
    )
    overrides = {"category": F.lit("9"), "terms": F.lit(["new"] * 99)}
    modified_test_df = documents.filter("split = 'test'").withColumns(overrides)
    baseline, retrained = (
        classification.train_topic_models(df, [classification.LOGISTIC])[
            classification.LOGISTIC
        ]
        for df in (
            documents,
            documents.filter("split = 'train'").unionByName(modified_test_df),
        )
    )
    assert (baseline.labels, baseline.vectorizer) == (
        retrained.labels,
        retrained.vectorizer,
    )
    assert np.array_equal(baseline.model.coefficients, retrained.model.coefficients)


def create_points_df(spark, points):
    df = create_df(
        spark,
        "line_no long, x double, y double",
        [(n, *point) for n, point in enumerate(points)],
    )
    return df.withColumn("features", dense_features("x", "y"))


def test_kmeans_recovers_synthetic_clusters_using_all_rows(spark):
    rng = np.random.default_rng(8)
    true_labels = rng.permutation(np.repeat([0, 1, 2], [6_000, 3_000, 200]))
    points = np.array([[0, 0], [20, 0], [0, 40]])[true_labels] + rng.normal(
        0, 1, (len(true_labels), 2)
    )
    assignments = sorted(cluster_rows(create_points_df(spark, points), 2, 3).collect())

    centroids = np.array(
        [points[true_labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert [row.cluster_id for row in assignments] == list(true_labels)
    assert [row.squared_distance for row in assignments] == pytest.approx(
        ((points - centroids[true_labels]) ** 2).sum(axis=1), abs=1e-9
    )


def test_kmeans_finds_small_outlier_clusters_and_converges_deterministically(spark):
    rng = np.random.default_rng(3)
    inliers = rng.normal(0, 1, (100_000, 2)) * [3, 1]
    outliers = np.repeat([[200, 0], [0, 200], [-200, -200]], 10, axis=0) + rng.normal(
        0, 1, (30, 2)
    )
    points = np.vstack([inliers, outliers])
    (fit,), (refit,) = (
        fit_kmeans(create_points_df(spark, points).repartition(n), 2, [5])
        for n in (2, 5)
    )
    assert sorted(fit.sizes)[:3] == [10, 10, 10]
    assert np.array_equal(fit.means, refit.means)

    assignments = ((points[:, None] - fit.means) ** 2).sum(axis=2).argmin(axis=1)
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert centroids == pytest.approx(fit.means, abs=1e-9)


def test_kmeans_collects_one_aggregate_per_pass(spark, collected_sums):
    (fit,) = fit_kmeans(
        create_points_df(spark, [(float(n), 1.0) for n in range(201)]), 2, [1], starts=1
    )
    assert (fit.means.tolist(), set(collected_sums)) == ([[100, 1]], {1})


def test_kmeans_reinitializes_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_spread_seeds", lambda *_: [np.array([[0.0, 0.0], [1e6, 1e6]])]
    )
    (fit,) = fit_kmeans(
        create_points_df(spark, [(0.0, 0.0), (1.0, 0.0), (9.0, 9.0)]), 2, [2], starts=1
    )
    assert (fit.sizes.tolist(), fit.inertia) == ([2, 1], 0.5)


def test_kmeans_with_few_distinct_points_breaks_size_ties_by_first_row(spark):
    points_df = create_points_df(
        spark, [(5.0, 5.0), (0.0, 0.0), (1.0, 0.0), (1.0, 0.0)]
    )
    assignments = sorted(cluster_rows(points_df, 2, 5).collect())
    assert [(row.cluster_id, row.squared_distance) for row in assignments] == [
        (1, 0),
        (2, 0),
        (0, 0),
        (0, 0),
    ]
    assert fit_kmeans(points_df.limit(0), 2, [5]) == []


@pytest.fixture(scope="module")
def answers(spark, city):
    query_names = [
        name for name, query in catalog().items() if query.__module__ == models.__name__
    ]
    return run_queries(spark, city, query_names)


def accuracy(rows: list, label_col: str) -> float:
    return np.mean(
        [
            row[label_col] == row[f"predicted_{label_col}"]
            for row in rows
            if row["split"] == "test"
        ]
    )


def test_request_classifier_predictions_and_report(answers, city):
    rows = answers["classify_requests"]
    reference_rows = run_duckdb_sql(requests_sql.REQUEST_SEVERITY, city)
    assert {row["line_no"]: row["full_text"] for row in rows} == {
        row["line_no"]: row["full_text"] for row in reference_rows
    }
    assert all((row["split"] is None) == (row["service_name"] is None) for row in rows)

    predictions_by_text = defaultdict(set)
    for row in rows:
        predictions_by_text[row["full_text"]].add(row["predicted_service_name"])
    train_labels = {row["service_name"] for row in rows if row["split"] == "train"}
    assert all(
        len(predicted) == 1 and predicted <= train_labels
        for predicted in predictions_by_text.values()
    )
    assert accuracy(rows, "service_name") > 0.7

    class_sizes = Counter(row["service_name"] for row in rows)
    assert sorted(answers["split_requests_stratified"]) == sorted(
        (row.line_no, row.service_name, class_sizes[row.service_name], row.split)
        for row in rows
        if row.split
    )
    for report_row in answers["request_classifier_report"]:
        assert report_row["accuracy"] == pytest.approx(accuracy(rows, "service_name"))
        if report_row["kind"] == "class":
            expected_support = class_sizes[report_row["service_name"]] / 5
            assert report_row["support"] in (
                math.floor(expected_support),
                math.ceil(expected_support),
            )


def test_topic_models_share_split_and_beat_majority_class_baseline(answers, city):
    topics = {
        row["line_no"]: row["category"]
        for row in run_duckdb_sql(complaints_sql.LABEL_COMPLAINTS, city)
    }
    split = {row.line_no: row.split for row in answers["split_complaints"]}
    support = Counter(
        topic for line_no, topic in topics.items() if split[line_no] == "test"
    )
    comparison = answers["train_complaint_models"]

    for model_name, rows in {
        "Logistic Regression": answers["complaint_topic_logistic"],
        "SVM": answers["complaint_topic_svm"],
        "Random Forest": answers["complaint_topic_forest"],
    }.items():
        assert {row["line_no"]: row["category"] for row in rows} == topics
        assert {row["line_no"]: row["split"] for row in rows} == split
        assert 1 - accuracy(rows, "category") < 0.75 * (
            1 - max(support.values()) / support.total()
        )

        report_rows = [row for row in comparison if row["model"] == model_name]
        assert {
            row["category"]: row["support"] for row in report_rows if row["support"]
        } == support
        assert sum(row["correct"] for row in report_rows) == round(
            accuracy(rows, "category") * support.total()
        )

"""Train text classifiers that predict a request's service and a complaint's topic.

Both tasks have label leakage: topics are derived from keyword rules, and requests without text fall
back to their service name. Evaluation metrics therefore only measure agreement with those labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from curbsignal.execution import run_concurrently
from curbsignal.functions.tokens import tokenize
from curbsignal.operators.classifiers import (
    TextClassifier,
    TrainingSet,
    train_forest,
    train_logistic,
    train_svm,
)
from curbsignal.operators.splits import (
    random_split,
    stratified_split,
    filter_train_rows,
)
from curbsignal.plans.complaints import VOCABULARY_SIZE, with_terms
from curbsignal.scratch import materialize

REQUEST_VOCABULARY_SIZE = 5_000
REQUEST_MAX_ITERATIONS = 500

LOGISTIC = "Logistic Regression"
SVM = "SVM"
FOREST = "Random Forest"
TOPIC_MODEL_TRAINERS = {LOGISTIC: train_logistic, SVM: train_svm, FOREST: train_forest}


def with_request_terms(
    requests: DataFrame, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Tokenise ``full_text`` into a ``terms`` column of unigrams for use as model input."""
    return requests.withColumn("terms", tokenize("full_text", stop_words))


def split_requests(requests: DataFrame) -> DataFrame:
    """Add an 80/20 train/test split stratified by service. ``requests`` is scanned more than once."""
    return stratified_split(requests, "service_name")


def train_service_classifier(
    split_df: DataFrame, stop_words: Sequence[str]
) -> TextClassifier:
    """Fit a class-balanced logistic regression on the training rows from :func:`split_requests`."""
    documents = with_request_terms(filter_train_rows(split_df), stop_words)
    train_df = materialize(
        documents.select("line_no", "service_name", "terms"), "training-requests"
    )
    dataset = TrainingSet.from_documents(
        train_df, "service_name", REQUEST_VOCABULARY_SIZE
    )
    return train_logistic(dataset, balanced=True, max_iterations=REQUEST_MAX_ITERATIONS)


def predict_services(requests: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add ``predicted_service_name``. Supports streaming DataFrames.

    Stop word removal is unnecessary here: stop words are not in the vocabulary, and there are no bigrams.
    """
    return classifier.predict(
        with_request_terms(requests), "predicted_service_name"
    ).drop("terms")


def topic_documents(labelled_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Tokenise, randomly split and materialise labelled complaints for reuse by all topic models."""
    documents = random_split(with_terms(labelled_df, stop_words))
    return materialize(
        documents.select("line_no", "category", "split", "terms"), "topic-documents"
    )


def train_topic_models(
    documents: DataFrame, model_names: Sequence[str] = tuple(TOPIC_MODEL_TRAINERS)
) -> dict[str, TextClassifier]:
    """Train the named models concurrently on the same training rows and features."""
    dataset = TrainingSet.from_documents(
        filter_train_rows(documents), "category", VOCABULARY_SIZE
    )
    training_jobs = [
        partial(TOPIC_MODEL_TRAINERS[name], dataset) for name in model_names
    ]
    return dict(
        zip(model_names, run_concurrently(documents.sparkSession, training_jobs))
    )


def predict_topics(
    documents: DataFrame, classifiers: dict[str, TextClassifier]
) -> DataFrame:
    """Return one row per complaint and ``model``, with that model's ``predicted_category``."""
    id_cols = [name for name in documents.columns if name != "terms"]
    for name, classifier in classifiers.items():
        documents = classifier.predict(documents, name)
    return documents.unpivot(id_cols, list(classifiers), "model", "predicted_category")

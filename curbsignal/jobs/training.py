"""Jobs that train classifiers and evaluate them on a held-out test set."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.operators.evaluation import classification_report
from curbsignal.operators.splits import filter_test_rows
from curbsignal.plans import classification
from curbsignal.sources.folders import OutputFolder


class EvaluationResult(NamedTuple):
    """The persisted predictions for all rows and the classification report for the test set."""

    predictions: DataFrame
    report: DataFrame


def classify_requests(
    requests: DataFrame, stop_words: Sequence[str], outputs: OutputFolder
) -> EvaluationResult:
    """Train a service classifier on persisted, cleaned requests and write each request with its prediction."""
    split = classification.split_requests(requests)
    classifier = classification.train_service_classifier(split, stop_words)
    predictions = classification.predict_services(split, classifier)
    predictions = outputs.publish("classified_requests", predictions)
    report = classification_report(
        filter_test_rows(predictions), "service_name", "predicted_service_name"
    )
    return EvaluationResult(
        predictions, _publish_report("service_classifier_report", report, outputs)
    )


def classify_complaints(
    labelled: DataFrame,
    stop_words: Sequence[str],
    outputs: OutputFolder,
    model_names: Sequence[str] = tuple(classification.TOPIC_MODEL_TRAINERS),
) -> EvaluationResult:
    """Train and compare the named topic models on the same train/test split of the labelled complaints."""
    documents = classification.topic_documents(labelled, stop_words)
    classifiers = classification.train_topic_models(documents, model_names)
    predictions = classification.predict_topics(documents, classifiers)
    predictions = outputs.write_table("topic_predictions", predictions)
    report = classification_report(
        filter_test_rows(predictions), "category", "predicted_category", by=["model"]
    )
    return EvaluationResult(
        predictions, _publish_report("topic_model_report", report, outputs)
    )


def _publish_report(name: str, report: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the full report, and record its accuracy and averages (two rows per model) as job metrics."""
    stored = outputs.publish(name, report)
    averages = stored.filter(F.col("kind") != "class").collect()
    outputs.report(name, averages=[row.asDict() for row in averages])
    return stored

"""Train/test split and classification queries for requests and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.jobs import text_mining, training
from curbsignal.operators.evaluation import classification_report
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.splits import filter_test_rows, random_split
from curbsignal.plans import classification
from curbsignal.plans.complaints import label_topics
from curbsignal.plans.requests import clean_requests
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.schemas import SERVICE_REQUESTS


def split_requests_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of requests with a service name, stratified by service."""
    labelled_df = (
        CityData(spark, data_dir)
        .unique_requests()
        .select("line_no", "service_name")
        .dropna()
    )
    labelled_df = materialize(labelled_df, "named-requests")
    class_sizes_df = labelled_df.groupBy("service_name").agg(
        F.count("*").alias("class_size")
    )
    split_df = classification.split_requests(labelled_df)
    joined_df = join_with_lookup(
        split_df, materialize(class_sizes_df, "class-sizes"), ["service_name"]
    )
    return joined_df.select("line_no", "service_name", "class_size", "split")


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request-classifier job, predicting each cleaned request's service from its text."""
    data = CityData(spark, data_dir)
    stop_words = data.stop_words()
    cleaned_df = materialize(
        clean_requests(data.read(SERVICE_REQUESTS), stop_words), "clean-requests"
    )
    result = training.classify_requests(
        cleaned_df, stop_words, OutputFolder.in_scratch(spark)
    )
    return result.predictions.select(
        "line_no",
        "service_request_id",
        "service_name",
        "full_text",
        "split",
        "predicted_service_name",
    )


def request_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request classifier's accuracy, precision, recall and F1 on the test set."""
    data = CityData(spark, data_dir)
    split_df = data.split_requests()
    classifier = classification.train_service_classifier(split_df, data.stop_words())
    predictions_df = classification.predict_services(
        filter_test_rows(split_df), classifier
    )
    return classification_report(
        predictions_df, "service_name", "predicted_service_name"
    )


def split_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the labelled complaints."""
    labelled_df = label_topics(CityData(spark, data_dir).complaints())
    return random_split(labelled_df).select("line_no", "review_id", "category", "split")


def train_complaint_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling and training jobs and return per-topic test metrics for all three models."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    labelled_df = text_mining.label_complaints(data.clean_reviews(), outputs)
    report_df = training.classify_complaints(
        labelled_df, data.stop_words(), outputs
    ).report
    return report_df.filter(F.col("kind") == "class").drop("kind", "accuracy")


def complaint_topic_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complaint's topic from its text using logistic regression."""
    return _predict_topics(CityData(spark, data_dir), classification.LOGISTIC)


def complaint_topic_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complaint's topic from its text using linear support vector machines."""
    return _predict_topics(CityData(spark, data_dir), classification.SVM)


def complaint_topic_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complaint's topic from its text using a random forest."""
    return _predict_topics(CityData(spark, data_dir), classification.FOREST)


def _predict_topics(data: CityData, model_name: str) -> DataFrame:
    labelled_df = label_topics(data.complaints())
    outputs = OutputFolder.in_scratch(data.spark)
    result = training.classify_complaints(
        labelled_df, data.stop_words(), outputs, [model_name]
    )
    return result.predictions.drop("model")

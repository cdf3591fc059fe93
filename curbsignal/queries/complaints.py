"""Queries for the topics, keywords, phrases and TF-IDF weights of low-star reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.jobs import text_mining
from curbsignal.operators.tfidf import (
    fit_vocabulary,
    compute_tfidf_weights,
    with_term_index,
)
from curbsignal.plans import complaints
from curbsignal.plans.businesses import with_primary_category
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder


def label_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labeling job, which assigns a topic to each complaint using keyword rules."""
    reviews = CityData(spark, data_dir).clean_reviews()
    return text_mining.label_complaints(reviews, OutputFolder.in_scratch(spark))


def mine_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text mining job and return the top complaint keywords and recurring phrases."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    return text_mining.mine_complaints(data.clean_reviews(), data.stop_words(), outputs)


def complaint_phrase_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring complaint phrase with its counts and topic."""
    phrases = complaints.find_recurring_phrases(
        _load_tokenized_complaints(CityData(spark, data_dir))
    )
    return complaints.label_topics(phrases, "phrase")


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases that reach 0.1% of all bigram occurrences, without counting the rare ones."""
    return complaints.find_frequent_phrases(
        _load_tokenized_complaints(CityData(spark, data_dir))
    )


def complaint_keywords_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top complaint keywords per business category, treating each as its own corpus."""
    data = CityData(spark, data_dir)
    categorized = with_primary_category(
        _load_tokenized_complaints(data), data.normalized_businesses()
    )
    materialized = materialize(
        categorized.select("line_no", "primary_category", "tokens"), "tokens"
    )
    return complaints.compute_keyword_importance(materialized, by=["primary_category"])


def complaint_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent complaint unigrams and bigrams with their term index and IDF."""
    documents = _load_complaint_documents(CityData(spark, data_dir))
    vocabulary = with_term_index(fit_vocabulary(documents, complaints.VOCABULARY_SIZE))
    return vocabulary.select("term", "term_index", "occurrences", "doc_count", "idf")


def complaint_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse TF-IDF matrix over the complaint vocabulary, one row per non-zero weight."""
    documents = materialize(
        _load_complaint_documents(CityData(spark, data_dir)), "complaint-terms"
    )
    return compute_tfidf_weights(
        documents, fit_vocabulary(documents, complaints.VOCABULARY_SIZE)
    )


def _load_tokenized_complaints(data: CityData) -> DataFrame:
    return complaints.with_tokens(data.complaints(), data.stop_words())


def _load_complaint_documents(data: CityData) -> DataFrame:
    return complaints.with_terms(data.complaints(), data.stop_words()).select(
        "line_no", "terms"
    )

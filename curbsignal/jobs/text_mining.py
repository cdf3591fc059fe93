"""Text mining jobs for cleaned reviews."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from curbsignal.execution import run_concurrently
from curbsignal.functions.sentiment import Lexicon
from curbsignal.plans import complaints
from curbsignal.plans.reviews import is_complaint, score_reviews
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder


def score_sentiment(
    reviews_path: str, lexicon: Lexicon, outputs: OutputFolder
) -> DataFrame:
    """Add a sentiment score and label to the cleaned reviews at ``reviews_path`` and write a separate table."""
    reviews = outputs.spark.read.parquet(reviews_path)
    return outputs.write_table("scored_reviews", score_reviews(reviews, lexicon))


def mine_complaints(
    reviews: DataFrame, stop_words: Sequence[str], outputs: OutputFolder
) -> DataFrame:
    """Write complaint keywords and phrases in descending score order, and return their union."""
    with _observe_complaints(reviews, outputs) as complaints_df:
        tokenized = complaints.with_tokens(complaints_df, stop_words)
        tokenized = materialize(
            tokenized.select("line_no", "tokens"), "complaint-tokens"
        )
    keywords = complaints.compute_keyword_importance(tokenized).select(
        "keyword", "importance"
    )
    phrases = complaints.find_recurring_phrases(tokenized).select(
        "phrase", F.col("occurrences").alias("count")
    )
    keywords, phrases = run_concurrently(
        outputs.spark,
        [
            partial(
                outputs.publish,
                "complaint_keywords",
                keywords,
                [F.desc("importance"), "keyword"],
            ),
            partial(
                outputs.publish,
                "complaint_phrases",
                phrases,
                [F.desc("count"), "phrase"],
            ),
        ],
    )
    return _as_scored_terms("keyword", keywords).unionByName(
        _as_scored_terms("phrase", phrases)
    )


def label_complaints(reviews: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Label complaints with topics using the keyword rules, and write the result."""
    with _observe_complaints(reviews, outputs) as complaints_df:
        labelled = complaints.label_topics(complaints_df).select(
            "line_no", "review_id", "business_id", "stars", "text", "category"
        )
        stored = outputs.write_table("labelled_complaints", labelled)
    outputs.write_csv("labelled_complaints", stored.drop("line_no", "review_id"))
    return stored


@contextmanager
def _observe_complaints(
    reviews: DataFrame, outputs: OutputFolder
) -> Iterator[DataFrame]:
    """Yield the complaints and report row counts on exit. The block must write them to trigger the observation."""
    observation = Observation()
    metrics = {
        "reviews_loaded": F.count("*"),
        "complaints_kept": F.count_if(is_complaint()),
    }
    observed = reviews.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    yield complaints.filter_complaints(observed)
    # Default to 0: no metrics are collected if the optimiser determines that the input is empty.
    outputs.report("complaints", **dict.fromkeys(metrics, 0) | observation.get)


def _as_scored_terms(kind: str, term_scores: DataFrame) -> DataFrame:
    scored = term_scores.toDF("term", "score")
    return scored.select(
        F.lit(kind).alias("kind"), "term", F.col("score").cast("double")
    )

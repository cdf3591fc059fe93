"""Streaming jobs for reviews. Outputs match the batch results regardless of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbsignal.functions.sentiment import Lexicon
from curbsignal.plans.businesses import BUSINESS_KEY
from curbsignal.plans.complaints import filter_complaints, label_topics
from curbsignal.plans.reviews import (
    REVIEW_KEY,
    is_complete,
    normalize_reviews,
    score_reviews,
)
from curbsignal.sources.review_feed import (
    REVIEW_FIELDS,
    select_invalid_lines,
    parse_review_feed,
)
from curbsignal.streaming.folders import StreamingJobStore
from curbsignal.streaming.operators import deduplicate_stream, keep_known

CLEAN_REVIEWS = "clean_reviews"
SCORED_REVIEWS = "scored_reviews"
INVALID_LINES = "invalid_feed_lines"
MONTHLY_TOPICS = "monthly_topics"
MONTHLY_TOPICS_KEY = ("month", "category")


def clean_review_stream(
    raw: DataFrame, businesses: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Keep the first complete record of each review, drop those with no match in ``businesses``, and normalize."""
    complete_df = raw.select("line_no", *passthrough_columns, *REVIEW_FIELDS).filter(
        is_complete()
    )
    deduped_df = deduplicate_stream(complete_df, REVIEW_KEY)
    return normalize_reviews(
        keep_known(deduped_df, businesses.select(*BUSINESS_KEY)), *passthrough_columns
    )


def ingest_reviews(
    raw: DataFrame, businesses: DataFrame, folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Append cleaned reviews to ``clean_reviews`` as they arrive."""
    return [folder.append(CLEAN_REVIEWS, clean_review_stream(raw, businesses))]


def ingest_review_lines(
    lines: DataFrame, businesses: DataFrame, folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Append cleaned reviews from raw JSON files to ``clean_reviews``, with their source file and line position.

    Spelling variants of the JSON keys are accepted. Malformed lines are written to ``invalid_feed_lines``.
    """
    parsed_df = parse_review_feed(lines, any_spelling=True)
    clean_df = clean_review_stream(parsed_df, businesses, "file_name", "position")
    invalid_df = select_invalid_lines(parsed_df, "position")
    return [
        folder.append(INVALID_LINES, invalid_df),
        folder.append(CLEAN_REVIEWS, clean_df),
    ]


def score_feed(
    feed: DataFrame, businesses: DataFrame, lexicon: Lexicon, folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Parse and score raw JSON lines into ``scored_reviews``; write malformed lines to ``invalid_feed_lines``."""
    parsed_df = parse_review_feed(feed)
    # An invalid line has neither text nor stars, so cleaning drops it as incomplete.
    scored_df = score_reviews(clean_review_stream(parsed_df, businesses), lexicon)
    return [
        folder.append(INVALID_LINES, select_invalid_lines(parsed_df)),
        folder.append(SCORED_REVIEWS, scored_df),
    ]


def count_complaint_topics(
    raw: DataFrame, businesses: DataFrame, folder: StreamingJobStore
) -> list[StreamingQuery]:
    """Upsert complaint counts and mean stars into ``monthly_topics``. Late reviews count in their event-time month."""
    labeled_df = label_topics(filter_complaints(clean_review_stream(raw, businesses)))
    month = F.date_format(F.col("date").cast("date"), "yyyy-MM").alias("month")
    counts_df = labeled_df.groupBy(month, "category").agg(
        F.count("*").alias("complaint_count"), F.avg("stars").alias("mean_stars")
    )
    return [folder.upsert(MONTHLY_TOPICS, counts_df, MONTHLY_TOPICS_KEY)]

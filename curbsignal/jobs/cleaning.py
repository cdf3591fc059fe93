"""Jobs that clean raw sources and write the resulting tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbsignal.operators.counting import value_counts
from curbsignal.operators.ranking import with_global_row_number
from curbsignal.plans import audits, businesses, requests, reviews
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.raw import filter_malformed


def quarantine_malformed(records_df: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the raw records that failed to parse and report their count."""
    malformed_df = outputs.write_table(
        "malformed_records", filter_malformed(records_df, "line_no")
    )
    outputs.report("malformed_records", records=malformed_df.count())
    return malformed_df


def clean_requests(
    raw_df: DataFrame, stop_words: Sequence[str], outputs: OutputFolder
) -> DataFrame:
    """Write the cleaned requests, sorted newest first across the CSV files in file name order."""
    clean_df = requests.clean_requests(raw_df, stop_words)
    return outputs.publish("clean_requests", clean_df, requests.newest_first_order())


def export_newest_first(clean_df: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Add a ``sort_position`` column for pagination and export the requests in that order."""
    numbered_df = with_global_row_number(
        clean_df, requests.newest_first_order(), "sort_position"
    )
    outputs.write_csv("requests_newest_first", numbered_df.orderBy("sort_position"))
    return numbered_df


def clean_businesses(
    raw_df: DataFrame, outputs: OutputFolder, city: str = businesses.DEFAULT_CITY
) -> DataFrame:
    """Write the city's businesses with all their columns and report the number of duplicates removed."""
    clean_df = outputs.publish(
        "clean_businesses", businesses.clean_businesses(raw_df, city)
    )
    eligible_count = businesses.filter_eligible_businesses(raw_df, city).count()
    clean_count = clean_df.count()
    outputs.report(
        "clean_businesses",
        businesses=clean_count,
        duplicates_removed=eligible_count - clean_count,
    )
    return clean_df


def normalize_businesses(clean_df: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the businesses with their category groups and report the count per primary category."""
    normalized_df = outputs.publish(
        "normalized_businesses", businesses.normalize_businesses(clean_df)
    )
    category_counts = dict(value_counts(normalized_df, "primary_category").collect())
    outputs.report(
        "normalized_businesses",
        businesses=sum(category_counts.values()),
        primary=category_counts,
    )
    return normalized_df


def clean_checkins(raw_df: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the deduplicated check-in rows that have visit times."""
    return outputs.publish("clean_checkins", businesses.clean_checkins(raw_df))


def clean_reviews(
    raw_df: DataFrame, businesses_df: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Write the complete, deduplicated reviews of known businesses."""
    return outputs.write_table(
        "clean_reviews", reviews.clean_reviews(raw_df, businesses_df)
    )


def quarantine_reviews(
    raw_df: DataFrame, businesses_df: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Write every review that :func:`clean_reviews` drops, unchanged and with its rejection reason."""
    return outputs.write_table(
        "rejected_reviews", audits.rejected_reviews(raw_df, businesses_df)
    )

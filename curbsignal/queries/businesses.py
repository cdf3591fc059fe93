"""Queries for businesses and their check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.jobs import cleaning
from curbsignal.plans import activity, businesses
from curbsignal.queries.city_data import CityData
from curbsignal.sources.files import read_csv
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.schemas import BUSINESSES, CHECKINS

_IDENTITY = ("business_id", "name", "address")
_FACTS = ("postal_code", "latitude", "longitude", "stars", "review_count", "categories")
_GROUPS = ("primary_category", "grouped_categories")


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the business cleaning job and return one row per city business with valid coordinates."""
    raw = CityData(spark, data_dir).read(BUSINESSES)
    cleaned = cleaning.clean_businesses(raw, OutputFolder.in_scratch(spark))
    return cleaned.select("line_no", *_IDENTITY, "city", "state", *_FACTS)


def normalize_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category job, mapping free-text tags to a primary category and all matching groups."""
    cleaned = CityData(spark, data_dir).clean_businesses()
    normalized = cleaning.normalize_businesses(cleaned, OutputFolder.in_scratch(spark))
    return normalized.select("business_id", "name", "categories", *_GROUPS)


def business_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per category group, both by primary category and by any membership."""
    return businesses.count_businesses_by_category(
        CityData(spark, data_dir).normalized_businesses()
    )


def business_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized businesses to CSV and read them back, as a downstream consumer would."""
    normalized = CityData(spark, data_dir).normalized_businesses()
    export_df = normalized.select(*_IDENTITY, *_FACTS, *_GROUPS, "attributes")
    outputs = OutputFolder.in_scratch(spark)
    outputs.write_csv("normalized_businesses", export_df)
    return read_csv(spark, outputs.csv_path("normalized_businesses"), export_df.schema)


def clean_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check-in cleaning job and return the deduplicated rows with non-null visit times."""
    raw = CityData(spark, data_dir).read(CHECKINS)
    cleaned = cleaning.clean_checkins(raw, OutputFolder.in_scratch(spark))
    return cleaned.select("line_no", "business_id", "date")


def checkin_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per business category, weekday and hour."""
    data = CityData(spark, data_dir)
    checkins = businesses.clean_checkins(data.read(CHECKINS))
    return activity.compute_checkin_activity(checkins, data.normalized_businesses())

"""Clean and categorise a city's businesses, and prepare their check-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.geo import has_valid_coordinates
from curbsignal.functions.parsing import extract_zip, nan_to_null
from curbsignal.functions.rules import Rules, all_matches, first_match
from curbsignal.functions.strings import normalize_text, strip
from curbsignal.operators.columns import standardize_columns
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first

DEFAULT_CITY = "philadelphia"

BUSINESS_KEY = ("business_id",)
CHECKIN_KEY = ("business_id", "date")

# Maps each category group to the substrings matched against a listing's tags, in priority order.
CATEGORY_RULES: Rules = {
    "Restaurant": ("restaurant",),
    "Beauty": ("beauty", "spa", "barber"),
    "Bar/Nightlife": ("bar", "nightlife"),
    "Cafe/Bakery": ("coffee", "tea", "bakery"),
    "Food Retail": ("grocery", "food"),
    "Retail": ("shopping", "fashion"),
    "Healthcare": ("doctor", "dentist", "medical"),
    "Automotive": ("automotive", "gas station"),
    "Home Services": ("home service", "cleaning"),
    "Travel": ("hotel", "travel"),
    "Entertainment": ("entertainment", "museum"),
}
# "convenience" counts towards Food Retail membership but is not used to pick the primary category.
MEMBERSHIP_RULES: Rules = {
    **CATEGORY_RULES,
    "Food Retail": ("grocery", "food", "convenience"),
}
OTHER_CATEGORY = "Other"


def is_in_city(city: str = DEFAULT_CITY) -> Column:
    """Check whether a listing is in ``city``, ignoring case and padding. The state is not checked."""
    return normalize_text("city") == normalize_text(F.lit(city))


def filter_eligible_businesses(
    raw_df: DataFrame, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the listings in ``city`` that have an id and valid coordinates, including duplicates."""
    listings = standardize_columns(raw_df).filter(
        has_valid_coordinates() & is_in_city(city)
    )
    return listings.dropna(subset="business_id")


def clean_businesses(raw_df: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Return one row per business in ``city`` with valid coordinates, with text columns normalised.

    Filtering runs before deduplication, so an invalid first record cannot mask a valid later one.
    """
    businesses = keep_first(filter_eligible_businesses(raw_df, city), BUSINESS_KEY)
    float_cols = [
        name for name, dtype in businesses.dtypes if dtype in ("double", "float")
    ]
    return businesses.withColumns(
        {
            **{name: nan_to_null(name) for name in float_cols},
            "city": normalize_text("city"),
            "state": normalize_text("state"),
            "postal_code": extract_zip("postal_code"),
            "categories": F.coalesce(normalize_text("categories"), F.lit("unknown")),
        }
    )


def normalize_businesses(businesses: DataFrame) -> DataFrame:
    """Derive ``primary_category`` and ``grouped_categories`` from the free-text category tags."""
    tags = F.lower("categories")
    return businesses.withColumns(
        {
            "primary_category": first_match(tags, CATEGORY_RULES, OTHER_CATEGORY),
            "grouped_categories": all_matches(tags, MEMBERSHIP_RULES, OTHER_CATEGORY),
        }
    )


def with_primary_category(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``primary_category`` with an inner join, dropping rows that have no matching business."""
    categories = businesses.select("business_id", "primary_category")
    return join_with_lookup(df, categories, BUSINESS_KEY, "inner")


def count_businesses_by_category(businesses: DataFrame) -> DataFrame:
    """Count normalised businesses per category, both by primary category and by group membership."""
    categories = F.array_prepend("grouped_categories", F.col("primary_category"))
    exploded = businesses.select(F.posexplode(categories).alias("place", "category"))
    return exploded.groupBy("category").agg(
        F.count_if(F.col("place") == 0).alias("primary_count"),
        F.count_if(F.col("place") > 0).alias("member_count"),
    )


def clean_checkins(raw_df: DataFrame) -> DataFrame:
    """Drop check-ins with a null ``date`` and deduplicate. ``date`` remains an unparsed string."""
    return keep_first(standardize_columns(raw_df).dropna(subset="date"), CHECKIN_KEY)


def explode_distinct_visits(checkins: DataFrame) -> DataFrame:
    """Explode the comma-separated ``date`` lists into one row per distinct business and ``visit`` string."""
    visits = checkins.select(
        "business_id", F.explode(F.split("date", ",")).alias("visit")
    )
    return (
        visits.withColumn("visit", strip("visit"))
        .filter(F.col("visit") != "")
        .distinct()
    )

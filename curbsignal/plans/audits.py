"""Data quality audits of what cleaning drops and why. Plans take raw data with standardised column names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.geo import COORDINATES, has_coordinates, has_valid_coordinates
from curbsignal.functions.strings import is_blank
from curbsignal.operators.funnel import FilterFunnel
from curbsignal.operators.joins import join_with_lookup
from curbsignal.plans.businesses import (
    BUSINESS_KEY,
    CHECKIN_KEY,
    DEFAULT_CITY,
    clean_businesses,
    is_in_city,
)
from curbsignal.plans.requests import (
    AGENCY,
    CASE_KEY,
    PARSED_FIELDS,
    REPORT_KEY,
    standardize_requests,
)
from curbsignal.plans.reviews import REVIEW_KEY, is_complaint, is_complete


def count_rows_by_stage(
    requests: DataFrame,
    businesses: DataFrame,
    checkins: DataFrame,
    reviews: DataFrame,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Count the rows kept and removed at each cleaning stage of each source."""
    request_keys = standardize_requests(requests).select(
        "line_no", *CASE_KEY, *REPORT_KEY, *COORDINATES
    )
    listings = businesses.select("line_no", "city", *BUSINESS_KEY, *COORDINATES)
    funnels = {
        "service_requests": (
            FilterFunnel.start("loaded", request_keys)
            .keep_first("unique_id", CASE_KEY)
            .keep_first("unique_report", REPORT_KEY)
            .keep("located", has_coordinates())
        ),
        "businesses": (
            FilterFunnel.start("loaded", listings)
            .keep("valid_coordinates", has_valid_coordinates())
            .keep("in_city", is_in_city(city))
            .keep_first("unique_id", BUSINESS_KEY)
            .keep("has_id", F.col("business_id").isNotNull())
        ),
        "checkins": (
            FilterFunnel.start("loaded", checkins.select("line_no", *CHECKIN_KEY))
            .keep_first("unique_pair", CHECKIN_KEY)
            .keep("has_date", F.col("date").isNotNull())
        ),
        "reviews": (
            FilterFunnel.start(
                "loaded",
                reviews.select("line_no", "text", "stars", *REVIEW_KEY, *BUSINESS_KEY),
            )
            .keep("complete", is_complete())
            .keep_first("unique_id", REVIEW_KEY)
            .keep_known(
                "known_business",
                clean_businesses(businesses, city).select(*BUSINESS_KEY),
            )
            .keep("complaint", is_complaint())
        ),
    }
    source_counts = (
        funnel.counts().select(F.lit(source).alias("source"), "*")
        for source, funnel in funnels.items()
    )
    return reduce(DataFrame.unionByName, source_counts)


def profile_request_fields(requests: DataFrame) -> DataFrame:
    """Count missing, unparseable and usable raw values per agency and parsed field."""
    field_stats = []
    for name, (_, parse) in PARSED_FIELDS.items():
        missing_count = F.count_if(is_blank(name))
        usable_count = F.count(parse(name))
        field_stats.append(
            F.struct(
                F.lit(name).alias("field_name"),
                missing_count.alias("missing"),
                (F.count("*") - missing_count - usable_count).alias("unreadable"),
                usable_count.alias("usable"),
            )
        )
    agency = F.col(AGENCY) if AGENCY in requests.columns else F.lit(None).cast("string")
    agency_stats = requests.groupBy(agency.alias(AGENCY)).agg(
        F.array(*field_stats).alias("fields")
    )
    return agency_stats.select(AGENCY, F.inline("fields"))


def rejected_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the raw reviews dropped by cleaning, each with the first applicable ``reason``.

    For duplicates, ``first_line_no`` identifies the first complete record with the same id. ``businesses``
    must already be cleaned. Only duplicated ids are joined back to the reviews.
    """
    id_counts = (
        reviews.filter(is_complete())
        .groupBy(*REVIEW_KEY)
        .agg(F.min("line_no").alias("_first"), F.count("*").alias("_copies"))
    )
    duplicate_ids = id_counts.filter(F.col("_copies") > 1).drop("_copies")
    known_businesses = businesses.select(*BUSINESS_KEY, F.lit(True).alias("_known"))
    flagged = join_with_lookup(reviews, duplicate_ids, REVIEW_KEY, nulls_match=True)
    flagged = join_with_lookup(flagged, known_businesses, BUSINESS_KEY)

    reason = (
        F.when(F.col("text").isNull(), "missing_text")
        .when(~is_complete(), "missing_stars")
        .when(F.col("line_no") > F.col("_first"), "duplicate")
        .when(F.col("_known").isNull(), "unknown_business")
    )
    return (
        flagged.withColumn("reason", reason)
        .dropna(subset="reason")
        .withColumn(
            "first_line_no", F.when(F.col("reason") == "duplicate", F.col("_first"))
        )
        .drop("_first", "_known")
    )

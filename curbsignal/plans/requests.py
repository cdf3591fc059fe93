"""Clean raw service requests: parse types, impute locations, deduplicate and tag keywords."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import run_concurrently
from curbsignal.functions.geo import COORDINATES, has_coordinates
from curbsignal.functions.parsing import extract_zip, parse_number, parse_wall_clock
from curbsignal.functions.rules import Rules, first_match
from curbsignal.functions.strings import (
    empty_to_null,
    fill_blank,
    normalize_text,
    simplify_name,
    strip,
)
from curbsignal.functions.tokens import tokenize, unigrams_and_bigrams
from curbsignal.operators.columns import standardize_columns
from curbsignal.operators.impute import (
    impute_coordinates,
    fill_from_lookup,
    group_modes,
    median_points,
)
from curbsignal.operators.joins import overall
from curbsignal.operators.quantiles import compute_exact_quantiles
from curbsignal.operators.ranking import Order, keep_first
from curbsignal.operators.tfidf import fit_vocabulary
from curbsignal.scratch import materialize

# Raw column name -> (clean column name, parser).
PARSED_FIELDS = {
    "requested_datetime": ("created_date", parse_wall_clock),
    "closed_datetime": ("closed_date", parse_wall_clock),
    "zipcode": ("zip_code", extract_zip),
    "lat": ("latitude", parse_number),
    "lon": ("longitude", parse_number),
}

# Deduplication keys: requests are duplicates if they match on either key.
CASE_KEY = ("service_request_id",)
REPORT_KEY = ("created_date", "address", "service_name")

AGENCY = "agency_responsible"

# Boilerplate status notes that only mark a case as closed and do not describe it.
GENERIC_NOTES = ("issue resolved", "closed", "completed", "work completed")

# Severity tiers mapped to the substrings that match them, most severe first.
SEVERITY_RULES: Rules = {
    "high": ("emergency", "danger", "fire", "hazard"),
    "medium": ("noise", "leak", "blocked"),
    "low": ("broken", "request"),
}
UNKNOWN_SEVERITY = "unknown"


def clean_requests(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Standardise, impute, deduplicate and tag requests. Imputation statistics include duplicate rows."""
    standardized = flag_missing_coordinates(standardize_requests(raw))
    enriched = with_text_and_severity(dedup_requests(standardized))
    imputer, materialized = run_concurrently(
        raw.sparkSession,
        [
            partial(LocationImputer.learn, standardized),
            partial(materialize, enriched, "unique-requests"),
        ],
    )
    return imputer.fill(tag_keywords(materialized, stop_words))


def standardize_requests(raw: DataFrame) -> DataFrame:
    """Parse, rename and normalise the raw columns. Supports streaming.

    ``status`` is derived from ``closed_date`` because the source status often contradicts it.
    """
    df = standardize_columns(raw).drop("updated_datetime", "expected_datetime")
    df = df.withColumns(
        {name: parse(name) for name, (_, parse) in PARSED_FIELDS.items()}
    )
    df = df.withColumnsRenamed(
        {name: clean_name for name, (clean_name, _) in PARSED_FIELDS.items()}
    )

    is_closed = F.col("closed_date").isNotNull()
    default_notes = F.when(is_closed, "Issue Resolved").otherwise("Open")
    normalized_cols = {
        "subject": F.coalesce("subject", F.lit("")),
        "status": F.when(is_closed, "closed").otherwise("open"),
        "status_notes": fill_blank(F.col("status_notes"), default_notes),
        "service_name": simplify_name("service_name"),
    }
    if "media_url" in df.columns:
        normalized_cols["media_url"] = fill_blank(F.col("media_url"), "no_media")
    return df.withColumns(normalized_cols)


def flag_missing_coordinates(requests: DataFrame) -> DataFrame:
    """Add ``latlon_imputed``, true if either coordinate is missing, whether or not it is later filled."""
    return requests.withColumn("latlon_imputed", ~has_coordinates())


@dataclass(frozen=True)
class LocationImputer:
    """Impute locations from median coordinates per ZIP code and agency, and each agency's modal ZIP code.

    The lookup tables are materialised so that Spark knows their size and can join them without
    shuffling the requests. Agency-based steps are skipped if there is no agency column.
    """

    levels: Sequence[str]
    medians: DataFrame
    usual_zip_codes: DataFrame | None = None

    @classmethod
    def learn(cls, requests: DataFrame) -> LocationImputer:
        """Fit the imputer on standardised requests."""
        levels = [level for level in ("zip_code", AGENCY) if level in requests.columns]
        locations = materialize(
            requests.select(*levels, *COORDINATES), "request-locations"
        )
        tasks = [lambda: materialize(median_points(locations, levels), "median-points")]
        if AGENCY in levels:
            tasks.append(
                lambda: materialize(
                    group_modes(locations, AGENCY, "zip_code"), "usual-zip-codes"
                )
            )
        return cls(levels, *run_concurrently(requests.sparkSession, tasks))

    def fill(self, requests: DataFrame) -> DataFrame:
        """Impute coordinates from the ZIP code median, falling back to the agency median.

        ZIP codes are imputed afterwards, so an imputed ZIP code is never used to impute coordinates.
        """
        imputed = impute_coordinates(requests, self.medians, self.levels)
        if self.usual_zip_codes is None:
            return imputed
        return fill_from_lookup(imputed, self.usual_zip_codes, AGENCY, "zip_code")


def impute_locations(requests: DataFrame) -> DataFrame:
    """Flag and impute missing locations using statistics computed from ``requests``."""
    return LocationImputer.learn(requests).fill(flag_missing_coordinates(requests))


def dedup_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by :data:`CASE_KEY` and then by :data:`REPORT_KEY`, keeping the first row per key.

    The first step is skipped if there is no request ID column.
    """
    if set(CASE_KEY) <= set(requests.columns):
        requests = keep_first(requests, CASE_KEY)
    return keep_first(requests, REPORT_KEY)


def with_text_and_severity(
    requests: DataFrame, severity_rules: Rules = SEVERITY_RULES
) -> DataFrame:
    """Add ``full_text`` (subject and non-generic notes, or the service name if empty) and ``severity``."""
    notes = normalize_text("status_notes")
    informative_notes = F.when(~notes.isin("", *GENERIC_NOTES), notes)
    text = F.concat_ws(" ", empty_to_null(strip("subject")), informative_notes)
    with_text = requests.withColumn(
        "full_text", F.coalesce(empty_to_null(text), "service_name")
    )
    severity = first_match(F.lower("full_text"), severity_rules, UNKNOWN_SEVERITY)
    return with_text.withColumn("severity", severity)


def tag_keywords(
    requests: DataFrame,
    stop_words: Sequence[str],
    vocabulary_size: int = 30,
    per_request: int = 3,
) -> DataFrame:
    """Add ``top_keywords``: the request's unigrams and bigrams that are among the most frequent overall.

    Lists the first ``per_request`` in code-point order, falling back to the service name if none match.
    """
    terms = unigrams_and_bigrams(tokenize("full_text", stop_words))
    vocabulary = fit_vocabulary(requests.select(terms.alias("terms")), vocabulary_size)
    with_terms = requests.withColumns(
        {
            "_terms": terms,
            "_common": overall(vocabulary, F.sort_array(F.collect_list("term"))),
        }
    )
    keywords = F.array_join(
        F.slice(F.array_intersect("_common", "_terms"), 1, per_request), ", "
    )
    tagged = with_terms.withColumn("top_keywords", keywords).drop("_terms", "_common")
    return tagged.withColumn(
        "top_keywords", F.coalesce(empty_to_null(F.col("top_keywords")), "service_name")
    )


def newest_first_order() -> Order:
    """Return the deterministic export order: newest first, null dates last, ties broken by ``line_no``."""
    return [F.desc_nulls_last("created_date"), "line_no"]


def compute_zip_centroids(requests: DataFrame) -> DataFrame:
    """Return exact median coordinates and counts of located and unlocated requests per ZIP code."""
    with_zip = requests.dropna(subset="zip_code")
    counts = with_zip.groupBy("zip_code").agg(
        F.count_if(has_coordinates()).alias("located"),
        F.count_if(~has_coordinates()).alias("unlocated"),
    )
    located = with_zip.filter(has_coordinates())
    medians = compute_exact_quantiles(located, ["zip_code"], COORDINATES)
    return counts.join(medians, "zip_code", "left")


def approx_zip_centroids(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median coordinates per ZIP code in one pass, with relative rank error at most ``1 / accuracy``."""
    medians = [
        F.percentile_approx(
            F.when(has_coordinates(), F.col(axis)), 0.5, accuracy
        ).alias(axis)
        for axis in COORDINATES
    ]
    centroids = requests.groupBy("zip_code").agg(
        F.count_if(has_coordinates()).alias("located"), *medians
    )
    return centroids.dropna()

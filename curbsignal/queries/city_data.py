"""Shared loading and preprocessing steps for queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbsignal.execution import run_concurrently
from curbsignal.functions.geo import COORDINATES
from curbsignal.operators.classifiers import TextClassifier
from curbsignal.operators.cube_index import CubeIndex
from curbsignal.plans import (
    businesses,
    classification,
    complaints,
    matching,
    requests,
    reviews,
)
from curbsignal.scratch import materialize
from curbsignal.sources import schemas
from curbsignal.sources.folders import InputFolder


class CityData(InputFolder):
    """An input folder that also exposes cleaned versions of its source tables. Nothing is cached."""

    def standardized_requests(self) -> DataFrame:
        """Return all requests with typed columns, including duplicates."""
        return requests.standardize_requests(self.read(schemas.SERVICE_REQUESTS))

    def unique_requests(self) -> DataFrame:
        """Return the deduplicated requests with text and severity columns, without imputation."""
        return requests.with_text_and_severity(
            requests.dedup_requests(self.standardized_requests())
        )

    def split_requests(self) -> DataFrame:
        """Return the text and service of the deduplicated requests, split for classifier training."""
        texts = self.unique_requests().select("line_no", "service_name", "full_text")
        return classification.split_requests(materialize(texts, "request-texts"))

    def service_classifier(self) -> TextClassifier:
        """Train the service classifier on the training split of :meth:`split_requests`."""
        return classification.train_service_classifier(
            self.split_requests(), self.stop_words()
        )

    def clean_businesses(self) -> DataFrame:
        """Return the city's cleaned businesses."""
        return businesses.clean_businesses(self.read(schemas.BUSINESSES))

    def normalized_businesses(self) -> DataFrame:
        """Return the city's businesses with their category groups."""
        return businesses.normalize_businesses(self.clean_businesses())

    def clean_reviews(self) -> DataFrame:
        """Return the complete, deduplicated reviews of the city's businesses."""
        return reviews.clean_reviews(
            self.read(schemas.REVIEWS), self.clean_businesses()
        )

    def scored_reviews(self) -> DataFrame:
        """Return the cleaned reviews with sentiment scores."""
        return reviews.score_reviews(self.clean_reviews(), self.lexicon())

    def complaints(self) -> DataFrame:
        """Return the cleaned reviews with a low star rating."""
        return complaints.filter_complaints(self.clean_reviews())

    def business_index(self, tolerance_miles: float = 0.0) -> CubeIndex:
        """Build a spatial index of the city's businesses for matching."""
        return matching.business_index(self.normalized_businesses(), tolerance_miles)

    def sides_to_match(
        self, *columns: str, tolerance_miles: float = 0.0
    ) -> tuple[DataFrame, CubeIndex]:
        """Return the geolocated requests, with any of ``columns`` they have, and the business index.

        Matching reads the requests twice, so they are materialized while the index is being built.
        """

        def materialize_requests() -> DataFrame:
            located = matching.located_requests(self.unique_requests())
            selected_columns = [
                name
                for name in located.columns
                if name in ("line_no", *COORDINATES, *columns)
            ]
            return materialize(located.select(*selected_columns), "located-requests")

        located, index = run_concurrently(
            self.spark,
            [materialize_requests, lambda: self.business_index(tolerance_miles)],
        )
        return located, index

    def matches(self, *columns: str) -> DataFrame:
        """Return the given columns of the matched requests, unmaterialized, for a single read."""
        return matching.match_requests(*self.sides_to_match(*columns)).select(*columns)

    def stored_matches(self, *columns: str) -> DataFrame:
        """Return the given columns of the matched requests, materialized for repeated reads."""
        return materialize(self.matches(*columns), "matches")

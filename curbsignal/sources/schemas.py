"""Declared schemas for all input sources.

``line_no`` is a record's position in its source. It is unique, may have gaps, and determines which
duplicate comes first. Readers derive it from file order when the files do not include it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

# Steps that use these columns are skipped when they are absent, so they must not be added as all-null columns.
_ID_COLUMNS = ("line_no", "service_request_id")


@dataclass(frozen=True)
class SourceSchema:
    """The name, column types and optional columns of an input source."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    carries_other_columns: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that an input must have to pass validation."""
        return [name for name in self.types if name not in ("line_no", *self.optional)]

    def stream_columns(self, initial_columns: Collection[str]) -> list[str]:
        """Return a stream's columns given those in its first files. Later files may add the non-ID columns."""
        return [
            name
            for name in self.types
            if name in initial_columns or name not in _ID_COLUMNS
        ]


SERVICE_REQUESTS = SourceSchema(
    "service_requests",
    {
        "line_no": "bigint",
        "service_request_id": "bigint",
        "subject": "string",
        "status": "string",
        "status_notes": "string",
        "service_name": "string",
        "service_code": "string",
        "agency_responsible": "string",
        "requested_datetime": "string",
        "updated_datetime": "string",
        "expected_datetime": "string",
        "closed_datetime": "string",
        "address": "string",
        "zipcode": "string",
        "media_url": "string",
        "lat": "string",
        "lon": "string",
    },
    optional=(
        "service_request_id",
        "status",
        "service_code",
        "agency_responsible",
        "updated_datetime",
        "expected_datetime",
        "media_url",
    ),
    carries_other_columns=True,
)

BUSINESSES = SourceSchema(
    "businesses",
    {
        "line_no": "bigint",
        "business_id": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "latitude": "double",
        "longitude": "double",
        "stars": "double",
        "review_count": "bigint",
        "is_open": "bigint",
        "categories": "string",
    },
    optional=("name", "address", "stars", "review_count", "is_open"),
    carries_other_columns=True,
)

CHECKINS = SourceSchema(
    "checkins",
    {"line_no": "bigint", "business_id": "string", "date": "string"},
    carries_other_columns=True,
)

REVIEWS = SourceSchema(
    "reviews",
    {
        "line_no": "bigint",
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "useful": "bigint",
        "text": "string",
        "date": "timestamp_ntz",
    },
    optional=("user_id", "useful"),
)

REQUEST_EXPORTS = SourceSchema(
    "request_exports",
    {
        "line_no": "bigint",
        "file_name": "string",
        "header": "string",
        "record": "string",
    },
)

REVIEW_FEED = SourceSchema(
    "review_feed", {"line_no": "bigint", "file_name": "string", "payload": "string"}
)

REVIEW_LINES = SourceSchema("review_lines", {**REVIEW_FEED.types, "position": "bigint"})

APP_REVIEWS = replace(REVIEWS, name="app_reviews")

STOP_WORDS = SourceSchema("stop_words", {"word": "string"})

SENTIMENT_LEXICON = SourceSchema(
    "sentiment_lexicon", {"token": "string", "kind": "string", "weight": "double"}
)

SENTIMENT_EXPRESSIONS = replace(SENTIMENT_LEXICON, name="sentiment_expressions")

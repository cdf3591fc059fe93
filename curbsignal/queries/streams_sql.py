"""DuckDB reference SQL for :mod:`.streams`, giving the final table contents after all input is processed."""

from curbsignal.queries.businesses_sql import NORMALIZE_BUSINESSES
from curbsignal.queries.complaints_sql import LABEL_COMPLAINTS
from curbsignal.queries.hotspots_sql import CELL_DENSITY
from curbsignal.queries.loads_sql import READ_REVIEW_FEED
from curbsignal.queries.matching_sql import NEAREST_BUSINESS_ANY_DISTANCE
from curbsignal.queries.requests_sql import DEDUP_REQUESTS, REQUEST_SEVERITY
from curbsignal.queries.reviews_sql import (
    CLEAN_REVIEWS,
    build_clean_reviews_sql,
    build_sentiment_sql,
)

STREAM_INGEST_REVIEWS = CLEAN_REVIEWS

STREAM_FEED_SENTIMENT = build_sentiment_sql(
    build_clean_reviews_sql(f"({READ_REVIEW_FEED})")
)

STREAM_COMPLAINT_TOPICS = f"""
SELECT strftime(date, '%Y-%m') AS month, category, count(*) AS complaint_count,
       avg(labelled.stars) AS mean_stars
FROM ({LABEL_COMPLAINTS}) labelled JOIN reviews USING (line_no) GROUP BY ALL
"""

STREAM_CLEAN_REQUESTS = f"""
SELECT line_no, service_request_id, d.service_name, status, created_date, address, zip_code,
       full_text, severity
FROM ({DEDUP_REQUESTS}) d JOIN ({REQUEST_SEVERITY}) USING (line_no)
"""

STREAM_MATCH_REQUESTS = f"""
SELECT line_no, service_request_id, business_id AS nearest_business_id,
       primary_category AS nearest_primary_category,
       if(is_matched, distance_miles, NULL) AS distance_miles
FROM ({NEAREST_BUSINESS_ANY_DISTANCE}) n
JOIN service_requests USING (line_no)
LEFT JOIN ({NORMALIZE_BUSINESSES}) ON business_id = if(is_matched, n.nearest_business_id, NULL)
"""

STREAM_CELL_DENSITY = CELL_DENSITY

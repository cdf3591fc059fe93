"""DuckDB reference SQL for the queries in :mod:`.profiles`."""

from curbsignal.queries.businesses_sql import (
    CLEAN_BUSINESSES,
    CLEAN_CHECKINS,
    IN_CITY,
    NORMALIZE_BUSINESSES,
    HAS_VALID_COORDINATES,
)
from curbsignal.queries.complaints_sql import LABEL_COMPLAINTS
from curbsignal.queries.hotspots_sql import COMPLAINTS_PER_BUSINESS
from curbsignal.queries.requests_sql import (
    DEDUP_REQUESTS,
    IMPUTE_REQUEST_LOCATIONS,
    REQUEST_SEVERITY,
)
from curbsignal.queries.reviews_sql import (
    CLEAN_REVIEWS,
    IS_COMPLETE,
    SCORE_REVIEW_SENTIMENT,
)
from curbsignal.queries.shared_sql import line, strip_whitespace

_STAGE_QUERIES = {
    "service_requests": {
        "loaded": "FROM service_requests",
        "unique_id": "SELECT DISTINCT service_request_id FROM service_requests",
        "unique_report": DEDUP_REQUESTS,
        "located": f"FROM ({DEDUP_REQUESTS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL",
    },
    "businesses": {
        "loaded": "FROM businesses",
        "valid_coordinates": f"FROM businesses WHERE {HAS_VALID_COORDINATES}",
        "in_city": f"FROM businesses WHERE {HAS_VALID_COORDINATES} AND {IN_CITY}",
        "unique_id": f"SELECT DISTINCT business_id FROM businesses WHERE {HAS_VALID_COORDINATES} AND {IN_CITY}",
        "has_id": CLEAN_BUSINESSES,
    },
    "checkins": {
        "loaded": "FROM checkins",
        "unique_pair": "SELECT DISTINCT business_id, date FROM checkins",
        "has_date": CLEAN_CHECKINS,
    },
    "reviews": {
        "loaded": "FROM reviews",
        "complete": f"FROM reviews WHERE {IS_COMPLETE}",
        "unique_id": f"SELECT DISTINCT review_id FROM reviews WHERE {IS_COMPLETE}",
        "known_business": CLEAN_REVIEWS,
        "complaint": LABEL_COMPLAINTS,
    },
}

_STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{source}' AS source, {step} AS step, '{stage}' AS stage, count(*) AS rows_kept "
    f"FROM ({query})"
    for source, stages in _STAGE_QUERIES.items()
    for step, (stage, query) in enumerate(stages.items(), 1)
)

CLEANING_STAGE_COUNTS = f"""
SELECT *, coalesce(lag(rows_kept) OVER (PARTITION BY source ORDER BY step) - rows_kept, 0)
              AS rows_removed
FROM ({_STAGE_ROW_COUNTS})
"""

BUSINESS_SCORECARD = f"""
WITH sentiment AS (
    SELECT business_id, count(*) AS review_total, avg(sentiment_score) AS mean_sentiment
    FROM ({SCORE_REVIEW_SENTIMENT}) GROUP BY business_id
), topics AS (
    SELECT business_id, sum(n)::BIGINT AS complaint_reviews,
           first(category ORDER BY n DESC, category) AS top_topic
    FROM (SELECT business_id, category, count(*) AS n FROM ({LABEL_COMPLAINTS}) GROUP BY ALL)
    GROUP BY business_id
), visits AS (
    SELECT business_id, count(DISTINCT nullif({strip_whitespace("visit")}, '')) AS checkin_count
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS visit FROM ({CLEAN_CHECKINS}))
    GROUP BY business_id
)
SELECT business_id, primary_category, coalesce(review_total, 0) AS review_total, mean_sentiment,
       coalesce(complaint_reviews, 0) AS complaint_reviews, top_topic,
       coalesce(checkin_count, 0) AS checkin_count, coalesce(complaint_count, 0) AS matched_requests
FROM ({NORMALIZE_BUSINESSES})
LEFT JOIN sentiment USING (business_id)
LEFT JOIN topics USING (business_id)
LEFT JOIN visits USING (business_id)
LEFT JOIN ({COMPLAINTS_PER_BUSINESS}) USING (business_id)
"""

COMPLAINT_TOPICS_BY_CATEGORY = f"""
WITH labelled AS MATERIALIZED (
    SELECT line_no, primary_category, category AS topic
    FROM ({LABEL_COMPLAINTS}) JOIN ({NORMALIZE_BUSINESSES}) USING (business_id)
), pairs AS (
    SELECT primary_category, count(*) AS total,
           unnest((SELECT list(DISTINCT topic) FROM labelled)) AS topic
    FROM labelled GROUP BY primary_category
)
SELECT primary_category, topic, count(line_no) AS complaint_count, count(line_no) / total AS share
FROM pairs LEFT JOIN labelled USING (primary_category, topic) GROUP BY primary_category, topic, total
"""

SENTIMENT_BY_CATEGORY = f"""
SELECT primary_category, count(*) AS review_total, count(DISTINCT business_id) AS businesses,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       avg(sentiment_score) AS mean_sentiment, avg(stars) AS mean_stars
FROM ({SCORE_REVIEW_SENTIMENT}) JOIN ({NORMALIZE_BUSINESSES}) USING (business_id)
GROUP BY primary_category
"""

SENTIMENT_VS_NEARBY_REQUESTS = f"""
SELECT primary_category, count(*) AS businesses, {line("ln(1 + complaint_count)", "sentiment")}
FROM (
    SELECT business_id, round(avg(sentiment_score), 9) AS sentiment
    FROM ({SCORE_REVIEW_SENTIMENT}) GROUP BY business_id
)
JOIN ({COMPLAINTS_PER_BUSINESS}) USING (business_id)
JOIN ({NORMALIZE_BUSINESSES}) USING (business_id)
GROUP BY primary_category
"""

ZIP_PROFILE = f"""
WITH placed AS MATERIALIZED (
    SELECT i.zip_code, d.status, d.service_name, severity, latlon_imputed
    FROM ({DEDUP_REQUESTS}) d
    JOIN ({IMPUTE_REQUEST_LOCATIONS}) i USING (line_no)
    JOIN ({REQUEST_SEVERITY}) USING (line_no)
), both_sources AS (
    SELECT *, count(service_name) OVER (PARTITION BY zip_code, service_name) AS uses FROM placed
    UNION ALL BY NAME
    SELECT postal_code AS zip_code, business_id FROM ({CLEAN_BUSINESSES})
)
SELECT zip_code, count(status) AS request_count, count(*) FILTER (status = 'open') AS open_count,
       count(*) FILTER (severity = 'high') AS high_count,
       count(*) FILTER (latlon_imputed) AS imputed_count,
       first(service_name ORDER BY uses DESC NULLS LAST, service_name) AS top_service,
       count(business_id) AS business_count
FROM both_sources WHERE zip_code IS NOT NULL GROUP BY zip_code
"""

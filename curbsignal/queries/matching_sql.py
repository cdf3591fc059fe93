"""DuckDB reference SQL for the queries in :mod:`.matching`.

To validate the spatial index independently, these queries cross join requests with businesses,
so they are only suitable for small tables.
"""

from curbsignal.queries.businesses_sql import (
    CLEAN_BUSINESSES,
    NORMALIZE_BUSINESSES,
    HAS_VALID_COORDINATES,
)
from curbsignal.queries.requests_sql import DEDUP_REQUESTS
from curbsignal.queries.shared_sql import haversine_miles

NEAREST_BUSINESS_ANY_DISTANCE = f"""
WITH located AS MATERIALIZED (
    SELECT * FROM ({DEDUP_REQUESTS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), nearest AS (
    SELECT r.line_no, min({{'miles': {haversine_miles("r", "b")}, 'id': b.business_id}}) AS best
    FROM (SELECT * FROM located WHERE {HAS_VALID_COORDINATES}) r, ({CLEAN_BUSINESSES}) b
    GROUP BY r.line_no
)
SELECT line_no, best.id AS nearest_business_id, best.miles AS distance_miles,
       coalesce(best.miles <= 0.5, false) AS is_matched
FROM located LEFT JOIN nearest USING (line_no)
"""

MATCH_REQUESTS = f"""
SELECT r.line_no, service_request_id, service_name, created_date, r.latitude, r.longitude,
       'POINT (' || r.longitude || ' ' || r.latitude || ')' AS geometry, nearest_business_id,
       primary_category AS nearest_primary_category, b.name AS nearest_name,
       b.address AS nearest_address, b.stars AS nearest_stars,
       b.review_count AS nearest_review_count, distance_miles
FROM ({NEAREST_BUSINESS_ANY_DISTANCE})
JOIN ({DEDUP_REQUESTS}) r USING (line_no)
JOIN ({CLEAN_BUSINESSES}) b ON b.business_id = nearest_business_id
JOIN ({NORMALIZE_BUSINESSES}) n ON n.business_id = nearest_business_id
WHERE is_matched
"""

MATCH_RATE = f"""
SELECT count(*) AS located, count(*) FILTER (is_matched) AS matched,
       100 * matched / nullif(located, 0) AS match_percent
FROM ({NEAREST_BUSINESS_ANY_DISTANCE})
"""

MATCH_RATE_BY_RADIUS = f"""
WITH distances AS MATERIALIZED ({NEAREST_BUSINESS_ANY_DISTANCE}), radii AS (
    SELECT unnest([0.05, 0.1, 0.25, 0.5, 1])::DOUBLE AS radius_miles,
           (SELECT count(*) FROM distances) AS located
)
SELECT radius_miles, located, count(line_no) AS matched,
       count(DISTINCT nearest_business_id) AS businesses,
       100 * matched / nullif(located, 0) AS match_percent, avg(distance_miles) AS mean_miles
FROM radii LEFT JOIN distances ON distance_miles <= radius_miles GROUP BY radius_miles, located
"""

REQUESTS_AROUND_BUSINESSES = f"""
WITH placed AS MATERIALIZED (SELECT * FROM ({DEDUP_REQUESTS}) WHERE {HAS_VALID_COORDINATES})
SELECT business_id, count(r.line_no) AS request_count,
       count(*) FILTER (r.status = 'open') AS open_count
FROM ({CLEAN_BUSINESSES}) b LEFT JOIN placed r ON {haversine_miles("r", "b")} <= 0.5
GROUP BY business_id
"""

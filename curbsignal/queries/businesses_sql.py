"""DuckDB SQL reference implementations of the queries in :mod:`.businesses`."""

from curbsignal.queries.shared_sql import strip_whitespace, zip_code

# isfinite is needed: DuckDB skips range predicates satisfied by file statistics, which exclude NaN.
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND isfinite(latitude + longitude)"
IN_CITY = f"lower({strip_whitespace('city')}) = 'philadelphia'"

CLEAN_BUSINESSES = f"""
SELECT line_no, business_id, name, address,
       lower({strip_whitespace("city")}) AS city, lower({strip_whitespace("state")}) AS state,
       {zip_code("postal_code")} AS postal_code, latitude, longitude,
       if(isnan(stars), NULL, stars) AS stars, review_count,
       coalesce(lower({strip_whitespace("categories")}), 'unknown') AS categories
FROM businesses
WHERE line_no IN (
    SELECT min(line_no) FROM businesses
    WHERE {HAS_VALID_COORDINATES} AND {IN_CITY} AND business_id IS NOT NULL GROUP BY business_id
)
"""

NORMALIZE_BUSINESSES = f"""
WITH rules(priority, label, pattern, list_only_pattern) AS (VALUES
    (1, 'Restaurant', 'restaurant', NULL),
    (2, 'Beauty', 'beauty|spa|barber', NULL),
    (3, 'Bar/Nightlife', 'bar|nightlife', NULL),
    (4, 'Cafe/Bakery', 'coffee|tea|bakery', NULL),
    (5, 'Food Retail', 'grocery|food', 'convenience'),
    (6, 'Retail', 'shopping|fashion', NULL),
    (7, 'Healthcare', 'doctor|dentist|medical', NULL),
    (8, 'Automotive', 'automotive|gas station', NULL),
    (9, 'Home Services', 'home service|cleaning', NULL),
    (10, 'Travel', 'hotel|travel', NULL),
    (11, 'Entertainment', 'entertainment|museum', NULL)
)
SELECT business_id, name, categories,
       coalesce(arg_min(label, priority) FILTER (regexp_matches(categories, pattern)), 'Other')
           AS primary_category,
       list(coalesce(label, 'Other') ORDER BY priority) AS grouped_categories
FROM ({CLEAN_BUSINESSES})
LEFT JOIN rules ON regexp_matches(categories, concat_ws('|', pattern, list_only_pattern))
GROUP BY business_id, name, categories
"""

BUSINESS_CATEGORY_COUNTS = f"""
WITH normalized AS ({NORMALIZE_BUSINESSES})
SELECT category, count(*) FILTER (is_primary) AS primary_count,
       count(*) FILTER (NOT is_primary) AS member_count
FROM (
    SELECT primary_category AS category, true AS is_primary FROM normalized
    UNION ALL SELECT unnest(grouped_categories), false FROM normalized
)
GROUP BY category
"""

BUSINESS_CSV_ROUND_TRIP = f"""
SELECT nullif(c.business_id, '') AS business_id, nullif(c.name, '') AS name,
       nullif(c.address, '') AS address, c.postal_code, c.latitude, c.longitude, c.stars,
       c.review_count, nullif(c.categories, '') AS categories, primary_category, grouped_categories,
       raw.attributes
FROM ({CLEAN_BUSINESSES}) c
JOIN ({NORMALIZE_BUSINESSES}) USING (business_id)
JOIN businesses raw USING (line_no)
"""

CLEAN_CHECKINS = """
SELECT min(line_no) AS line_no, business_id, date
FROM checkins WHERE date IS NOT NULL GROUP BY business_id, date
"""

CHECKIN_ACTIVITY = rf"""
WITH entries AS (SELECT business_id, unnest(string_split(date, ',')) AS entry FROM checkins),
visits AS MATERIALIZED (
    SELECT DISTINCT business_id, primary_category,
           try_strptime(regexp_extract({strip_whitespace("entry")}, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS moment
    FROM entries JOIN ({NORMALIZE_BUSINESSES}) USING (business_id) WHERE moment IS NOT NULL
), slots AS (
    FROM (SELECT primary_category, count(*) AS total FROM visits GROUP BY primary_category),
         (SELECT range::INTEGER AS weekday FROM range(1, 8)), (SELECT range::INTEGER AS hour FROM range(24))
)
SELECT primary_category, weekday, hour, count(moment) AS visit_count,
       count(DISTINCT business_id) AS businesses, visit_count / total AS share
FROM slots LEFT JOIN (SELECT *, isodow(moment)::INTEGER AS weekday, hour(moment)::INTEGER AS hour FROM visits)
USING (primary_category, weekday, hour)
GROUP BY primary_category, weekday, hour, total
"""

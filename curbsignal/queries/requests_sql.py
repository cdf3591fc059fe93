"""DuckDB reference SQL for the queries in :mod:`.requests`."""

from curbsignal.queries.shared_sql import (
    WHITESPACE_CHARS,
    is_blank,
    number,
    strip_whitespace,
    terms,
    vocabulary,
    wall_clock,
    zip_code,
)

# SELECT expressions over raw and standardized requests, respectively; shared with the export queries.
STANDARD_COLUMNS = f"""
    line_no, service_request_id, coalesce(subject, '') AS subject,
    if({wall_clock("closed_datetime")} IS NULL, 'open', 'closed') AS status,
    CASE WHEN NOT {is_blank("status_notes")} THEN status_notes
         WHEN {wall_clock("closed_datetime")} IS NULL THEN 'Open'
         ELSE 'Issue Resolved' END AS status_notes,
    regexp_replace(lower({strip_whitespace("service_name")}), '[^a-z0-9{WHITESPACE_CHARS}]', '', 'g') AS service_name,
    agency_responsible,
    {wall_clock("requested_datetime")} AS created_date,
    {wall_clock("closed_datetime")} AS closed_date,
    address, {zip_code("zipcode")} AS zip_code,
    if({is_blank("media_url")}, 'no_media', media_url) AS media_url,
    {number("lat")} AS latitude, {number("lon")} AS longitude
"""

FULL_TEXT = f"""
    coalesce(nullif(concat_ws(' ',
        nullif({strip_whitespace("subject")}, ''),
        if(lower({strip_whitespace("status_notes")})
               IN ('', 'issue resolved', 'closed', 'completed', 'work completed'),
           NULL, lower({strip_whitespace("status_notes")}))), ''), service_name)
"""

STANDARDIZE_REQUESTS = f"SELECT {STANDARD_COLUMNS} FROM service_requests"

IMPUTE_REQUEST_LOCATIONS = f"""
WITH standard AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS located FROM ({STANDARDIZE_REQUESTS})
), by_zip AS (
    SELECT zip_code, median(latitude) AS latitude, median(longitude) AS longitude
    FROM standard WHERE located GROUP BY zip_code
), by_agency AS (
    SELECT agency_responsible, median(latitude) AS latitude, median(longitude) AS longitude
    FROM standard WHERE located GROUP BY agency_responsible
), usual_zip AS (
    SELECT agency_responsible, zip_code FROM standard WHERE zip_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY agency_responsible ORDER BY count(*) DESC, zip_code) = 1
)
SELECT line_no, coalesce(s.zip_code, u.zip_code) AS zip_code,
       if(located, s.latitude, coalesce(z.latitude, a.latitude, s.latitude)) AS latitude,
       if(located, s.longitude, coalesce(z.longitude, a.longitude, s.longitude)) AS longitude,
       NOT located AS latlon_imputed
FROM standard s
LEFT JOIN by_zip z ON z.zip_code = s.zip_code
LEFT JOIN by_agency a ON a.agency_responsible = s.agency_responsible
LEFT JOIN usual_zip u ON u.agency_responsible = a.agency_responsible
"""

DEDUP_REQUESTS = f"""
SELECT line_no, service_request_id, subject, status, status_notes, service_name, created_date,
       address, zip_code, latitude, longitude
FROM ({STANDARDIZE_REQUESTS})
WHERE line_no IN (SELECT min(line_no) FROM service_requests GROUP BY service_request_id)
QUALIFY line_no = min(line_no) OVER (PARTITION BY address, service_name, created_date)
"""

REQUEST_SEVERITY = f"""
SELECT *, CASE WHEN regexp_matches(lower(full_text), 'emergency|danger|fire|hazard') THEN 'high'
               WHEN regexp_matches(lower(full_text), 'noise|leak|blocked') THEN 'medium'
               WHEN regexp_matches(lower(full_text), 'broken|request') THEN 'low'
               ELSE 'unknown' END AS severity
FROM (SELECT line_no, service_name, {FULL_TEXT} AS full_text FROM ({DEDUP_REQUESTS}))
"""

REQUEST_KEYWORDS = f"""
WITH described AS ({REQUEST_SEVERITY}),
request_terms AS ({terms("described", "full_text")}),
common AS ({vocabulary("request_terms", "described", 30)}),
found AS (
    SELECT line_no, array_to_string(list_sort(list(DISTINCT term))[1:3], ', ') AS keywords
    FROM request_terms JOIN common USING (term) GROUP BY line_no
)
SELECT line_no, coalesce(keywords, service_name) AS top_keywords
FROM described LEFT JOIN found USING (line_no)
"""

CLEAN_REQUESTS = f"""
SELECT line_no, s.service_request_id, s.subject, s.status, s.status_notes, s.service_name,
       raw.service_code, s.agency_responsible, s.created_date, s.closed_date, s.address, i.zip_code,
       s.media_url, i.latitude, i.longitude, i.latlon_imputed, full_text, severity, top_keywords
FROM ({STANDARDIZE_REQUESTS}) s
JOIN service_requests raw USING (line_no)
JOIN ({IMPUTE_REQUEST_LOCATIONS}) i USING (line_no)
JOIN ({REQUEST_SEVERITY}) USING (line_no)
JOIN ({REQUEST_KEYWORDS}) USING (line_no)
"""

REQUESTS_NEWEST_FIRST = f"""
SELECT line_no, service_request_id, created_date,
       row_number() OVER (ORDER BY created_date DESC NULLS LAST, line_no) AS sort_position
FROM ({DEDUP_REQUESTS})
"""

ZIP_CENTROIDS = f"""
SELECT zip_code,
       count(*) FILTER (has_both) AS located, count(*) FILTER (NOT has_both) AS unlocated,
       median(latitude) FILTER (has_both) AS latitude, median(longitude) FILTER (has_both) AS longitude
FROM (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS has_both FROM ({STANDARDIZE_REQUESTS})
)
WHERE zip_code IS NOT NULL GROUP BY zip_code
"""

REQUEST_FIELD_QUALITY = " UNION ALL ".join(
    f"""
    SELECT agency_responsible, '{field}' AS field_name,
           count(*) FILTER ({is_blank(field)}) AS missing,
           count(*) FILTER (NOT {is_blank(field)} AND {parse(field)} IS NULL) AS unreadable,
           count({parse(field)}) AS usable
    FROM service_requests GROUP BY agency_responsible
    """
    for field, parse in (
        ("requested_datetime", wall_clock),
        ("closed_datetime", wall_clock),
        ("zipcode", zip_code),
        ("lat", number),
        ("lon", number),
    )
)

AGENCY_BACKLOG = f"""
WITH cases AS MATERIALIZED (
    SELECT agency_responsible, strftime(created_date, '%Y-%m') AS opened,
           strftime(closed_date, '%Y-%m') AS closed,
           (epoch_us(closed_date) - epoch_us(created_date)) / 86400e6 AS days
    FROM ({STANDARDIZE_REQUESTS}) SEMI JOIN ({DEDUP_REQUESTS}) USING (line_no)
    WHERE created_date IS NOT NULL AND (closed_date IS NULL OR closed_date >= created_date)
), months AS (SELECT opened AS month FROM cases UNION SELECT closed FROM cases WHERE closed IS NOT NULL)
SELECT agency_responsible, month, count(*) FILTER (opened = month) AS opened_count,
       count(*) FILTER (closed = month) AS closed_count,
       count(*) FILTER (opened <= month AND (closed IS NULL OR closed > month)) AS backlog,
       quantile_cont(days, 0.5) FILTER (closed = month) AS median_days,
       quantile_cont(days, 0.9) FILTER (closed = month) AS p90_days
FROM cases, months GROUP BY agency_responsible, month
"""

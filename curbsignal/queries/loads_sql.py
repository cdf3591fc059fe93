"""DuckDB SQL reference implementations of the queries in :mod:`.loads`."""

from curbsignal.queries.businesses_sql import (
    CLEAN_BUSINESSES,
    NORMALIZE_BUSINESSES,
    HAS_VALID_COORDINATES,
)
from curbsignal.queries.matching_sql import MATCH_REQUESTS
from curbsignal.queries.requests_sql import (
    FULL_TEXT,
    REQUEST_SEVERITY,
    STANDARD_COLUMNS,
)
from curbsignal.queries.shared_sql import (
    haversine_miles,
    number,
    strip_whitespace,
    terms,
    vocabulary,
    wall_clock,
    weights,
)

_QUOTED_PATTERN = '"(?:[^"]|"")*"'
_CSV_FIELD_PATTERN = f'((?:{_QUOTED_PATTERN})?(?:[^",][^,]*)?),'

_TEXT_FIELDS = ", ".join(
    f"if(is_valid, nullif(fields[list_position(names, '{name}')], ''), NULL) AS {name}"
    for name in (
        "subject status status_notes service_name service_code agency_responsible "
        "requested_datetime updated_datetime expected_datetime closed_datetime "
        "address zipcode media_url lat lon"
    ).split()
)


def _split_csv_fields(record: str) -> str:
    return f"""
        if({record} <> '' AND regexp_full_match({record} || ',', '(?:{_CSV_FIELD_PATTERN})*'),
           [replace(regexp_extract(field, '^{_QUOTED_PATTERN}')[2:-2], '""', '"')
                || regexp_replace(field, '^{_QUOTED_PATTERN}', '')
            FOR field IN regexp_extract_all({record} || ',', '{_CSV_FIELD_PATTERN}', 1)], NULL)
    """


READ_REQUEST_EXPORTS = f"""
SELECT line_no, file_name,
       coalesce(len(fields) = len(names) AND list_unique(names) = len(names), false) AS is_valid,
       if(is_valid, try_cast(regexp_extract(fields[list_position(names, 'service_request_id')],
                                            '^ *[+-]?[0-9]+ *$') AS BIGINT), NULL)
           AS service_request_id,
       {_TEXT_FIELDS}
FROM (
    SELECT line_no, file_name, {_split_csv_fields("record")} AS fields,
           [replace(lower({strip_whitespace("name")}), ' ', '_') FOR name IN {_split_csv_fields("header")}] AS names
    FROM request_exports
)
"""

READ_REVIEW_FEED = rf"""
SELECT line_no, file_name, review IS NOT NULL AS is_valid, review ->> 'review_id' AS review_id,
       review ->> 'business_id' AS business_id, {number("(review ->> 'stars')")} AS stars,
       review ->> 'text' AS text,
       try_strptime(regexp_extract(review ->> 'date', '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS date
FROM (
    SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS review
    FROM review_feed
)
"""

UPSERT_REQUEST_EXPORTS = f"""
WITH versions AS (
    SELECT *, false AS is_export FROM service_requests
    WHERE line_no IN (SELECT min(line_no) FROM service_requests GROUP BY service_request_id)
    UNION ALL BY NAME
    SELECT *, true AS is_export FROM ({READ_REQUEST_EXPORTS})
), winners AS (
    SELECT *, CASE WHEN NOT is_export THEN 'kept'
                   WHEN bool_and(is_export) OVER (PARTITION BY service_request_id) THEN 'inserted'
                   ELSE 'updated' END AS outcome
    FROM versions WHERE service_request_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY service_request_id
        ORDER BY {wall_clock("updated_datetime")} DESC NULLS LAST, is_export DESC, line_no DESC)
)
SELECT service_request_id, outcome, service_name, status, status_notes, agency_responsible,
       created_date, closed_date, zip_code
FROM (SELECT {STANDARD_COLUMNS}, outcome FROM winners)
"""

MERGE_EXPORT_MATCHES = f"""
WITH new_cases AS MATERIALIZED (
    SELECT {STANDARD_COLUMNS}
    FROM ({READ_REQUEST_EXPORTS}) ANTI JOIN service_requests USING (service_request_id)
    WHERE service_request_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY service_request_id)
)
SELECT 'base' AS origin, line_no, service_request_id, service_name, nearest_business_id,
       nearest_primary_category, distance_miles
FROM ({MATCH_REQUESTS})
UNION ALL
SELECT 'export', r.line_no, service_request_id, service_name, business_id, primary_category,
       {haversine_miles("r", "b")} AS distance
FROM (SELECT * FROM new_cases WHERE {HAS_VALID_COORDINATES}) r
JOIN ({CLEAN_BUSINESSES}) b ON {haversine_miles("r", "b")} <= 0.5
JOIN ({NORMALIZE_BUSINESSES}) USING (business_id)
QUALIFY row_number() OVER (PARTITION BY r.line_no ORDER BY distance, business_id) = 1
"""

EXPORT_TEXTS = f"""
SELECT line_no, service_request_id, service_name, {FULL_TEXT} AS full_text
FROM (SELECT {STANDARD_COLUMNS} FROM ({READ_REQUEST_EXPORTS}) WHERE is_valid)
"""

EXPORT_REQUEST_TFIDF = f"""
WITH history AS ({REQUEST_SEVERITY}), exported AS ({EXPORT_TEXTS}),
history_terms AS (SELECT * FROM ({terms("history", "full_text")}) WHERE words = 1),
exported_terms AS ({terms("exported", "full_text")}),
chosen AS ({vocabulary("history_terms", "history", 5000)})
{weights("exported_terms", "chosen")}
"""

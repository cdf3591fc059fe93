"""DuckDB SQL builders shared by the ``*_sql`` modules.

Rules and constants are duplicated rather than imported so that the SQL validates them independently.
"""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_blank(text: str) -> str:
    """Return SQL that checks whether ``text`` is null, empty or only whitespace."""
    return f"coalesce({strip_whitespace(text)}, '') = ''"


def zip_code(text: str) -> str:
    """Return SQL that extracts the first five consecutive digits of ``text`` as a ZIP code."""
    return f"nullif(regexp_extract({text}, '[0-9]{{5}}'), '')"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal number, or null if invalid."""
    cast_expr = f"try_cast({strip_whitespace(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({strip_whitespace(text)}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def wall_clock(text: str) -> str:
    """Return SQL that parses ``text`` as a local timestamp, discarding any UTC offset."""
    pattern = (
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)?)?"
    )
    local_time = (
        rf"regexp_extract({strip_whitespace(text)}, '^.{{10}}(.{{9}}(\.\d{{1,6}})?)?')"
    )
    return f"if(regexp_full_match({strip_whitespace(text)}, '{pattern}'), try_cast({local_time} AS TIMESTAMP), NULL)"


def haversine_miles(left_alias: str, right_alias: str) -> str:
    """Return SQL for the haversine distance in miles between the rows of two table aliases."""
    return f"""2 * 3958.8 * asin(least(1, sqrt(
        pow(sin(radians({right_alias}.latitude - {left_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
          * pow(sin(radians({right_alias}.longitude - {left_alias}.longitude) / 2), 2))))"""


def topic(text: str) -> str:
    """Return SQL that assigns a complaint topic to lowercase ``text`` by keyword matching."""
    return f"""CASE
        WHEN regexp_matches({text}, 'service') THEN 'Service'
        WHEN regexp_matches({text}, 'staff|employee') THEN 'Staff Behavior'
        WHEN regexp_matches({text}, 'wait') THEN 'Wait Time'
        WHEN regexp_matches({text}, 'food') THEN 'Food Quality'
        WHEN regexp_matches({text}, 'dirty|clean|filthy') THEN 'Cleanliness'
        WHEN regexp_matches({text}, 'price|expensive') THEN 'Price'
        WHEN regexp_matches({text}, 'order') THEN 'Order Accuracy'
        WHEN regexp_matches({text}, 'atmosphere|environment') THEN 'Environment'
        ELSE 'Other' END"""


def terms(table: str, text: str) -> str:
    """Return a query with one row (``line_no``, ``term``, ``words``) per unigram and bigram."""
    return rf"""
    WITH runs AS (
        SELECT line_no, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT line_no, regexp_extract_all(lower({text}), '[\pL\pN_]{{2,}}') AS found FROM {table})
    ), tokens AS (
        SELECT line_no, token, lead(token) OVER (PARTITION BY line_no ORDER BY place) AS follower
        FROM runs WHERE token NOT IN (SELECT word FROM stop_words)
    )
    SELECT line_no, token AS term, 1 AS words FROM tokens
    UNION ALL
    SELECT line_no, token || ' ' || follower, 2 FROM tokens WHERE follower IS NOT NULL
    """


def vocabulary(term_table: str, document_table: str, vocab_size: int) -> str:
    """Return a query for the ``vocab_size`` most frequent :func:`terms`, with their counts and IDF."""
    return f"""
    SELECT term, count(*) AS occurrences, count(DISTINCT line_no) AS doc_count,
           ln((1 + (SELECT count(*) FROM {document_table})) / (1 + count(DISTINCT line_no))) + 1 AS idf
    FROM {term_table} GROUP BY term ORDER BY occurrences DESC, term LIMIT {vocab_size}
    """


def weights(term_table: str, vocabulary_table: str) -> str:
    """Return a query for the L2-normalized TF-IDF weights of the :func:`terms` in a :func:`vocabulary`."""
    return f"""
    SELECT line_no, term, count(*) AS term_count,
           count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY line_no)) AS weight
    FROM {term_table} JOIN {vocabulary_table} USING (term) GROUP BY line_no, term, idf
    """


def line(x: str, y: str) -> str:
    """Return linear regression aggregates ``slope``, ``intercept`` and ``correlation``, null if undefined."""
    return f"""
        if(min({x}) < max({x}), regr_slope({y}, {x}), NULL) AS slope,
        if(min({x}) < max({x}), regr_intercept({y}, {x}), NULL) AS intercept,
        if(min({x}) < max({x}) AND min({y}) < max({y}), corr({y}, {x}), NULL) AS correlation
    """

"""DuckDB reference SQL for the queries in :mod:`.reviews`."""

from curbsignal.queries.businesses_sql import CLEAN_BUSINESSES
from curbsignal.queries.shared_sql import WHITESPACE_CHARS, strip_whitespace

IS_COMPLETE = "text IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)"


def build_clean_reviews_sql(raw_table: str) -> str:
    """Build a query that filters, deduplicates and normalizes the reviews in ``raw_table``."""
    return f"""
    SELECT line_no, review_id, business_id, stars, text, length(text) AS review_length,
           len(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')) AS word_count, date
    FROM (
        SELECT * REPLACE (lower({strip_whitespace("text")}) AS text) FROM {raw_table} WHERE {IS_COMPLETE}
        QUALIFY line_no = min(line_no) OVER (PARTITION BY review_id)
    )
    WHERE business_id IN (SELECT business_id FROM ({CLEAN_BUSINESSES}))
    """


def _apply_context_modifier(valence: str, distance: int, decay: float) -> str:
    kind_col = f"kind_{distance}"
    weight_col = f"weight_{distance}"
    return f"""CASE {kind_col}
        WHEN 'booster' THEN {valence} + if({valence} < 0, -1, 1) * {weight_col} * {decay}::DOUBLE
        WHEN 'negator' THEN {valence} * {weight_col} ELSE {valence} END"""


def build_sentiment_sql(clean_reviews_sql: str) -> str:
    """Build a query that scores the sentiment of cleaned reviews by exploding them to one row per token."""
    return f"""
    WITH clean AS ({clean_reviews_sql}), words AS (
        SELECT line_no, generate_subscripts(found, 1) AS place,
               regexp_replace(unnest(found), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
        FROM (SELECT line_no, regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+') AS found FROM clean)
    ), context AS (
        SELECT line_no, place, kind, weight,
               lag(kind, 1) OVER w AS kind_1, lag(weight, 1) OVER w AS weight_1,
               lag(kind, 2) OVER w AS kind_2, lag(weight, 2) OVER w AS weight_2,
               lag(kind, 3) OVER w AS kind_3, lag(weight, 3) OVER w AS weight_3,
               min(if(token = 'but', place, NULL)) OVER (PARTITION BY line_no) AS contrast
        FROM words LEFT JOIN sentiment_lexicon USING (token)
        WINDOW w AS (PARTITION BY line_no ORDER BY place)
    ), valences AS (
        SELECT line_no,
               {_apply_context_modifier("weight", 1, 1.0)} AS value_1,
               {_apply_context_modifier("value_1", 2, 0.95)} AS value_2,
               {_apply_context_modifier("value_2", 3, 0.9)} AS value_3,
               CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS factor
        FROM context WHERE kind = 'valence'
    ), sums AS (
        SELECT clean.*, length(text) - length(replace(text, '?', '')) AS questions,
               0.292 * least(4, length(text) - length(replace(text, '!', '')))
                   + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions
                          ELSE 0 END AS emphasis,
               if(abs(total) > 1e-9, total + sign(total) * emphasis, 0) AS s
        FROM clean LEFT JOIN (
            SELECT line_no, sum(value_3 * factor) AS total FROM valences GROUP BY line_no
        ) USING (line_no)
    )
    SELECT line_no, review_id, business_id, stars, date,
           round(s / sqrt(s * s + 15), 4) AS sentiment_score,
           CASE WHEN sentiment_score >= 0.05 THEN 'positive'
                WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
    FROM sums
    """


CLEAN_REVIEWS = build_clean_reviews_sql("reviews")

SCORE_REVIEW_SENTIMENT = (
    f"SELECT * EXCLUDE (date) FROM ({build_sentiment_sql(CLEAN_REVIEWS)})"
)

REJECTED_REVIEWS = f"""
SELECT line_no, review_id, business_id,
       CASE WHEN text IS NULL THEN 'missing_text'
            WHEN stars IS NULL OR isnan(stars) THEN 'missing_stars'
            WHEN first_complete < line_no THEN 'duplicate' ELSE 'unknown_business' END AS reason,
       if(reason = 'duplicate', first_complete, NULL) AS first_line_no
FROM (
    SELECT *, min(if({IS_COMPLETE}, line_no, NULL)) OVER (PARTITION BY review_id) AS first_complete
    FROM reviews
)
WHERE line_no NOT IN (SELECT line_no FROM ({CLEAN_REVIEWS}))
"""

SENTIMENT_STAR_REPORT = f"""
WITH outcomes AS (
    SELECT CASE WHEN stars <= 2 THEN 'negative' WHEN stars >= 4 THEN 'positive' ELSE 'neutral' END
               AS truth,
           sentiment_label AS guess
    FROM ({SCORE_REVIEW_SENTIMENT})
), classes AS (
    SELECT label, count(*) FILTER (truth = label) AS support,
           coalesce(avg((truth = guess)::INT) FILTER (guess = label), 0) AS "precision",
           coalesce(avg((truth = guess)::INT) FILTER (truth = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (SELECT *, unnest(list_distinct([truth, guess])) AS label FROM outcomes) GROUP BY label
), report AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro avg', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1) FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(support)::BIGINT, weighted_avg("precision", support),
           weighted_avg(recall, support), weighted_avg(f1, support)
    FROM classes
)
SELECT *, (SELECT avg((truth = guess)::INT) FROM outcomes) AS accuracy
FROM report WHERE support IS NOT NULL
"""

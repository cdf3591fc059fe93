"""DuckDB SQL reference implementations of the queries in :mod:`.complaints`."""

from curbsignal.queries.businesses_sql import NORMALIZE_BUSINESSES
from curbsignal.queries.reviews_sql import CLEAN_REVIEWS
from curbsignal.queries.shared_sql import terms, topic, vocabulary, weights

LABEL_COMPLAINTS = f"""
SELECT line_no, review_id, business_id, stars, text, {topic("text")} AS category
FROM ({CLEAN_REVIEWS}) WHERE stars <= 2
"""

_TERMS_CTE = f"""
WITH complaints AS ({LABEL_COMPLAINTS}),
complaint_terms AS ({terms("complaints", "text")}),
single_words AS (SELECT * FROM complaint_terms WHERE words = 1)
"""

PHRASE_COUNTS = f"""
{_TERMS_CTE}
SELECT term AS phrase, count(*) AS occurrences, count(DISTINCT line_no) AS complaint_count
FROM complaint_terms WHERE words = 2 GROUP BY term
"""

COMPLAINT_PHRASE_TOPICS = f"""
SELECT *, {topic("phrase")} AS category FROM ({PHRASE_COUNTS}) WHERE complaint_count >= 20
"""

MINE_COMPLAINTS = f"""
{_TERMS_CTE}, keywords AS ({vocabulary("single_words", "complaints", 50)})
SELECT 'keyword' AS kind, term, sum(weight) AS score
FROM ({weights("single_words", "keywords")}) GROUP BY term
UNION ALL
SELECT 'phrase', phrase, occurrences::DOUBLE FROM ({COMPLAINT_PHRASE_TOPICS})
"""

COMPLAINT_VOCABULARY = f"""
{_TERMS_CTE}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, doc_count, idf
FROM ({vocabulary("complaint_terms", "complaints", 2000)})
"""

COMPLAINT_TFIDF = f"""
{_TERMS_CTE}, chosen AS ({vocabulary("complaint_terms", "complaints", 2000)})
{weights("complaint_terms", "chosen")}
"""

COMPLAINT_KEYWORDS_BY_CATEGORY = f"""
{_TERMS_CTE}, corpora AS (
    SELECT line_no, primary_category, count(*) OVER (PARTITION BY primary_category) AS documents
    FROM complaints JOIN ({NORMALIZE_BUSINESSES}) USING (business_id)
), keywords AS (
    SELECT primary_category, term, count(*) AS occurrences,
           ln((1 + documents) / (1 + count(DISTINCT line_no))) + 1 AS idf
    FROM single_words JOIN corpora USING (line_no) GROUP BY primary_category, term, documents
    QUALIFY row_number() OVER (PARTITION BY primary_category ORDER BY count(*) DESC, term) <= 50
), weighted AS (
    SELECT primary_category, term, occurrences,
           count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY line_no)) AS weight
    FROM single_words JOIN corpora USING (line_no) JOIN keywords USING (primary_category, term)
    GROUP BY line_no, primary_category, term, occurrences, idf
)
SELECT primary_category, term AS keyword, occurrences, sum(weight) AS importance
FROM weighted GROUP BY ALL
"""

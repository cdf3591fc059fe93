"""DuckDB reference implementations of the :mod:`.queries` expressible in SQL; the tests compare the results."""

QUALITY_VERDICTS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         range(3) steps(step)
    GROUP BY doc_id
), spellings AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(regexp_extract_all('
        the of and to a in is that it for with as be have was on
        der die und den von zu das mit sich des auf für ist im dem nicht
        de la le et les en un une du que est pour dans qui pas
        el y los se del las por con no una para lo', '\S+')) listed(word)
), kinds AS (
    SELECT doc_id, avg(regexp_matches(word, '\pL')::INTEGER) AS lettered,
           avg((word IN (FROM spellings))::INTEGER) AS stopping
    FROM tokens GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           [rule FOR rule IN [
               if(n_words < 50, 'words', NULL),
               if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
               if(5 * len(regexp_extract_all(body, '!')) > n_words, 'exclamations_per_word', NULL),
               if(coalesce(lettered, 0) < 0.8, 'lettered_word_share', NULL),
               if(coalesce(stopping, 0) < 0.02, 'stop_word_share', NULL),
               if(2 * n_repeat_words > n_words, 'repeated_word_share', NULL),
               if(10 * n_dup_lines > 3 * len(lines), 'repeated_line_share', NULL),
               if(10 * len([1 FOR line IN lines IF regexp_matches(line, '^[ \t-\r]*[-*•‣◦▪]')])
                  > 9 * len(lines), 'bullet_line_share', NULL),
               if(10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
                  > 3 * len(lines), 'ellipsis_line_share', NULL)
           ] IF rule IS NOT NULL] AS failed_rules
    FROM parts LEFT JOIN repeated USING (doc_id) LEFT JOIN kinds USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), len(failed_rules) = 0 AS kept, failed_rules FROM judged
"""

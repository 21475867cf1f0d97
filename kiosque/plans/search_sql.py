"""DuckDB SQL reference queries for the search plans."""

from kiosque.plans.common_sql import (
    ALL_TEXT_POSTINGS,
    ARTICLE_FIELDS,
    ARTICLE_WORDS,
    CORPUS,
    FRENCH_OCCURRENCES,
    FULL_TEXT,
    IS_STOP_WORD,
    QUERY_WORDS,
    bm25,
    french_stem,
    week,
    words,
)

_FRENCH_FIELD_SCORES = f"""(
    SELECT request_id, id AS article_id, field_name, sum(score) AS score
    FROM {bm25(FRENCH_OCCURRENCES)}
    JOIN (SELECT DISTINCT request_id, {french_stem("q.term")} AS term
          FROM {QUERY_WORDS} q WHERE q.term NOT {IS_STOP_WORD}) USING (term)
    GROUP BY ALL)"""

_EMPTY_QUERY_MATCHES = "(SELECT request_id, article_id FROM search_requests JOIN indexed_articles ON coalesce(query_text, '') = '')"
_IN_DATES = "(date_min IS NULL OR published_at >= date_min) AND (date_max IS NULL OR published_at <= date_max)"
_IN_SOURCES = "(coalesce(len(sources), 0) = 0 OR list_contains(sources, source_name))"

SEARCH_DATASET = f"""
SELECT request_id, article_id,
       row_number() OVER (PARTITION BY request_id ORDER BY published_at DESC NULLS LAST, article_id) AS seq_no,
       published_at, sum(score) AS score
FROM {ALL_TEXT_POSTINGS} JOIN {QUERY_WORDS} USING (term) JOIN indexed_articles ON article_id = id
GROUP BY request_id, article_id, published_at
"""

HIT_COUNTS = f"""
SELECT request_id, count(article_id) AS n_hits
FROM search_requests LEFT JOIN ({SEARCH_DATASET}) USING (request_id) GROUP BY request_id
"""

MULTI_FIELD_SEARCH = f"""
WITH outlets AS (
    SELECT article_id, source_name, count(*) OVER () AS n, count(*) OVER (PARTITION BY source_name) AS df
    FROM indexed_articles WHERE source_name IS NOT NULL),
scores AS (
    SELECT request_id, article_id, score FROM {_FRENCH_FIELD_SCORES} WHERE field_name <> 'content'
    UNION ALL SELECT request_id, article_id, ln(1 + (n - df + 0.5) / (df + 0.5))
    FROM search_requests JOIN outlets ON source_name = query_text)
SELECT request_id, article_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(max(score), 6) DESC, article_id))::INT AS hit_rank,
       max(score) AS score
FROM scores GROUP BY request_id, article_id QUALIFY hit_rank <= 10
"""

SEARCH_PAGE = f"""
WITH hits AS (
    SELECT request_id, article_id, max(score * if(field_name = 'title', 4, 1)) AS score
    FROM {_FRENCH_FIELD_SCORES} GROUP BY ALL
    UNION ALL SELECT *, 0 FROM {_EMPTY_QUERY_MATCHES})
SELECT request_id, article_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(sort_by = 'published_at', epoch(published_at), round(score, 6)) DESC NULLS LAST, article_id
       ) AS hit_rank,
       score, title, source_name, strftime(published_at, '%a %b %d %Y') AS display_date,
       count(*) OVER (PARTITION BY request_id) AS total, ceil(total / coalesce(page_size, 10))::BIGINT AS total_pages
FROM hits JOIN search_requests USING (request_id) JOIN indexed_articles USING (article_id)
WHERE {_IN_DATES} AND {_IN_SOURCES} AND coalesce(page_size, 10) > 0
QUALIFY hit_rank - coalesce(page_from, 0) BETWEEN 1 AND coalesce(page_size, 10)
"""

SEARCH_PAGE_FACETS = f"""
WITH counts AS (
    SELECT request_id, source_name, count(*) AS n,
           row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, source_name) AS place
    FROM (SELECT request_id, article_id FROM {_FRENCH_FIELD_SCORES} UNION SELECT * FROM {_EMPTY_QUERY_MATCHES})
    JOIN search_requests USING (request_id) JOIN indexed_articles USING (article_id)
    WHERE source_name IS NOT NULL AND {_IN_DATES} GROUP BY request_id, source_name),
chosen AS (SELECT DISTINCT request_id, unnest(sources) AS source_name, true AS is_chosen FROM search_requests)
SELECT request_id, source_name, coalesce(n, 0) AS n_articles, coalesce(is_chosen, false) AS selected
FROM counts FULL JOIN chosen USING (request_id, source_name)
WHERE source_name IS NOT NULL AND (place <= 10 OR is_chosen)
"""

FACETED_SEARCH = f"""
WITH matches AS (
    SELECT * FROM (
        SELECT request_id, article_id FROM {_FRENCH_FIELD_SCORES} WHERE field_name <> 'content'
        UNION SELECT * FROM {_EMPTY_QUERY_MATCHES}
        UNION SELECT request_id, article_id FROM search_requests JOIN indexed_articles ON source_name = query_text)
    JOIN search_requests USING (request_id) JOIN indexed_articles USING (article_id)),
weekly AS (
    SELECT request_id, {week("published_at")} AS monday, count(*) AS n
    FROM matches WHERE published_at IS NOT NULL AND {_IN_SOURCES} GROUP BY ALL),
calendar AS (
    SELECT request_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
    FROM weekly GROUP BY request_id)
SELECT request_id, 'source_name' AS facet, source_name AS facet_value, count(*) AS n_articles,
       coalesce(bool_or(list_contains(sources, source_name)), false) AS selected
FROM matches WHERE source_name IS NOT NULL AND {_IN_DATES} GROUP BY request_id, source_name
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, source_name) <= 10
UNION ALL
SELECT request_id, 'publishing_frequency', monday::VARCHAR, coalesce(n, 0),
       coalesce(date_min, date_max) IS NOT NULL AND coalesce(date_min <= date_max, true)
       AND coalesce(date_min < monday + 7, true) AND coalesce(date_max >= monday, true)
FROM calendar LEFT JOIN weekly USING (request_id, monday) JOIN search_requests USING (request_id)
"""

KEYWORD_FACETS = """
WITH counts AS (
    SELECT facet, facet_value, count(*) AS n_articles,
           (row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value))::INT AS value_rank
    FROM (UNPIVOT indexed_articles ON source_name, author, url, url_to_image INTO NAME facet VALUE facet_value)
    GROUP BY facet, facet_value)
SELECT *, (sum(if(value_rank > 10, n_articles, 0)) OVER (PARTITION BY facet))::BIGINT AS n_other
FROM counts QUALIFY value_rank <= 10
"""

WEEKLY_PUBLISHING = f"""
WITH dated AS (
    SELECT article_id, source_name, {week("published_at")} AS week_start
    FROM indexed_articles WHERE source_name IS NOT NULL),
calendar AS (
    SELECT source_name, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated GROUP BY source_name)
SELECT source_name, week_start, count(article_id) AS n_articles
FROM calendar LEFT JOIN dated USING (source_name, week_start) GROUP BY ALL
"""

PHRASE_SEARCH = f"""
WITH phrases AS (SELECT request_id, {words("query_text")} AS phrase FROM search_requests)
SELECT request_id, article_id, field_name, count(*)::INT AS n_occurrences, min(place)::INT AS first_position
FROM phrases JOIN {ARTICLE_WORDS} ON word = phrase[1] JOIN {ARTICLE_FIELDS} USING (article_id, field_name)
WHERE words[place + 1 : place + len(phrase)] = phrase
GROUP BY ALL
"""

_TYPO_HITS = f"""(
    WITH spoken AS (
        SELECT request_id, unnest(phrase) AS asked, generate_subscripts(phrase, 1) AS place
        FROM (SELECT request_id, {words("query_text")} AS phrase FROM search_requests)),
    wanted AS (
        SELECT request_id, asked, row_number() OVER (PARTITION BY request_id ORDER BY min(place)) AS word_no,
               count(*) OVER (PARTITION BY request_id) AS n_words
        FROM spoken GROUP BY request_id, asked),
    near AS (
        SELECT asked, word, CASE WHEN length(asked) > 7 THEN 2 WHEN length(asked) > 3 THEN 1 ELSE 0 END AS allowed
        FROM (SELECT DISTINCT asked FROM wanted)
        JOIN (SELECT DISTINCT word FROM {ARTICLE_WORDS}) ON abs(length(asked) - length(word)) <= 2),
    -- levenshtein counts bytes, so each character is first replaced by one byte that stands for it.
    variants AS (
        SELECT asked, word, levenshtein(
            array_to_string([chr(48 + instr(asked, c)::INT) FOR c IN string_split(asked, '')], ''),
            array_to_string([chr(48 + instr(asked, c)::INT) FOR c IN string_split(word, '')], '')) AS distance, allowed
        FROM near),
    matches AS (
        SELECT * FROM wanted JOIN variants USING (asked) JOIN {ARTICLE_WORDS} USING (word) WHERE distance <= allowed
        QUALIFY distance = min(distance) OVER (PARTITION BY request_id, article_id, word_no)),
    by_word AS (
        SELECT m.request_id, m.article_id, m.n_words, m.word_no, m.distance,
               min(list_position(['content', 'description', 'title'], m.field_name) - 1) AS field_no,
               min(least(coalesce(abs(m.place - p.place), 8), 8)) AS gap
        FROM matches m LEFT JOIN matches p ON p.request_id = m.request_id AND p.article_id = m.article_id
             AND p.field_name = m.field_name AND p.word_no = m.word_no - 1
        GROUP BY ALL)
    SELECT request_id, article_id, sum(distance)::INT AS typos, sum(if(word_no > 1, gap, 0))::INT AS proximity,
           min(field_no)::INT AS best_field, count_if(distance = 0)::INT AS n_exact
    FROM by_word GROUP BY request_id, article_id, n_words HAVING count(*) = n_words)"""

TYPO_TOLERANT_SEARCH = f"""
SELECT request_id, article_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY published_at DESC NULLS LAST, typos, proximity, best_field, n_exact DESC, article_id
       ))::INT AS hit_rank,
       published_at, typos, proximity, best_field, n_exact
FROM {_TYPO_HITS} JOIN indexed_articles USING (article_id) QUALIFY hit_rank <= 20
"""

TYPO_SEARCH_SOURCE_FACET = f"""
SELECT request_id, source_name, count(*) AS n_articles, count(*) FILTER (typos = 0) AS n_exact
FROM {_TYPO_HITS} JOIN indexed_articles USING (article_id) WHERE source_name IS NOT NULL GROUP BY ALL
"""

FEED_KEYWORD_FILTER = f"""
SELECT DISTINCT request_id, item_id, list_has_all(title_words, asked) AS in_title
FROM (SELECT request_id, {words("query_text")} AS asked FROM search_requests)
JOIN (SELECT item_id, {words(FULL_TEXT)} AS held, {words("title")} AS title_words FROM feed_articles)
  ON len(asked) > 0 AND list_has_all(held, asked)
"""


def _space_padded_words(text: str) -> str:
    return f"' ' || array_to_string({words(text)}, ' ') || ' '"


FEED_PHRASE_FILTER = f"""
SELECT request_id, item_id, bool_or(field_name = 'title') AS in_title
FROM (SELECT request_id, {_space_padded_words("query_text")} AS phrase FROM search_requests)
JOIN (SELECT item_id, field_name, {_space_padded_words("text")} AS held
      FROM (UNPIVOT feed_articles ON title, description, content INTO NAME field_name VALUE text))
  ON trim(phrase) <> '' AND contains(held, phrase)
GROUP BY ALL
"""

_CORPUS_WORDS = f"(SELECT record_id AS id, 'text' AS field_name, unnest({words('full_text')}) AS term FROM {CORPUS})"

NEAREST_TEXTS = f"""
SELECT record_id, (row_number() OVER (ORDER BY round(score, 6) DESC, record_id))::INT AS hit_rank, score, full_text
FROM {bm25(_CORPUS_WORDS)} JOIN {CORPUS} ON record_id = id WHERE term = 'machine' QUALIFY hit_rank <= 10
"""

_DOCUMENT_WORDS = f"(SELECT doc_id AS id, 'text' AS field_name, unnest({words('text')}) AS term FROM documents)"

NEAREST_DOCUMENTS_BATCH = f"""
SELECT item_id, id AS doc_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(sum(score), 6) DESC, id))::INT AS hit_rank,
       sum(score) AS score
FROM {bm25(_DOCUMENT_WORDS)} JOIN (SELECT DISTINCT item_id, unnest({words("text")}) AS term FROM benchmark) USING (term)
GROUP BY item_id, id QUALIFY hit_rank <= 10
"""

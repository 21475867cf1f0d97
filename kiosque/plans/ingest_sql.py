"""DuckDB SQL reference queries for the ingest plans."""

from kiosque.plans.common_sql import (
    ARTICLE_ID,
    CRAWLABLE_ITEMS,
    CURATED_ARTICLES,
    FULL_TEXT,
    QUERY_WORDS,
    bm25,
    components,
    parse_utc,
    words,
)

_DECLARED_KEYS = "('source', 'author', 'title', 'description', 'url', 'urlToImage', 'publishedAt', 'content')"

CHECKED_LINES = f"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN try_cast(raw_line AS JSON) END AS doc
        FROM landed_lines),
    keyed AS (
        SELECT *, doc ->> 'publishedAt' AS published_at, list_sort(list_distinct(list_filter(
            coalesce(json_keys(doc), []),
            lambda k: k NOT IN {_DECLARED_KEYS}
        ))) AS unknown_fields
        FROM parsed)
    SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN len(unknown_fields) > 0 THEN 'unknown_field'
                   WHEN json_type(doc -> 'source') NOT IN ('OBJECT', 'NULL') THEN 'bad_source'
                   WHEN published_at IS NOT NULL AND {parse_utc("published_at")} IS NULL THEN 'bad_date'
                   ELSE 'accepted' END AS outcome
    FROM keyed)"""

_LINE_RECORDS = f"""(
    SELECT line_id, outcome, landing_day, landing_hour, doc ->> '$.source.id' AS source_id,
           doc ->> '$.source.name' AS source_name, doc ->> 'author' AS author, doc ->> 'title' AS title,
           doc ->> 'description' AS description, doc ->> 'url' AS url, doc ->> 'urlToImage' AS url_to_image,
           published_at, doc ->> 'content' AS content
    FROM {CHECKED_LINES} WHERE doc IS NOT NULL)"""

READ_LANDED_FILES = f"SELECT * EXCLUDE (line_id, outcome) FROM {_LINE_RECORDS}"

STRICT_SCHEMA_CHECK = f"""
SELECT line_id, landing_day, landing_hour, outcome AS reason, unknown_fields
FROM {CHECKED_LINES} WHERE outcome NOT IN ('blank', 'accepted')
"""

LOAD_ARTICLES = f"SELECT * FROM {CURATED_ARTICLES}"

INDEX_UPSERT = f"""
SELECT *, 'kept' AS outcome FROM indexed_articles ANTI JOIN {CURATED_ARTICLES} USING (article_id)
UNION ALL BY NAME
SELECT * EXCLUDE (source_id),
       if(article_id IN (SELECT article_id FROM indexed_articles), 'replaced', 'inserted') AS outcome
FROM {CURATED_ARTICLES}
"""

INDEX_REBUILD = f"""
SELECT md5(coalesce(title, 'None') || '|' || coalesce(source_name, 'None')) AS article_id, title, description,
       content, source_name, author, url, url_to_image, epoch_ms({parse_utc("published_at")}) AS published_ms
FROM {_LINE_RECORDS} WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY landing_day DESC, landing_hour DESC, line_id DESC) = 1
"""

CRAWL_TO_INDEX = f"""
WITH crawled AS (
    SELECT {ARTICLE_ID} AS article_id, first(published ORDER BY published::DATE DESC, published) AS published
    FROM {CRAWLABLE_ITEMS} GROUP BY 1)
SELECT article_id, coalesce(published, published_at) AS published_at,
       CASE WHEN crawled.article_id IS NULL THEN 'kept'
            WHEN indexed_articles.article_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM indexed_articles FULL JOIN crawled USING (article_id)
"""

REPAIR_MISSING_DAYS = f"""
WITH repaired AS (
    SELECT {ARTICLE_ID} AS article_id, published::DATE AS day, published, url FROM {CRAWLABLE_ITEMS}
    WHERE published::DATE NOT IN (SELECT landing_day FROM landed_articles)
      AND published::DATE BETWEEN (SELECT min(landing_day) FROM landed_articles)
                              AND (SELECT max(landing_day) FROM landed_articles)
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY day DESC, published, item_id) = 1),
rivals AS (
    SELECT {ARTICLE_ID} AS article_id, max(landing_day) AS last_day FROM landed_articles
    WHERE published_at IS NULL OR {parse_utc("published_at")} IS NOT NULL GROUP BY 1)
SELECT article_id, day AS landing_day, published AS published_at, url,
       CASE WHEN last_day > day THEN 'superseded'
            WHEN last_day IS NOT NULL OR article_id IN (SELECT article_id FROM indexed_articles) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM repaired LEFT JOIN rivals USING (article_id)
"""

_INGESTED_WORDS = f"(SELECT article_id AS id, '' AS field_name, unnest({words(FULL_TEXT)}) AS term FROM ingested)"

INGEST_THEN_SEARCH = f"""
WITH ingested AS ({INDEX_UPSERT}),
hits AS (
    SELECT request_id, id AS article_id, sum(score) AS score
    FROM {bm25(_INGESTED_WORDS)} JOIN {QUERY_WORDS} USING (term) GROUP BY ALL),
fields AS (SELECT article_id, source_name, unnest([title, description, content]) AS text FROM ingested)
SELECT request_id, article_id, source_name, score,
       bool_or(contains(concat(' ', array_to_string({words("text")}, ' '), ' '),
                        concat(' ', array_to_string({words("query_text")}, ' '), ' '))) AS has_phrase
FROM hits JOIN fields USING (article_id) JOIN search_requests USING (request_id) GROUP BY ALL
"""

REFRESH_TERM_STATISTICS = f"""
WITH versions AS (
    SELECT true AS is_before, {FULL_TEXT} AS text FROM indexed_articles
    UNION ALL SELECT false, {FULL_TEXT} FROM ({INDEX_UPSERT}))
SELECT word, count(*) FILTER (is_before) AS df_before, count(*) FILTER (NOT is_before) AS df_after
FROM (SELECT is_before, unnest(list_distinct({words("text")})) AS word FROM versions)
GROUP BY word HAVING df_before <> df_after
"""

HOSTED_INDEX_EXPORT = f"""
SELECT article_id AS object_id, * EXCLUDE (article_id, published_at), epoch_ms(published_at) AS published_ms
FROM {CURATED_ARTICLES}
"""

EXPORT_ANNOTATION_TASKS = """
SELECT landing_day, landing_hour,
       concat_ws(chr(10), coalesce(title, 'None'), coalesce(description, 'None'), coalesce(content, 'None'))
           AS task_text,
       source.name AS source_name, published_at, url_to_image
FROM landed_articles
"""

DUPLICATE_KEY_REPORT = """
WITH records AS (SELECT source.name AS source_name, coalesce(title, 'None') AS title, url FROM landed_articles)
SELECT source_name, count(*) AS n_records, count(DISTINCT title) AS n_titles, count(DISTINCT url) AS n_urls,
       count(DISTINCT title) FILTER (urls > 1) AS n_moved, count(DISTINCT url) FILTER (titles > 1) AS n_retitled
FROM (
    SELECT *, count(DISTINCT url) OVER (PARTITION BY source_name, title) AS urls,
           count(DISTINCT title) OVER (PARTITION BY source_name, url) AS titles
    FROM records)
GROUP BY source_name
"""

STORY_CHAINS = f"""
WITH links AS (
    SELECT x.record_id AS a, y.record_id AS b FROM landed_articles x JOIN landed_articles y USING (url) WHERE url <> ''
    UNION SELECT x.record_id, y.record_id FROM landed_articles x JOIN landed_articles y USING (title)
    WHERE title <> '' AND x.source.name IS NOT DISTINCT FROM y.source.name
    UNION SELECT record_id, record_id FROM landed_articles)
SELECT node AS record_id, component AS story_id, count(*) OVER (PARTITION BY component) AS n_records
FROM {components("links")}
"""

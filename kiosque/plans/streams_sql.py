"""DuckDB SQL reference queries for the streaming plans' results after all available input is processed."""

from kiosque.plans.common_sql import (
    ARTICLE_ID,
    CONTENT_WORD_COUNTS,
    CRAWLABLE_ITEMS,
    CURATED_ARTICLES,
    FEED_ITEMS,
    FULL_TEXT,
    domain,
    parse_utc,
    week,
    words,
)
from kiosque.plans.ingest_sql import CHECKED_LINES, INDEX_UPSERT
from kiosque.plans.words_sql import top_associations, weights

STREAM_INDEX_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({INDEX_UPSERT})"

STREAM_HOURLY_CRAWL = f"""
SELECT published::DATE AS landing_day, hour(published)::INT AS landing_hour, count(*) AS n_articles,
       min(published) AS first_published, max(published) AS last_published
FROM {CRAWLABLE_ITEMS} GROUP BY ALL
"""

STREAM_SCHEMA_GATE = f"SELECT landing_day, landing_hour, outcome, count(*) AS n_lines FROM {CHECKED_LINES} GROUP BY ALL"

STREAM_STRAY_RECORDS = f"""
SELECT record_id, landing_day, landing_hour, published AS published_at,
       CASE WHEN published IS NULL THEN 'undated' WHEN published < opening THEN 'before'
            WHEN published >= opening + to_hours(if(landing_hour = 0, 24, 1)) THEN 'after' END AS reason
FROM (
    SELECT *, {parse_utc("published_at")} AS published, landing_day + to_hours(landing_hour) AS opening
    FROM landed_articles)
WHERE reason IS NOT NULL
"""

STREAM_DAILY_COUNTS = f"""
SELECT published::DATE AS publish_date, lang, count(*) AS n_articles
FROM {FEED_ITEMS} WHERE published IS NOT NULL GROUP BY ALL
"""

STREAM_WEEKLY_FACETS = f"""
SELECT source_name, {week("published_at")} AS week_start, count(*) AS n_articles
FROM {CURATED_ARTICLES} WHERE source_name IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
"""

STREAM_SEARCH_ALERTS = f"""
SELECT DISTINCT request_id, article_id
FROM (SELECT request_id, sources, {words("query_text")} AS asked FROM search_requests)
JOIN (SELECT {ARTICLE_ID} AS article_id, source.name AS source_name, {words(FULL_TEXT)} AS held FROM feed_articles)
  ON len(asked) > 0 AND list_has_all(held, asked)
WHERE coalesce(len(sources), 0) = 0 OR list_contains(sources, source_name)
"""

STREAM_SOURCE_DIRECTORY = f"""
SELECT source.name AS source_name, {domain("url")} AS site_domain, landing_day AS last_day
FROM landed_articles WHERE source.name IS NOT NULL AND site_domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source.name ORDER BY landing_day DESC, landing_hour DESC, record_id DESC) = 1
"""

STREAM_ASSOCIATED_WORDS = top_associations(
    weights(CONTENT_WORD_COUNTS, "'machine', 'vaccin', 'vorzanes'")
)

"""DuckDB SQL equivalents of the crawl plans."""

from kiosque.plans.common_sql import (
    CRAWLABLE_ITEMS,
    FEED_ITEMS,
    FULL_TEXT,
    parse_utc,
    words,
)

_RUNS = f"""(
    SELECT DISTINCT trigger_id, timezone('Europe/Berlin', timezone('UTC', {parse_utc("fired_at")}))::DATE - 1 AS run_day
    FROM crawl_triggers WHERE run_day IS NOT NULL)"""

DAILY_CRAWL = f"""
SELECT published::DATE AS landing_day, 0 AS landing_hour, source.name AS source_name, title, url, published_at
FROM {CRAWLABLE_ITEMS} WHERE published::DATE IN (SELECT run_day FROM {_RUNS})
"""

FILTERED_CRAWL = f"""
SELECT crawl_name, published::DATE AS landing_day, source.name AS source_name, title, url, published_at
FROM (
    SELECT 'topic' AS crawl_name, * FROM {CRAWLABLE_ITEMS} WHERE list_has_all({words(FULL_TEXT)}, ['machine', 'ville'])
    UNION ALL SELECT 'headline', * FROM {FEED_ITEMS} WHERE lang = 'fr' AND list_contains({words("title")}, 'projet')
    UNION ALL SELECT 'outlets', * FROM {FEED_ITEMS}
    WHERE lang = 'en' AND source.id IN ('fanal-orvelle', 'quorlaine-matin')
      AND site_domain IS DISTINCT FROM 'societe.fanal-orvelle.example')
WHERE published IS NOT NULL
"""

BACKFILL_DAYS = f"""
SELECT day::DATE AS landing_day, count(item_id) AS n_articles, min(published) AS first_published,
       max(published) AS last_published, if(count(item_id) > 0, 'written', 'empty') AS status
FROM generate_series(DATE '2024-03-23', DATE '2024-04-03', INTERVAL 1 DAY) days(day)
LEFT JOIN {CRAWLABLE_ITEMS} ON published::DATE = day::DATE
GROUP BY day
"""

REFRESH_SOURCE_DIRECTORY = f"""
SELECT source.name AS source_name, last(site_domain ORDER BY category, item_id) AS site_domain
FROM {FEED_ITEMS}
WHERE lang = 'fr' AND country = 'fr' AND source.name IS NOT NULL AND site_domain IS NOT NULL
  AND category IN ('business', 'entertainment', 'general', 'health', 'science', 'sports', 'technology')
GROUP BY source.name
"""

MERGE_SOURCE_DIRECTORY = f"""
SELECT source_name, coalesce(fresh.site_domain, listed.site_domain) AS site_domain, listed.site_domain AS old_domain,
       CASE WHEN listed.site_domain IS NULL THEN 'added'
            WHEN fresh.site_domain <> listed.site_domain THEN 'changed' ELSE 'kept' END AS outcome
FROM source_directory listed FULL JOIN ({REFRESH_SOURCE_DIRECTORY}) fresh USING (source_name)
"""

UNLISTED_DOMAINS = f"""
SELECT site_domain, count(*) AS n_articles, count(DISTINCT source.name) AS n_sources,
       coalesce(bool_or(source.name IN (SELECT source_name FROM source_directory)), false) AS known_source
FROM {FEED_ITEMS} ANTI JOIN source_directory USING (site_domain)
WHERE lang = 'fr' AND site_domain IS NOT NULL
GROUP BY site_domain
"""

FEED_SOURCE_FILTER = f"""
SELECT item_id, source.id AS source_id, site_domain, title, published AS published_at
FROM {FEED_ITEMS}
WHERE source.id IN ('fanal-orvelle', 'brumecho', 'quorlaine-matin')
  AND published >= '2024-03-26' AND published < '2024-04-06'
  AND coalesce(site_domain, '') NOT IN ('sport.fanal-orvelle.example', 'quorlaine.example')
"""

KEYSET_BATCHES = f"""
SELECT item_id, publish_date, n // 100 + 1 AS batch_no, (n % 100 + 1)::INT AS batch_pos, n < 4000 AS within_quota
FROM (
    SELECT item_id, published::DATE AS publish_date,
           row_number() OVER (PARTITION BY published::DATE ORDER BY published DESC, item_id DESC) - 1 AS n
    FROM {FEED_ITEMS} WHERE lang = 'fr' AND published IS NOT NULL)
"""

BATCH_WINDOW_CHECK = f"""
SELECT landing_day, landing_hour, count(*) AS n_records, count(*) - count(published) AS n_undated,
       min(published) AS first_published, max(published) AS last_published,
       date_diff('second', first_published, last_published) AS span_seconds,
       CASE WHEN span_seconds IS NULL THEN 'empty'
            WHEN span_seconds > if(landing_hour = 0, 86400, 3600) THEN 'too_wide' ELSE 'ok' END AS status
FROM (SELECT *, {parse_utc("published_at")} AS published FROM landed_articles)
GROUP BY landing_day, landing_hour
"""

CRAWL_RUN_AUDIT = f"""
WITH days AS (
    SELECT run_day FROM {_RUNS}
    UNION SELECT unnest(generate_series(min(landing_day), max(landing_day), INTERVAL 1 DAY))::DATE FROM landed_articles)
SELECT run_day, (SELECT count(*) FROM {_RUNS} runs WHERE runs.run_day = days.run_day) AS n_triggers,
       count(DISTINCT landing_hour) AS n_files, count(record_id) AS n_records,
       CASE WHEN count(record_id) > 0 THEN 'landed'
            WHEN run_day IN (SELECT run_day FROM {_RUNS}) THEN 'failed' ELSE 'not_run' END AS status
FROM days LEFT JOIN landed_articles ON landing_day = run_day
GROUP BY run_day
"""

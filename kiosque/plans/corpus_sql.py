"""DuckDB SQL equivalents of the corpus plans."""

from kiosque.plans.common_sql import (
    ARTICLE_WORDS,
    CORPUS,
    CORPUS_COUNTS,
    FULL_TEXT,
    words,
)

BUILD_TEXT_CORPUS = f"""
SELECT record_id, row_number() OVER (ORDER BY published_at NULLS LAST, record_id) - 1 AS seq_no,
       published_at, source_name, full_text
FROM {CORPUS}
"""

CLEAN_ARTICLE_TEXT = f"""
SELECT record_id, if(was_repeated, concat(title, chr(10), description), {FULL_TEXT}) AS full_text, was_repeated
FROM (
    SELECT *, coalesce(nullif(trim(description, ' '), '') = trim(content, ' '), false) AS was_repeated
    FROM landed_articles WHERE landing_hour = 0)
"""

ARTICLES_PER_DAY = f"""
SELECT published_at::DATE AS publish_date, count(*) AS n_articles
FROM {CORPUS} WHERE published_at IS NOT NULL GROUP BY 1
"""

ARTICLES_PER_SOURCE = f"""
SELECT source_name, count(*) AS n_articles FROM {CORPUS} WHERE source_name IS NOT NULL GROUP BY 1
"""

TEXT_LENGTH_HISTOGRAM = f"""
WITH lengths AS (SELECT length(full_text) AS n FROM {CORPUS}),
bounds AS (
    SELECT if(min(n) = max(n), 0.5, 0) AS margin, min(n) - margin AS lo, max(n) + margin AS hi
    FROM lengths HAVING count(*) > 0)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 10 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge, count(n) AS n_texts
FROM (SELECT lo, hi, unnest(range(10)) AS bin_no FROM bounds)
LEFT JOIN lengths ON 10 * (n - lo) >= bin_no * (hi - lo) AND (bin_no = 9 OR 10 * (n - lo) < (bin_no + 1) * (hi - lo))
GROUP BY ALL
"""

TERM_COUNT_MATRIX = f"""
SELECT record_id, word, dense_rank() OVER (ORDER BY word) - 1 AS word_index, tf FROM {CORPUS_COUNTS}
"""

DATASET_COUNT_VECTORS = f"""
WITH held AS {ARTICLE_WORDS},
cells AS (
    SELECT article_id, (dense_rank() OVER (ORDER BY word) - 1)::INT AS word_index, count(*)::INT AS tf
    FROM held WHERE length(word) > 1 AND article_id IN (SELECT article_id FROM held WHERE word IN ('machine', 'robot'))
    GROUP BY article_id, word)
SELECT article_id, (SELECT max(word_index) + 1 FROM cells) AS vocabulary_size,
       list(word_index ORDER BY word_index) AS word_indices, list(tf ORDER BY word_index) AS word_counts
FROM cells GROUP BY article_id
"""

DATASET_TEXT_EXPORT = f"""
SELECT article_id, published_at, [part FOR part IN [title, description, content] IF part IS NOT NULL] AS all_text
FROM indexed_articles WHERE list_has_any({words(FULL_TEXT)}, ['vaccin', 'hôpital', 'école'])
"""

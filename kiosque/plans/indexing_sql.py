"""DuckDB SQL equivalents of the indexing plans."""

from kiosque.plans.common_sql import (
    ALL_TEXT_POSTINGS,
    ARTICLE_WORDS,
    FRENCH_OCCURRENCES,
    IS_STOP_WORD,
    bm25,
    french_stem,
    words,
)

BUILD_POSTINGS = f"""
SELECT article_id, field_name, word, count(*)::INT AS tf, list(place::INT ORDER BY place) AS positions,
       (sum(count(*)) OVER (PARTITION BY article_id, field_name))::INT AS field_length
FROM {ARTICLE_WORDS} GROUP BY article_id, field_name, word
"""

TERM_STATISTICS = f"SELECT term AS word, df, sum(tf)::BIGINT AS total_tf, idf FROM {ALL_TEXT_POSTINGS} GROUP BY ALL"

FRENCH_TERMS = f"SELECT id AS article_id, field_name, term, count(*)::INT AS tf FROM {FRENCH_OCCURRENCES} GROUP BY ALL"

ARTICLE_KEYWORDS = f"""
SELECT id AS article_id, term AS word,
       (row_number() OVER (PARTITION BY id ORDER BY tf * idf DESC, term))::INT AS word_rank, tf * idf AS weight
FROM {ALL_TEXT_POSTINGS} WHERE df >= 5 QUALIFY word_rank <= 12
"""


def _terms_by_language(relation: str) -> str:
    """Build a subquery with one row per term occurrence, from a relation with ``id``, ``lang`` and ``text``."""
    return f"""(
        SELECT id, lang AS field_name, if(lang = 'fr', {french_stem("word")}, word) AS term
        FROM (SELECT id, lang, unnest({words("text")}) AS word FROM {relation})
        WHERE lang IS DISTINCT FROM 'fr' OR word NOT {IS_STOP_WORD})"""


_DOCUMENT_TERMS = _terms_by_language("(SELECT doc_id AS id, lang, text FROM documents)")
_PASSAGE_TERMS = _terms_by_language(
    "(SELECT item_id AS id, * FROM benchmark, (SELECT DISTINCT lang FROM documents))"
)

INDEX_TEXT_COLLECTION = f"""
SELECT field_name AS lang, term, count(DISTINCT id) AS df, count(*) AS total_tf FROM {_DOCUMENT_TERMS} GROUP BY ALL
"""

SEARCH_TEXT_COLLECTION = f"""
WITH hits AS (
    SELECT q.id AS item_id, d.field_name AS lang, d.id AS doc_id, sum(score) AS score
    FROM {bm25(_DOCUMENT_TERMS)} d JOIN (SELECT DISTINCT * FROM {_PASSAGE_TERMS}) q
      ON d.term = q.term AND d.field_name IS NOT DISTINCT FROM q.field_name
    GROUP BY ALL)
SELECT item_id, lang, doc_id,
       (row_number() OVER (PARTITION BY item_id, lang ORDER BY round(score, 6) DESC, doc_id))::INT AS hit_rank,
       score, count(*) OVER (PARTITION BY item_id, lang) AS total
FROM hits QUALIFY hit_rank <= 10
"""

"""DuckDB SQL reference queries for the similarity plans."""

from kiosque.plans.common_sql import ALL_TEXT_POSTINGS, words


def _hits(keywords: str, exclusions: str) -> str:
    """Build a subquery that ranks each seed's hits in ``postings``.

    ``keywords`` holds the (seed, term) pairs to match and ``exclusions`` the (seed, id) pairs to filter out.
    """
    return f"""(
        SELECT seed, id,
               (row_number() OVER (PARTITION BY seed ORDER BY round(sum(score), 6) DESC, id))::INT AS hit_rank,
               sum(score) AS score
        FROM (SELECT seed, term, count(*) OVER (PARTITION BY seed) AS n_keywords FROM {keywords})
        JOIN postings USING (term) ANTI JOIN {exclusions} USING (seed, id)
        GROUP BY seed, id, n_keywords HAVING count(*) >= n_keywords * 3 // 10)"""


def _example_words(column_prefix: str) -> str:
    return f"""(
        SELECT request_id, term, tf
        FROM (SELECT DISTINCT request_id, unnest({column_prefix}_ids) AS id FROM similar_requests) JOIN postings USING (id)
        UNION ALL SELECT request_id, unnest({words(f"{column_prefix}_text")}), 1 FROM similar_requests)"""


def _expansion_step_cte(step: int) -> str:
    keywords = f"""(
        SELECT seed, term FROM members_{step - 1} JOIN postings USING (id) WHERE df >= 5 GROUP BY seed, term, idf
        QUALIFY row_number() OVER (PARTITION BY seed ORDER BY sum(tf) * idf DESC, term) <= 12)"""
    return f"""members_{step} AS MATERIALIZED (
        FROM members_{step - 1}
        UNION ALL SELECT seed, id, {step} FROM {_hits(keywords, f"members_{step - 1}")} WHERE hit_rank <= 10)"""


_SIMILAR_TO_EXAMPLES = f"""
WITH postings AS MATERIALIZED {ALL_TEXT_POSTINGS},
keywords AS (
    SELECT request_id AS seed, term
    FROM (SELECT request_id, term, sum(tf) AS qtf FROM {_example_words("like")} GROUP BY ALL)
    JOIN (SELECT DISTINCT term, df, idf FROM postings) USING (term) JOIN similar_requests USING (request_id)
    ANTI JOIN {_example_words("unlike")} USING (request_id, term)
    WHERE qtf >= min_term_freq AND df >= min_doc_freq AND length(term) >= min_word_length
      AND (max_word_length = 0 OR length(term) <= max_word_length)
      AND NOT coalesce(list_contains(skip_words, term), false)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY qtf * idf DESC, term) <= max_query_terms),
barred AS (SELECT request_id AS seed, unnest(list_concat(like_ids, exclude_ids)) AS id FROM similar_requests)
SELECT seed AS request_id, id AS article_id, hit_rank, score FROM {_hits("keywords", "barred")}
"""

MORE_LIKE_THIS = f"FROM ({_SIMILAR_TO_EXAMPLES}) WHERE hit_rank <= 10"

MORE_LIKE_THIS_DATASET = f"""
SELECT request_id, article_id,
       row_number() OVER (PARTITION BY request_id ORDER BY published_at DESC NULLS LAST, article_id) AS seq_no,
       published_at, score
FROM ({_SIMILAR_TO_EXAMPLES}) JOIN indexed_articles USING (article_id)
"""

MORE_LIKE_THIS_EXPANSION = f"""
WITH postings AS MATERIALIZED {ALL_TEXT_POSTINGS},
members_0 AS (
    SELECT seed, id, 0 AS round_no
    FROM (SELECT DISTINCT request_id AS seed, unnest(like_ids) AS id FROM similar_requests)
    JOIN indexed_articles ON article_id = id),
{_expansion_step_cte(1)}, {_expansion_step_cte(2)}, {_expansion_step_cte(3)}
SELECT seed AS request_id, id AS article_id, round_no FROM members_3
"""

RELATED_ARTICLES = f"""
WITH postings AS MATERIALIZED {ALL_TEXT_POSTINGS},
keywords AS (
    SELECT id AS seed, term FROM postings WHERE df >= 5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY tf * idf DESC, term) <= 12),
barred AS (SELECT article_id AS seed, article_id AS id FROM indexed_articles)
SELECT seed AS article_id, id AS related_id, hit_rank, score FROM {_hits("keywords", "barred")} WHERE hit_rank <= 10
"""

"""DuckDB SQL reference queries for the word graph plans."""

from kiosque.plans.common_sql import (
    CONTENT_WORD_COUNTS,
    CORPUS_COUNTS,
    QUERY_WORDS,
    components,
)


def weights(counts: str, seeds: str = "SELECT word FROM counts") -> str:
    """Build a subquery for the ``weight`` and ``strength`` from each seed ``a`` to each co-occurring word ``b``."""
    return f"""(
        WITH counts AS MATERIALIZED {counts},
        cells AS (
            SELECT x.word AS a, y.word AS b, sum(x.tf * y.tf)::BIGINT AS weight
            FROM counts x JOIN counts y USING (record_id) WHERE x.word IN ({seeds}) GROUP BY ALL)
        SELECT a, b, weight, weight / own AS strength
        FROM cells JOIN (SELECT a, weight AS own FROM cells WHERE a = b) USING (a) WHERE a <> b)"""


def top_associations(directed_weights: str) -> str:
    return f"""
        SELECT a AS seed, b AS word, (row_number() OVER (PARTITION BY a ORDER BY weight DESC, b))::INT AS word_rank,
               weight, strength
        FROM {directed_weights} QUALIFY word_rank <= 20"""


FREQUENT_WORD_WEIGHTS = weights(
    f"(FROM {CONTENT_WORD_COUNTS} QUALIFY count(*) OVER (PARTITION BY word) >= 5)"
)

WORD_COOCCURRENCE_MATRIX = f"""
WITH directed AS MATERIALIZED {weights(CORPUS_COUNTS)}
SELECT forth.a AS word_a, forth.b AS word_b, forth.weight, forth.strength AS a_to_b, back.strength AS b_to_a
FROM directed forth JOIN directed back ON back.a = forth.b AND back.b = forth.a WHERE forth.a < forth.b
"""

ASSOCIATED_WORDS = top_associations(
    weights(CORPUS_COUNTS, f"SELECT term FROM {QUERY_WORDS}")
)

WORD_ASSOCIATION_GRAPH = f"""
SELECT edges.seed AS word, edges.word AS neighbour, word_rank, strength
FROM ({top_associations(weights(CONTENT_WORD_COUNTS))}) edges
"""

WORD_CLUSTERS = f"""
WITH strong AS MATERIALIZED (SELECT a, b FROM {FREQUENT_WORD_WEIGHTS} WHERE strength >= 0.5),
links AS (SELECT a, b FROM strong INTERSECT SELECT b, a FROM strong)
SELECT node AS word, component AS cluster_word, count(*) OVER (PARTITION BY component) AS cluster_size
FROM {components("links")}
"""

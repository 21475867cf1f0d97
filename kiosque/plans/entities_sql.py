"""DuckDB SQL equivalents of the entity plans."""

from kiosque.plans.common_sql import (
    ARTICLE_FIELDS,
    ARTICLE_WORDS,
    QUERY_WORDS,
    components,
    week,
    words,
)

MENTIONS = """(
    SELECT doc_id, published_at, mention.fact, mention.str_val
    FROM (SELECT doc_id, published_at, unnest(facts) AS mention FROM entity_docs) WHERE mention.str_val IS NOT NULL)"""

_GAZETTEER_ENTRIES = f"""(
    SELECT DISTINCT fact, {words("phrase")} AS parts, array_to_string(parts, ' ') AS str_val
    FROM gazetteer WHERE len(parts) > 0)"""

# All ordered pairs of entity names that co-occur in a document, including self-pairs.
_COOCCURRENCES = f"""(
    SELECT x.str_val AS a, y.str_val AS b, count(DISTINCT doc_id) AS n_docs, count(*) AS weight
    FROM {MENTIONS} x JOIN {MENTIONS} y USING (doc_id) GROUP BY ALL)"""

TAG_ENTITIES = f"""
WITH found AS MATERIALIZED (
    SELECT article_id, field_name, fact, str_val, place, len(parts) AS n
    FROM {_GAZETTEER_ENTRIES} JOIN {ARTICLE_WORDS} ON word = parts[1] JOIN {ARTICLE_FIELDS} USING (article_id, field_name)
    WHERE words[place + 1 : place + len(parts)] = parts)
SELECT article_id, fact, str_val, count(*) AS n_mentions
FROM found m ANTI JOIN found longer ON longer.article_id = m.article_id AND longer.field_name = m.field_name
     AND longer.n > m.n AND longer.place <= m.place AND longer.place + longer.n >= m.place + m.n
GROUP BY ALL
"""

GAZETTEER_EVALUATION = f"""
WITH bodies AS (SELECT doc_id, {words("body")} AS held FROM entity_docs WHERE facts IS NOT NULL),
predicted AS (
    SELECT doc_id, fact, str_val, true AS is_predicted
    FROM (SELECT doc_id, held, unnest(list_distinct(held)) AS word FROM bodies) JOIN {_GAZETTEER_ENTRIES} ON word = parts[1]
    WHERE contains(' ' || array_to_string(held, ' ') || ' ', ' ' || str_val || ' ')),
tagged AS (
    SELECT DISTINCT doc_id, fact, array_to_string({words("m.str_val")}, ' ') AS str_val, true AS is_tagged
    FROM {MENTIONS} m WHERE fact IS NOT NULL AND len({words("m.str_val")}) > 0)
SELECT fact, count(is_predicted) AS n_predicted, count(is_tagged) AS n_tagged,
       count(is_predicted AND is_tagged) AS n_both,
       n_both / nullif(n_predicted, 0) AS precision_rate, n_both / nullif(n_tagged, 0) AS recall_rate
FROM predicted FULL JOIN tagged USING (doc_id, fact, str_val) GROUP BY fact
"""

ALL_RELATED_ENTITIES = f"""
SELECT s.fact, s.str_val, m.str_val AS related_val, count(*) AS n_mentions,
       (row_number() OVER (PARTITION BY s.fact, s.str_val ORDER BY count(*) DESC, m.str_val))::INT AS entity_rank
FROM (SELECT DISTINCT doc_id, fact, str_val FROM {MENTIONS} WHERE fact IS NOT NULL) s JOIN {MENTIONS} m USING (doc_id)
GROUP BY s.fact, s.str_val, m.str_val QUALIFY entity_rank <= 5
"""

RELATED_ENTITIES = f"""
SELECT related_val AS str_val, n_mentions, entity_rank
FROM ({ALL_RELATED_ENTITIES}) related WHERE fact = 'ORG' AND related.str_val = 'Vorzanes'
"""

ENTITY_DOCUMENTS = f"""
SELECT m.fact, str_val, doc_id, count(*) AS n_mentions
FROM {MENTIONS} m SEMI JOIN gazetteer g ON g.fact = m.fact AND g.phrase = m.str_val GROUP BY ALL
"""

SEARCH_ENTITIES = f"""
WITH hits AS (
    SELECT DISTINCT request_id, doc_id
    FROM {QUERY_WORDS} JOIN (SELECT doc_id, unnest({words("body")}) AS term FROM entity_docs) USING (term))
SELECT request_id, fact, str_val, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_docs,
       (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, str_val, fact))::INT AS entity_rank
FROM hits JOIN {MENTIONS} USING (doc_id) WHERE fact IS NOT NULL
GROUP BY request_id, fact, str_val QUALIFY entity_rank <= 5
"""

ENTITY_WEEKLY_MENTIONS = f"""
WITH weekly AS (
    SELECT {week("published_at")} AS week_start, fact, str_val, count(*) AS n_mentions
    FROM {MENTIONS} WHERE fact IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL)
SELECT w.*, coalesce(p.n_mentions, 0) AS previous_mentions,
       (row_number() OVER (PARTITION BY w.week_start, w.fact ORDER BY w.n_mentions DESC, w.str_val))::INT AS entity_rank
FROM weekly w LEFT JOIN weekly p ON p.fact = w.fact AND p.str_val = w.str_val AND p.week_start = w.week_start - 7
QUALIFY entity_rank <= 5
"""

ENTITY_COOCCURRENCE = f"""
WITH shared AS MATERIALIZED {_COOCCURRENCES}
SELECT s.a AS entity_a, s.b AS entity_b, s.n_docs, s.weight,
       s.weight / x.weight AS a_to_b, s.weight / y.weight AS b_to_a
FROM shared s JOIN shared x ON x.a = s.a AND x.b = s.a JOIN shared y ON y.a = s.b AND y.b = s.b WHERE s.a < s.b
"""

ENTITY_COMPONENTS = f"""
SELECT node AS str_val, component, count(*) OVER (PARTITION BY component) AS component_size
FROM {components(f"(FROM {_COOCCURRENCES} WHERE n_docs >= 2 OR a = b)")}
"""

ENTITY_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b,
           coalesce(if(a = b, 0, n_docs) / nullif(sum(if(a = b, 0, n_docs)) OVER (PARTITION BY a), 0), 0) AS share,
           count(*) OVER (PARTITION BY b) - 1 AS n_neighbours, count(DISTINCT a) OVER () AS n
    FROM {_COOCCURRENCES}),
scores(step, str_val, score, n_neighbours) AS (
    SELECT 0, b, 1 / n, n_neighbours FROM links WHERE a = b
    UNION ALL
    SELECT step + 1, b, 0.15 / n + 0.85 * (sum(score * share) + unlinked / n), links.n_neighbours
    FROM (SELECT *, sum(if(n_neighbours = 0, score, 0)) OVER () AS unlinked FROM scores WHERE step < 20)
    JOIN links ON a = str_val GROUP BY step, b, n, unlinked, links.n_neighbours)
SELECT str_val, score, n_neighbours FROM scores WHERE step = 20
"""

ENTITY_HOPS = f"""
WITH RECURSIVE links AS MATERIALIZED {_COOCCURRENCES},
reached(str_val, hops, via_entity) USING KEY (str_val) AS (
    SELECT a, 0, NULL::VARCHAR FROM links WHERE a = 'Vorzanes' AND a = b
    UNION ALL
    SELECT b, hops + 1, min(a) FROM reached JOIN links ON a = str_val
    WHERE b NOT IN (SELECT str_val FROM recurring.reached) GROUP BY b, hops)
SELECT * FROM reached
"""

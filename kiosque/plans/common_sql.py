"""DuckDB expressions and subqueries shared by the SQL statements of the plans."""


def words(text: str, min_length: int = 1) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]{{{min_length},}}')"


def parse_utc(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(left({text}, 19) AS TIMESTAMP) END)"


def domain(url: str) -> str:
    return f"nullif(ltrim(regexp_extract({url}, '://([^/?#]*)', 1), 'w.'), '')"


def french_stem(word: str) -> str:
    singular = f"(CASE WHEN length({word}) > 3 THEN regexp_replace({word}, '[sx]$', '') ELSE {word} END)"
    return f"(left({singular}, 4) || rtrim(substr({singular}, 5), 'eér'))"


def week(timestamp: str) -> str:
    return f"date_trunc('week', {timestamp})::DATE"


def bm25(occurrences: str) -> str:
    """Build a postings subquery with ``tf``, ``df``, ``idf`` and ``score`` from (id, field_name, term) occurrences."""
    return f"""(
        WITH counts AS (
            SELECT id, field_name, term, count(*) AS tf,
                   sum(count(*)) OVER (PARTITION BY field_name, id) AS len,
                   sum(count(*)) OVER (PARTITION BY field_name) AS total_len,
                   count(DISTINCT id) OVER (PARTITION BY field_name) AS n,
                   count(*) OVER (PARTITION BY field_name, term) AS df
            FROM {occurrences} GROUP BY id, field_name, term)
        SELECT id, field_name, term, tf, df, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
               idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / (total_len / n))) AS score
        FROM counts)"""


def components(edges: str) -> str:
    """Build a subquery for the connected ``component`` of each ``node``. Edges (a, b) must be listed both ways."""
    return f"""(
        WITH RECURSIVE pairs AS (SELECT DISTINCT a, b FROM {edges}),
        reach(node, root) AS (
            SELECT a, a FROM pairs GROUP BY a HAVING a <= min(b)
            UNION SELECT b, root FROM reach JOIN pairs ON a = node WHERE root < b)
        SELECT node, min(root) AS component FROM reach GROUP BY node)"""


ARTICLE_ID = "md5(coalesce(title, 'None') || '|' || coalesce(source.name, 'None'))"
FULL_TEXT = "concat(title, chr(10), description, chr(10), content)"
IS_STOP_WORD = "IN (SELECT word FROM stop_words)"

FEED_ITEMS = f"""(
    SELECT DISTINCT *, {parse_utc("published_at")} AS published, {domain("url")} AS site_domain FROM feed_articles)"""

CRAWLABLE_ITEMS = f"""(
    SELECT * FROM {FEED_ITEMS}
    WHERE lang = 'fr' AND published IS NOT NULL AND site_domain IN (SELECT site_domain FROM source_directory))"""

CURATED_ARTICLES = f"""(
    SELECT {ARTICLE_ID} AS article_id, source.id AS source_id, source.name AS source_name, author, title,
           description, content, url, url_to_image, {parse_utc("r.published_at")} AS published_at
    FROM landed_articles r
    WHERE r.published_at IS NULL OR {parse_utc("r.published_at")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {ARTICLE_ID} ORDER BY landing_day DESC, landing_hour DESC, record_id DESC) = 1)"""

CORPUS = f"""(
    SELECT record_id, {parse_utc("published_at")} AS published_at, source.name AS source_name,
           {FULL_TEXT} AS full_text
    FROM landed_articles WHERE landing_hour = 0)"""

CORPUS_COUNTS = f"""(
    SELECT record_id, word, count(*) AS tf
    FROM (SELECT record_id, unnest({words("full_text", 2)}) AS word FROM {CORPUS}) GROUP BY ALL)"""

CONTENT_WORD_COUNTS = f"(SELECT * FROM {CORPUS_COUNTS} WHERE word NOT {IS_STOP_WORD})"

ARTICLE_FIELDS = f"""(
    SELECT article_id, field_name, {words("text")} AS words
    FROM (UNPIVOT indexed_articles ON title, description, content INTO NAME field_name VALUE text))"""

ARTICLE_WORDS = f"""(
    SELECT article_id, field_name, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM {ARTICLE_FIELDS})"""

FRENCH_OCCURRENCES = f"""(
    SELECT article_id AS id, field_name, {french_stem("word")} AS term
    FROM {ARTICLE_WORDS} WHERE word NOT {IS_STOP_WORD})"""

ALL_TEXT_POSTINGS = bm25(
    f"(SELECT article_id AS id, 'all_text' AS field_name, word AS term FROM {ARTICLE_WORDS})"
)

QUERY_WORDS = f"(SELECT DISTINCT request_id, unnest({words('query_text')}) AS term FROM search_requests)"

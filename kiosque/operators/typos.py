"""Typo-tolerant search that ranks by a fixed list of criteria rather than by a score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
)

from kiosque.functions.analysis import ALL_TEXT, Field
from kiosque.functions.text import words
from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import top_k
from kiosque.operators.text_index import TextIndex, field_terms
from kiosque.sources.scratch import materialize

# The searched fields, highest priority first.
SEARCHED_FIELDS = ("content", "description", "title")

# Minimum word lengths at which one and two typos are tolerated.
MIN_LENGTH_ONE_TYPO = 4
MIN_LENGTH_TWO_TYPOS = 8

# Cap on the gap between two words. Words in different fields also get this gap.
MAX_GAP = 8

MAX_HITS = 20

_MAX_TYPOS = 2


def spelling_variants(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pair each ``query_word`` with every ``word`` within its allowed Levenshtein ``distance``.

    Two edits leave at least one third of a word intact and shift it by at most two positions. Candidates
    are therefore generated by joining the thirds of each word to the matching substrings of the query
    words, and the edit distance is computed only for those pairs.
    """
    query_word = col("query_word")
    length = F.length("query_word")
    max_edits = (
        when(length >= MIN_LENGTH_TWO_TYPOS, _MAX_TYPOS)
        .when(length >= MIN_LENGTH_ONE_TYPO, 1)
        .otherwise(0)
    )
    query_substrings = (
        query_words.select(
            "query_word",
            explode(sequence(length - max_edits, length + max_edits)).alias("length"),
        )
        .select("*", _split_into_thirds(col("length")))
        .withColumn(
            "start",
            explode(sequence(col("start") - max_edits, col("start") + max_edits)),
        )
        .filter(col("start") >= 1)
        .select(
            "query_word",
            "length",
            "third",
            query_word.substr(col("start"), col("size")).alias("text"),
        )
    )
    word_thirds = (
        vocabulary.select(
            "word",
            F.length("word").alias("length"),
            _split_into_thirds(F.length("word")),
        )
        .filter(col("size") > 0)
        .select(
            "word",
            "length",
            "third",
            col("word").substr(col("start"), col("size")).alias("text"),
        )
    )
    return (
        skew_join(word_thirds, query_substrings.distinct(), ["length", "third", "text"])
        .select(
            "query_word",
            "word",
            levenshtein("query_word", "word", _MAX_TYPOS).alias("distance"),
        )
        .filter(col("distance").between(0, max_edits))
        .distinct()
    )


class TypoSearch:
    """Typo-tolerant search of an ``ALL_TEXT`` index for the articles that match every word of a request.

    For each query word, only the matches with the smallest edit distance in an article are used.
    """

    def __init__(self, index: TextIndex, requests: DataFrame):
        self._index = index
        distinct_words = array_distinct(words("query_text"))
        query_words = requests.select(
            "request_id",
            size(distinct_words).alias("n_words"),
            posexplode(distinct_words).alias("word_no", "query_word"),
        )
        vocabulary = index.frequencies().select(col("term").alias("word"))
        self._wanted = materialize(
            spelling_variants(query_words, vocabulary).join(query_words, "query_word")
        )

    def hits(self) -> DataFrame:
        """Return all hits. ``typos`` is the total edit distance and ``n_exact`` is the number of exact word matches."""
        article_columns = ["article_id", "source_name", "published_at"]
        terms = self._wanted.select("*", ALL_TEXT.label()).withColumnRenamed(
            "word", "term"
        )
        return (
            self._index.holders(terms, article_columns[1:])
            .groupBy("request_id", *article_columns, "n_words", "word_no")
            .agg(F.min("distance").alias("distance"))
            .groupBy("request_id", *article_columns, "n_words")
            .agg(
                count("*").alias("n_found"),
                F.sum("distance").cast("int").alias("typos"),
                count_if(col("distance") == 0).cast("int").alias("n_exact"),
            )
            .filter(col("n_found") == col("n_words"))
            .drop("n_found", "n_words")
        )

    def by_source(self) -> DataFrame:
        """Count total and exact-match hits per request and source."""
        return (
            self.hits()
            .dropna(subset=["source_name"])
            .groupBy("request_id", "source_name")
            .agg(
                count("*").alias("n_articles"),
                count_if(col("typos") == 0).alias("n_exact"),
            )
        )

    def ranked(self, k: int = MAX_HITS) -> DataFrame:
        """Return each request's top ``k`` hits by recency, ``typos``, ``proximity``, ``best_field`` and ``n_exact``.

        Word positions are read only for hits that can still reach the top ``k`` after ranking by recency and typos.
        """
        hits = materialize(self.hits().drop("source_name"))
        sort_key = struct("published_at", (-col("typos")).alias("accuracy"))
        top_hits = top_k(hits, ["request_id"], [sort_key.desc()], k)
        thresholds = top_hits.groupBy("request_id").agg(F.min(sort_key).alias("bar"))
        candidates = (
            skew_join(hits, thresholds, ["request_id"])
            .filter(sort_key >= col("bar"))
            .drop("bar")
        )
        order_by = [
            sort_key.desc(),
            "proximity",
            "best_field",
            desc("n_exact"),
            "article_id",
        ]
        return top_k(
            self._with_placement(candidates), ["request_id"], order_by, k, "hit_rank"
        )

    def _with_placement(self, hits: DataFrame) -> DataFrame:
        """Add the sum of the gaps between adjacent query words, and the highest-priority field with a match."""
        texts = hits.join(
            self._index.documents.select("article_id", *SEARCHED_FIELDS), "article_id"
        )
        occurrences = field_terms(
            texts, hits.columns, [Field(name) for name in SEARCHED_FIELDS]
        ).select(
            *hits.columns,
            (array_position(lit(list(SEARCHED_FIELDS)), col("field_name")) - 1).alias(
                "field_no"
            ),
            posexplode("terms").alias("position", "word"),
        )

        # Shuffle once; every later step operates on the matches within a single article.
        hit_key = ["request_id", "article_id"]
        matches = skew_join(
            occurrences, self._wanted, ["request_id", "word"]
        ).repartition(*hit_key)
        encoded_position = shiftleft("field_no", 32) + col("position")
        word_positions = (
            matches.withColumn(
                "least", F.min("distance").over(Window.partitionBy(*hit_key, "word_no"))
            )
            .filter(col("distance") == col("least"))
            .groupBy(*hits.columns, "word_no")
            .agg(
                F.min("field_no").alias("field_no"),
                collect_list(encoded_position).alias("places"),
            )
            .withColumn(
                "earlier",
                lag("places").over(Window.partitionBy(*hit_key).orderBy("word_no")),
            )
        )
        gap = when(col("word_no") == 0, 0).otherwise(
            _min_position_gap(col("earlier"), col("places"))
        )
        return word_positions.groupBy(*hits.columns).agg(
            F.sum(gap).cast("int").alias("proximity"),
            F.min("field_no").cast("int").alias("best_field"),
        )


def _split_into_thirds(length: Column) -> Column:
    """Generate the (``third``, ``start``, ``size``) rows that split a word of ``length`` into three parts."""
    boundaries = [(length * third / 3).cast("int") for third in range(4)]
    parts = (
        struct(
            lit(third).alias("third"),
            (begin + 1).alias("start"),
            (end - begin).alias("size"),
        )
        for third, (begin, end) in enumerate(zip(boundaries, boundaries[1:]))
    )
    return inline(array(*parts))


def _min_position_gap(left_positions: Column, right_positions: Column) -> Column:
    """Compute the minimum gap between two arrays of positions, capped at ``MAX_GAP``, in linear time."""

    def overlaps_at(offset: Column) -> Column:
        return arrays_overlap(
            left_positions,
            transform(right_positions, lambda position: position + offset),
        )

    gaps = F.filter(
        sequence(lit(0), lit(MAX_GAP - 1)),
        lambda gap: overlaps_at(gap) | overlaps_at(-gap),
    )
    return coalesce(array_min(gaps), lit(MAX_GAP))

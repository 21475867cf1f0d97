"""Queries over documents tagged with named entities.

A tagged document has a ``facts`` array with one element per mention, holding the entity type (``fact``)
and name (``str_val``). Both are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    date_sub,
    desc,
    exists,
    explode,
    inline,
    lag,
    lit,
    struct,
    transform,
    when,
)

from kiosque.functions.columns import evaluate_once
from kiosque.functions.text import count_terms
from kiosque.functions.times import truncate_to_week
from kiosque.operators.cooccurrence import sparse_product_entries
from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import top_k

ENTITY_KEY = ["fact", "str_val"]
DEFAULT_TOP_ENTITIES = 5


def entity_names() -> Column:
    """Return the non-null names of a document's mentions, regardless of entity type."""
    return array_compact("facts.str_val")


def explode_mentions(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``facts`` into one row per mention, dropping those with a null type or name."""
    return documents.select(*keep_columns, inline("facts")).dropna(subset=ENTITY_KEY)


def find_related_entities(
    documents: DataFrame, entity_type: str, name: str, k: int = DEFAULT_TOP_ENTITIES
) -> DataFrame:
    """Return the top ``k`` names by mention count in documents that mention the entity with this type and name."""
    matching = documents.filter(
        exists(
            "facts",
            lambda mention: (mention.fact == entity_type) & (mention.str_val == name),
        )
    )
    by_name = matching.select(explode(entity_names()).alias("str_val")).groupBy(
        "str_val"
    )
    return top_k(
        by_name.agg(count("*").alias("n_mentions")),
        [],
        [desc("n_mentions"), "str_val"],
        k,
        "entity_rank",
    )


def find_all_related_entities(
    documents: DataFrame, k: int = DEFAULT_TOP_ENTITIES
) -> DataFrame:
    """Compute ``find_related_entities`` for every entity in one sparse product, with the names in ``related_val``."""
    entity_indicators = transform(
        _entity_counts(), lambda entry: entry.withField("tf", lit(1))
    )
    vectors = documents.select(
        entity_indicators.alias("subjects"), count_terms(entity_names()).alias("names")
    )
    deduplicated = vectors.groupBy("subjects", "names").agg(count("*").alias("copies"))
    counts = (
        sparse_product_entries(deduplicated, "subjects", "names")
        .groupBy("a.term.fact", "a.term.str_val", col("b.term").alias("related_val"))
        .agg(F.sum("weight").alias("n_mentions"))
    )
    return top_k(
        counts, ENTITY_KEY, [desc("n_mentions"), "related_val"], k, "entity_rank"
    )


def find_watch_list_documents(documents: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the documents that mention each entity on ``watch_list``, with per-document mention counts."""
    matches = skew_join(
        _mention_counts(documents),
        watch_list.select(*ENTITY_KEY).distinct(),
        ENTITY_KEY,
        "left_semi",
    )
    return matches.select(*ENTITY_KEY, "doc_id", "n_mentions")


def top_entities_in_hits(
    documents: DataFrame, hits: DataFrame, k: int = DEFAULT_TOP_ENTITIES
) -> DataFrame:
    """Return the top ``k`` entities by mention count in each request's ``hits`` (``request_id``, ``doc_id``)."""
    counts = (
        hits.join(_mention_counts(documents), "doc_id")
        .groupBy("request_id", *ENTITY_KEY)
        .agg(F.sum("n_mentions").alias("n_mentions"), count("*").alias("n_docs"))
    )
    return top_k(
        counts,
        ["request_id"],
        [desc("n_mentions"), "str_val", "fact"],
        k,
        "entity_rank",
    )


def top_entities_by_week(
    documents: DataFrame, k: int = DEFAULT_TOP_ENTITIES
) -> DataFrame:
    """Return the top ``k`` entities by mention count per week and entity type, with the previous week's count."""
    mentions = explode_mentions(
        documents.dropna(subset=["published_at"]), "published_at"
    )
    counts = mentions.groupBy(
        truncate_to_week("published_at").alias("week_start"), *ENTITY_KEY
    ).agg(count("*").alias("n_mentions"))
    window = Window.partitionBy(*ENTITY_KEY).orderBy("week_start")
    is_consecutive = lag("week_start").over(window) == date_sub("week_start", 7)
    with_previous = counts.withColumn(
        "previous_mentions",
        when(is_consecutive, lag("n_mentions").over(window)).otherwise(0),
    )
    return top_k(
        with_previous,
        ["week_start", "fact"],
        [desc("n_mentions"), "str_val"],
        k,
        "entity_rank",
    )


def _entity_counts() -> Column:
    valid_mentions = F.filter(
        "facts", lambda mention: mention.fact.isNotNull() & mention.str_val.isNotNull()
    )
    return count_terms(
        transform(
            valid_mentions,
            lambda mention: struct(*(mention[name].alias(name) for name in ENTITY_KEY)),
        )
    )


def _mention_counts(documents: DataFrame) -> DataFrame:
    entries = documents.select(
        "doc_id", evaluate_once(entries=_entity_counts())
    ).select("doc_id", inline("entries"))
    return entries.select(
        "doc_id", "term.*", col("tf").cast("long").alias("n_mentions")
    )

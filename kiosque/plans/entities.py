"""Plans for named entities (people, organisations, places): tagging, mention counts and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, inline

from kiosque.functions.analysis import Field
from kiosque.operators import entities, graph, tagging
from kiosque.operators.communities import find_communities
from kiosque.operators.cooccurrence import Cooccurrence, explode_symmetric_pairs
from kiosque.operators.matching import match_any_term
from kiosque.operators.sketches import approx_frequent_values
from kiosque.operators.text_index import ScanIndex
from kiosque.schemas import TEXT_FIELDS
from kiosque.sources.scratch import output_folder
from kiosque.sources.warehouse import read_table, read_text_table, write_table


def tag_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every article tagged with its gazetteer matches, and return one row per article and entity."""
    articles = read_text_table(spark, data_dir, "indexed_articles")
    facts = tagging.tag_with_gazetteer(
        articles, "article_id", TEXT_FIELDS, read_table(spark, data_dir, "gazetteer")
    )
    tagged = write_table(
        tagging.nest_facts(articles, "article_id", facts),
        f"{output_folder(spark, output)}/articles",
    )
    return tagged.select("article_id", inline("facts"))


def gazetteer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of gazetteer tagging against the tagged documents, by entity type."""
    documents = read_text_table(spark, data_dir, "entity_docs")
    return tagging.evaluate_gazetteer(
        documents, read_table(spark, data_dir, "gazetteer")
    ).drop("f1")


def related_entities(
    spark: SparkSession, data_dir: str, entity_type: str = "ORG", name: str = "Vorzanes"
) -> DataFrame:
    """Return the five most mentioned entity names in the documents that mention the given entity."""
    return entities.find_related_entities(
        _documents(spark, data_dir), entity_type, name
    )


def all_related_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related entity names for every entity."""
    return entities.find_all_related_entities(_documents(spark, data_dir))


def entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents tagged with each entity in the gazetteer."""
    watch_list = read_table(spark, data_dir, "gazetteer").withColumnRenamed(
        "phrase", "str_val"
    )
    return entities.find_watch_list_documents(_documents(spark, data_dir), watch_list)


def search_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most mentioned entities in the results of each saved search."""
    requests = read_table(spark, data_dir, "search_requests")
    hits = match_any_term(
        ScanIndex(
            read_text_table(spark, data_dir, "entity_docs"), "doc_id", [Field("body")]
        ),
        requests,
    )
    return entities.top_entities_in_hits(_documents(spark, data_dir), hits)


def entity_weekly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most mentioned entities per type and week, with the previous week's mention counts."""
    return entities.top_entities_by_week(_documents(spark, data_dir))


def approx_entity_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten names per entity type, with a count error of at most 0.1% of that type's mentions."""
    top_entities = approx_frequent_values(
        entities.explode_mentions(_documents(spark, data_dir)),
        "fact",
        "str_val",
        k=10,
        error=1e-3,
    )
    return top_entities.withColumnRenamed("estimate", "estimated_mentions")


def entity_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write co-occurring entity pairs with their association strength in each direction."""
    edges = _build_name_cooccurrence(spark, data_dir).matrix()
    renamed = edges.withColumnsRenamed(
        {"term_a": "entity_a", "term_b": "entity_b", "n_texts": "n_docs"}
    )
    return write_table(renamed, f"{output_folder(spark, output)}/edges")


def entity_components(
    spark: SparkSession, data_dir: str, min_shared_docs: int = 2
) -> DataFrame:
    """Find connected components, linking entities that co-occur in at least ``min_shared_docs`` documents."""
    cooccurrence = _build_name_cooccurrence(spark, data_dir)
    edges = (
        cooccurrence.weights(min_df=min_shared_docs)
        .filter(col("n_texts") >= min_shared_docs)
        .select("term_a", "term_b")
    )
    nodes = cooccurrence.terms.select(col("term").alias("str_val"))
    components = graph.label_components(nodes, "str_val", edges.toDF("src", "dst"))
    return graph.with_group_size(components, "component", "component_size")


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each entity in the co-occurrence graph."""
    return graph.pagerank(*_build_name_graph(spark, data_dir)).withColumnRenamed(
        "node", "str_val"
    )


def entity_hops(
    spark: SparkSession, data_dir: str, start: str = "Vorzanes"
) -> DataFrame:
    """Return the hop count and predecessor of each entity reachable from ``start`` in the co-occurrence graph."""
    entity_name = explode(array_distinct(entities.entity_names()))
    memberships = _documents(spark, data_dir).select(
        col("doc_id").alias("group"), entity_name.alias("node")
    )
    return graph.hops_from(memberships, start).toDF("str_val", "hops", "via_entity")


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-occurrence graph, labelling each with the member name that sorts first."""
    members = find_communities(*_build_name_graph(spark, data_dir)).withColumnRenamed(
        "node", "str_val"
    )
    return graph.with_group_size(members, "community", "community_size")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_docs")


def _build_name_cooccurrence(spark: SparkSession, data_dir: str) -> Cooccurrence:
    return Cooccurrence(_documents(spark, data_dir), entities.entity_names())


def _build_name_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all entity names as nodes, and bidirectional edges weighted by shared document count."""
    cooccurrence = _build_name_cooccurrence(spark, data_dir)
    edges = cooccurrence.weights().select(
        explode_symmetric_pairs("term_a", "term_b"), col("n_texts").alias("weight")
    )
    return cooccurrence.terms.select(col("term").alias("node")), edges

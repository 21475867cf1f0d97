"""Record linkage that groups records into stories across both URL and title changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct

from kiosque.operators.graph import label_components, with_group_size
from kiosque.operators.joins import skew_join


def link_stories(records: DataFrame) -> DataFrame:
    """Assign each record a ``story_id`` (the minimum id in its connected component) and the story's ``n_records``.

    Records are linked if they share a URL, or a title and source name; empty URLs and titles are ignored.
    For each of its two keys, a record gets an edge only to the record with the minimum id, so the edge
    count stays linear rather than quadratic even when millions of records share a key.
    """
    url_key = struct(
        lit("url").alias("kind"), col("url").alias("text"), lit("").alias("name")
    )
    title_key = struct(
        lit("title").alias("kind"), col("title").alias("text"), "source.name"
    )
    keyed = records.select(
        col("record_id").alias("src"), explode(array(url_key, title_key)).alias("key")
    )
    keyed = keyed.filter(col("key.text") != "")

    shared_keys = (
        keyed.groupBy("key")
        .agg(F.min("src").alias("dst"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    edges = skew_join(keyed, shared_keys, ["key"], frequency="n").filter(
        col("src") != col("dst")
    )
    stories = label_components(records.select("record_id"), "record_id", edges)
    return with_group_size(
        stories.withColumnRenamed("component", "story_id"), "story_id", "n_records"
    )

"""Working copies of archived warehouse data, for plans that modify stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from kiosque.functions.analysis import ArticleAnalysis, Field
from kiosque.sources.landing import LandingZone
from kiosque.sources.stores import Collection
from kiosque.sources.warehouse import read_table


def open_collection(
    spark: SparkSession, data_dir: str, output: str, indexed: Sequence[Field] = ()
) -> Collection:
    """Open the collection under ``output``, initializing it from the warehouse's indexed articles if it is missing.

    If ``indexed`` fields are given and the collection has no index yet, build a stored index on them.
    """
    collection = Collection(spark, f"{output}/collection")
    collection.catch_up()
    if not collection.exists():
        collection.restore(read_table(spark, data_dir, "indexed_articles"))
    if indexed and not collection.has_index():
        collection.build_index(
            ArticleAnalysis(field_names=[field.name for field in indexed])
        )
    return collection


def restore_landing(spark: SparkSession, data_dir: str, output: str) -> LandingZone:
    """Restore the warehouse's archived lines to day and hour partitions under ``output``."""
    landing = LandingZone(spark, f"{output}/landing")
    landing.write_lines(read_table(spark, data_dir, "landed_lines"), ["line_id"])
    return landing

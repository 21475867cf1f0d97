"""An inverted index stored as Parquet tables: positional postings, term statistics and field statistics.

New postings are not shuffled. Each task analyses a *segment*, a size-bounded partition of the documents, and writes
its own postings. Its files contain few distinct ids, so Parquet stores each id once per file, not once per posting.
These small files cluster postings by document, so that the ids also compress well when the rows are copied elsewhere.
The large files written by compaction are sorted by term, which lets a search skip most of their pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    substring_index,
    xxhash64,
)

from kiosque.functions.analysis import ALL_TEXT, Field
from kiosque.functions.text import concat_fields
from kiosque.operators.joins import skew_join
from kiosque.operators.sizing import MEGABYTE, repartition_if_small
from kiosque.operators.text_index import (
    TERM_KEY,
    TermLookupResult,
    TextIndex,
    collect_terms_for_pushdown,
    postings,
    term_totals,
    with_idf,
)
from kiosque.sources.scratch import materialize, scratch_scope
from kiosque.sources.tables import KeyedTable, Table, TotalsTable

# Postings are partitioned into buckets by a hash of their term.
TERM_BUCKETS = 32

# Target text size per segment. Its postings are sorted in memory, where they take about 25 times as much space.
SEGMENT_BYTES = 8 * MEGABYTE

# Lower bound on the segment size when segments are shrunk to use all cores.
_MIN_SEGMENT_BYTES = MEGABYTE


class StoredIndex(TextIndex):
    """An index persisted under ``path``. Open it with its documents and any subset of the fields it was built with.

    A search reads only the postings of its query terms, and an update analyses only the changed documents.
    """

    def __init__(
        self,
        path: str,
        documents: DataFrame,
        id_column: str = "article_id",
        fields: Sequence[Field] = (ALL_TEXT,),
    ):
        super().__init__(documents, id_column, fields)
        spark = documents.sparkSession
        self._postings = _Postings(
            spark, path, documents.schema[id_column].dataType.simpleString()
        )
        term_schema = "field_name string, term string, df bigint, total_tf bigint"
        self._terms = TotalsTable(spark, f"{path}/terms", term_schema, "df", "total_tf")
        field_schema = "field_name string, n_documents bigint, total_length bigint"
        self._sizes = TotalsTable(
            spark, f"{path}/fields", field_schema, "n_documents", "total_length"
        )
        self._in_fields = substring_index("field_name", "/", 1).isin(
            [field.name for field in fields]
        )

    def build(self) -> StoredIndex:
        """Index all documents, overwriting the existing index."""
        self._postings.replace(self._analysed(self.documents, generation=0))
        self._postings.retired.replace(self._postings.retired.read().limit(0))
        with scratch_scope():
            term_stats, field_stats = _compute_statistics(
                term_totals(self._postings.all_versions())
            )
            self._terms.replace(term_stats)
            self._sizes.replace(field_stats)
        return self

    def update(self, added: DataFrame, removed: DataFrame, generation: int) -> None:
        """Replace the ``removed`` documents with the ``added`` ones. ``removed`` must match what was indexed.

        ``generation`` starts at 1 and must increase with each update. Updates are idempotent: a retry applies
        only the unfinished steps.
        """
        batch_id = f"generation-{generation}"
        tombstones = removed.select(
            col(self.id_column).alias("document"), lit(generation).alias("live_from")
        )
        self._postings.retired.upsert(tombstones, batch_id)
        self._postings.append(self._analysed(added, generation), batch_id)
        with scratch_scope():
            new_postings = self._postings.all_versions().filter(
                col("generation") == generation
            )
            removed_totals = term_totals(
                postings(repartition_if_small(removed), [], self.fields)
            )
            negated_totals = removed_totals.select(
                *TERM_KEY, -col("df"), -col("total_tf"), -col("n_first")
            )
            term_deltas, field_deltas = _compute_statistics(
                term_totals(new_postings).union(negated_totals)
            )
            self._terms.add(term_deltas, batch_id)
            self._sizes.add(field_deltas, batch_id)
        self._postings.compact_if_fragmented()

    @property
    def vocabulary(self) -> DataFrame:
        return with_idf(self._terms.read(), self.field_statistics())

    def frequencies(self) -> DataFrame:
        return self._terms.read().filter(self._in_fields).drop("total_tf")

    def field_statistics(self) -> DataFrame:
        """Return the number of non-empty documents and their mean term count for each field."""
        mean_length = (col("total_length") / col("n_documents")).alias("mean_length")
        return (
            self._sizes.required()
            .read()
            .filter(self._in_fields)
            .select("field_name", "n_documents", mean_length)
        )

    def all_postings(self) -> DataFrame:
        return (
            self._postings.read()
            .filter(self._in_fields)
            .withColumnRenamed("document", self.id_column)
        )

    def look_up(
        self, terms: DataFrame, keep_columns: Sequence[str] = ()
    ) -> TermLookupResult:
        candidates = self._postings.all_versions().filter(self._in_fields)
        indexed_terms = self.frequencies()
        if (
            pushdown_terms := collect_terms_for_pushdown(terms, _term_bucket())
        ) is not None:
            is_query_term = col("term").isin([row.term for row in pushdown_terms])
            candidates = candidates.filter(
                col("bucket").isin([row.bucket for row in pushdown_terms])
                & is_query_term
            )
            indexed_terms = indexed_terms.filter(is_query_term)
        frequencies = materialize(indexed_terms.join(terms, TERM_KEY, "left_semi"))
        # Filtering out superseded versions may require a shuffle, so drop the postings of other terms first.
        matches = skew_join(
            candidates, frequencies, TERM_KEY, "left_semi", frequency="df"
        )
        live_matches = self._postings.live(matches).withColumnRenamed(
            "document", self.id_column
        )
        return TermLookupResult(
            self._with_columns(live_matches, keep_columns),
            frequencies,
            self.field_statistics(),
        )

    def _analysed(self, documents: DataFrame, generation: int) -> DataFrame:
        columns = [
            name for field in self.fields for name in field.columns or [field.name]
        ]
        text_bytes = (
            documents.agg(F.sum(octet_length(concat_fields(*columns)))).first()[0] or 1
        )
        n_cores = documents.sparkSession.sparkContext.defaultParallelism
        n_segments = max(
            math.ceil(text_bytes / SEGMENT_BYTES),
            min(text_bytes // _MIN_SEGMENT_BYTES, n_cores),
        )
        postings_df = postings(
            documents.repartition(n_segments),
            [self.id_column],
            self.fields,
            positions=True,
        )
        renamed = postings_df.withColumnRenamed(self.id_column, "document")
        bucketed = renamed.select(
            "*", lit(generation).alias("generation"), _term_bucket()
        )
        return bucketed.sortWithinPartitions("bucket", "document", "field_name")


class _Postings(Table):
    """An append-only postings table. Tombstones in ``retired`` mask superseded versions until compaction."""

    def __init__(self, spark: SparkSession, path: str, id_type: str):
        schema = (
            f"document {id_type}, field_name string, term string, tf int, positions array<int>, "
            "field_length int, is_first boolean, generation int, bucket int"
        )
        super().__init__(spark, f"{path}/postings", schema)
        self.retired = KeyedTable(
            spark, f"{path}/retired", f"document {id_type}, live_from int", ["document"]
        )

    def all_versions(self) -> DataFrame:
        """Return all stored postings, including those masked by ``retired``."""
        snapshot, appended = self._current()
        return super()._combine(snapshot + appended)

    def live(self, df: DataFrame) -> DataFrame:
        """Filter stored postings to the current version of each document."""
        tombstones = self.retired.read().withColumnRenamed("document", "replaced")
        is_outdated = (col("document") == col("replaced")) & (
            col("generation") < col("live_from")
        )
        return df.join(tombstones, is_outdated, "left_anti")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("compression", "zstd").partitionBy("bucket")

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits a bucket skewed by a very common term across as many files as needed.
        return df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "term", "field_name"
        )

    def _combine(self, commits: list) -> DataFrame:
        return self.live(super()._combine(commits))


def _compute_statistics(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the rows of the term and field statistics tables from the output of ``term_totals``."""
    totals = materialize(totals)
    field_aggs = [
        F.sum("n_first").alias("n_documents"),
        F.sum("total_tf").alias("total_length"),
    ]
    return totals.drop("n_first").sortWithinPartitions("term"), totals.groupBy(
        "field_name"
    ).agg(*field_aggs)


def _term_bucket() -> Column:
    return pmod(xxhash64("term"), lit(TERM_BUCKETS)).cast("int").alias("bucket")

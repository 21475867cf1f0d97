"""Tables maintained by the crawl and ingest jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, max_by, posexplode
from pyspark.sql.types import StructType

from kiosque.errors import StaleIndexError
from kiosque.functions.analysis import ArticleAnalysis
from kiosque.operators.stored_index import StoredIndex
from kiosque.schemas import ARTICLE
from kiosque.sources.paths import StoragePath
from kiosque.sources.scratch import materialize
from kiosque.sources.settings import SettingsStore
from kiosque.sources.tables import KeyedTable, Table


class Collection(KeyedTable):
    """The search collection: one row per article, with the ``origin`` of its source record.

    Once an index exists, every write also updates it. Changes go to a write-ahead journal and are then applied
    to each table under the journal's generation number, so the next write can complete an interrupted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            StructType(list(ARTICLE)).add("origin", "string"),
            ["article_id"],
        )
        self._index_path = self.path / "_index"
        self._analysis = SettingsStore(self._index_path / "analysis", ArticleAnalysis)
        self._journal = Table(
            spark, self._index_path / "journal", f"{self.schema.toDDL()}, sign int"
        )

    def articles(self) -> DataFrame:
        return self.read().drop("origin")

    def restore(self, articles: DataFrame, batch_id: str = "") -> None:
        """Overwrite the collection from an export. Any landed record supersedes a restored article."""
        self.replace(articles.withColumn("origin", lit(None).cast("string")), batch_id)

    def merge(self, articles: DataFrame, batch_id: str = "") -> DataFrame:
        """Upsert and return the ``articles`` that are not older, by ``origin``, than their stored version."""
        self.catch_up()
        updates = materialize(self.newer_than_stored(articles, "origin"))
        self.upsert(updates, batch_id)
        return updates

    def upsert(self, df: DataFrame, batch_id: str = "") -> None:
        if not self.has_index():
            return super().upsert(df, batch_id)
        self.catch_up()
        df = self._declared(df)
        existing_df = materialize(
            self.read().join(df, self.keys, "left_semi").select(*df.columns)
        )
        # Unchanged rows have a net sign of zero and are dropped from the delta.
        signed = df.withColumn("sign", lit(1)).union(
            existing_df.withColumn("sign", lit(-1))
        )
        delta = materialize(
            signed.groupBy(*df.columns)
            .agg(F.sum("sign").cast("int").alias("sign"))
            .filter("sign <> 0")
        )
        if not delta.isEmpty():
            self._journal.replace(delta, batch_id)
            self.catch_up()

    def replace(self, df: DataFrame, batch_id: str = "") -> None:
        df = self._declared(df)
        if self.has_index():
            self._note_rebuild()
        super().replace(df, batch_id)
        self.catch_up()

    def has_index(self) -> bool:
        return self._analysis.exists()

    def build_index(self, analysis: ArticleAnalysis) -> None:
        """Store the postings, positions and term statistics of all articles, replacing any existing index."""
        self._note_rebuild()
        self._analysis.save(analysis)
        self.catch_up()

    def analysis(self) -> ArticleAnalysis:
        """Return the text analysis settings used to build the index."""
        return self._analysis.load()

    def index(self, names: Sequence[str] = ()) -> StoredIndex:
        """Return the current stored index for the named fields (all fields by default)."""
        if self.has_index() and not self._finish_marker().exists():
            raise StaleIndexError(
                f"a job stopped while changing {self.path}; run it again"
            )
        return self._open_index(names)

    def catch_up(self) -> None:
        """Apply the latest journal entry if it is still pending."""
        if not self.has_index() or self._finish_marker().exists():
            return
        changes = self._journal.read()
        generation = self._journal.n_writes()
        if changes.isEmpty():
            self._open_index().build()
        else:
            added, removed = (
                changes.filter(col("sign") == sign).drop("sign") for sign in (1, -1)
            )
            super().upsert(added, f"generation-{generation}")
            self._open_index().update(added, removed, generation)
        self._finish_marker().touch()

    def _open_index(self, names: Sequence[str] = ()) -> StoredIndex:
        fields = self.analysis().fields()
        return StoredIndex(
            str(self._index_path),
            self.articles(),
            fields=[fields[name] for name in names or fields],
        )

    def _note_rebuild(self) -> None:
        """Request a full index rebuild by writing an empty journal entry."""
        self.catch_up()
        self._journal.replace(self._journal.read().limit(0))

    def _finish_marker(self) -> StoragePath:
        return self._index_path / "finished" / str(self._journal.n_writes())


class Quarantine(KeyedTable):
    """Rejected rows with their reasons. The ``origin`` key is stable across loads, so reloading is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "origin string, landing_day date, landing_hour int, "
            "reason string, unknown_fields array<string>, raw_line string"
        )
        super().__init__(spark, path, schema, ["origin"])


class OutletDirectory(KeyedTable):
    """The crawl's allowlist of outlets and their domains."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "source_name string, site_domain string", ["source_name"]
        )

    def import_json(self, path: str) -> None:
        """Upsert outlets from a manually maintained file containing one JSON object that maps names to domains."""
        outlets = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
        entries = (
            self.spark.read.text(path, wholetext=True)
            .select(posexplode(outlets))
            .dropna()
        )
        self.upsert(
            entries.groupBy("key").agg(max_by("value", "pos")).toDF(*self.schema.names)
        )

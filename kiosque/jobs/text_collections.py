"""Index and search text collections other than the news articles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kiosque.errors import StaleIndexError
from kiosque.functions.analysis import Field, french_analyzer
from kiosque.functions.text import concat_fields, words
from kiosque.operators.best_matches import BLOCK_POSTINGS, best_matches
from kiosque.operators.joins import skew_join
from kiosque.operators.matching import query_terms
from kiosque.operators.ranking import keep_last_per_key, number_rows
from kiosque.operators.search import HITS_RETURNED
from kiosque.operators.sizing import task_count
from kiosque.operators.stored_index import StoredIndex
from kiosque.operators.text_index import TERM_KEY
from kiosque.sources.paths import StoragePath
from kiosque.sources.scratch import materialize
from kiosque.sources.settings import SettingsStore
from kiosque.sources.tables import Table


@dataclass(frozen=True)
class CollectionSpec:
    """Collection configuration. Set either a fixed ``language`` or a per-document ``language_field``.

    French text has ``stop_words`` removed and is stemmed; other languages are only tokenized into words.
    """

    id_field: str
    text_fields: Sequence[str]
    language: str | None = None
    language_field: str | None = None
    stop_words: Sequence[str] = ()


@dataclass(frozen=True)
class _CollectionMetadata(CollectionSpec):
    """Persisted collection settings. ``schema`` is None while a write is in progress."""

    schema: str | None = None


class TextCollection:
    """Documents, settings and an inverted index stored under ``path``. Each language is indexed separately."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._settings = SettingsStore(
            StoragePath(spark, path) / "settings", _CollectionMetadata
        )

    def store(self, documents: DataFrame, spec: CollectionSpec) -> None:
        """Overwrite the collection with ``documents`` and index them. Document ids must be unique."""
        metadata = _CollectionMetadata(**asdict(spec), schema=documents.schema.toDDL())
        self._settings.save(_CollectionMetadata(**asdict(spec)))
        self._table(metadata).replace(documents)
        self._index(metadata).build()
        self._settings.save(metadata)

    def documents(self) -> DataFrame:
        return self._table(self._stored()).read()

    def term_statistics(self) -> DataFrame:
        """Return document frequency (``df``) and total term frequency (``total_tf``) per ``lang`` and ``term``."""
        return self._index(self._stored()).vocabulary.select(
            _language_from_field_name(), "term", "df", "total_tf"
        )

    def search(self, requests: DataFrame, k: int = HITS_RETURNED) -> DataFrame:
        """Return the top ``k`` documents and the ``total`` hit count per request and ``lang``.

        Each request has a ``request_id`` and a ``query_text``, which is run through each language's analyzer.
        """
        metadata = self._stored()
        index = self._index(metadata)
        languages = index.field_statistics().agg(collect_list("field_name")).scalar()
        queries = requests.select(
            "request_id", "query_text", languages.alias("languages")
        )
        by_language = queries.withColumn("field_name", explode("languages")).select(
            "*", _language_from_field_name()
        )
        terms = materialize(
            query_terms(by_language, index.fields).select("request_id", *TERM_KEY)
        )

        top_k = best_matches(*_build_match_inputs(index, terms), k, counted=True)
        ranked = top_k.select("query.*", "total", posexplode("hits")).filter(
            col("request_id").isNotNull()
        )
        hit_cols = [
            col("col.document").alias(metadata.id_field),
            (col("pos") + 1).alias("hit_rank"),
            "col.score",
        ]
        return ranked.select(
            "request_id", _language_from_field_name(), *hit_cols, "total"
        )

    def _stored(self) -> _CollectionMetadata:
        metadata = self._settings.load()
        if metadata.schema is None:
            raise StaleIndexError(
                f"a job stopped while writing {self._path}; run it again"
            )
        return metadata

    def _table(self, metadata: _CollectionMetadata) -> Table:
        return Table(self._spark, f"{self._path}/documents", metadata.schema)

    def _index(self, metadata: _CollectionMetadata) -> StoredIndex:
        analyze_french = french_analyzer(metadata.stop_words)

        def analyze(text: Column) -> Column:
            return when(col("lang") == "fr", analyze_french(text)).otherwise(
                words(text)
            )

        language = (
            col(metadata.language_field)
            if metadata.language_field
            else lit(metadata.language)
        )
        columns = [
            metadata.id_field,
            language.cast("string"),
            concat_fields(*metadata.text_fields),
        ]
        texts = self._table(metadata).read().select(*columns).toDF("id", "lang", "text")
        return StoredIndex(
            f"{self._path}/index",
            texts,
            "id",
            [Field("text", analyze, split_by="lang")],
        )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str, id_field: str
) -> DataFrame:
    """Read JSON Lines, keeping the last document per id in file order. Fails if a line violates the schema."""
    lines = spark.read.schema(schema).json(path, mode="FAILFAST")
    file_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return keep_last_per_key(
        lines.withColumn("_place", file_position), [id_field], ["_place"]
    ).drop("_place")


def _build_match_inputs(
    index: StoredIndex, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the queries and documents for ``best_matches`` from the stored postings of the query ``terms``."""
    indexed_terms = index.frequencies().join(terms, TERM_KEY, "left_semi")
    term_ids = materialize(number_rows(indexed_terms, TERM_KEY, name="term_no"))
    by_query = skew_join(terms, term_ids, TERM_KEY).groupBy(
        struct("request_id", "field_name").alias("query")
    )
    queries = by_query.agg(
        collect_list("term_no").alias("terms"), count("*").alias("probed")
    )

    n_postings = term_ids.agg(F.sum("df")).first()[0] or 0
    scores = skew_join(index.term_scores(terms), term_ids, TERM_KEY, frequency="df")
    by_document = scores.repartition(
        max(n_postings // BLOCK_POSTINGS, task_count(term_ids)), "id"
    ).groupBy("id")
    term_vectors = by_document.agg(
        collect_list(struct("term_no", "score")).alias("held")
    )
    documents = term_vectors.select("id", "held.term_no", "held.score").toDF(
        "document", "terms", "scores"
    )
    return materialize(queries.withColumn("required", lit(1))), materialize(documents)


def _language_from_field_name() -> Column:
    return get(split("field_name", "/", 2), 1).alias("lang")

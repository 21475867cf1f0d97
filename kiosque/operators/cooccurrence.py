"""Term co-occurrence across texts. Terms are words or entity names.

Given the document-term count matrix ``X``, the weights are the sparse product ``X^T X``: the weight of a
term pair is the product of their counts summed over all texts, and a term's ``own_weight`` is its diagonal
entry. The association strength from ``a`` to ``b`` is their weight divided by the ``own_weight`` of ``a``.

Duplicate texts are multiplied only once, and the outer product of a long text is split into row strips
distributed across the cluster. Matrix rows are partitioned into blocks of bounded size. Each task
pre-aggregates its cells and shuffles them to their blocks as compressed packets of a few bytes per cell.
This prevents skew from long texts or frequent terms and avoids shuffling one row per term pair.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kiosque.functions.columns import evaluate_once
from kiosque.functions.text import count_terms
from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import top_k
from kiosque.operators.sizing import fits_broadcast, task_count
from kiosque.operators.vectors import word_counts
from kiosque.sources.scratch import materialize
from kiosque.tasks.products import PACKET_SCHEMA, add_packets, sum_cells

MAX_ASSOCIATIONS = 20

# Maximum terms per side of a tile. A strip multiplies up to this many terms by a text's entire vector.
TILE_SIDE = 128

# Average number of cells the texts contribute to a row block, and how many blocks' worth each task computes.
BLOCK_CELLS = 1 << 22
_BLOCKS_PER_TASK = 8


class Cooccurrence:
    """Co-occurrence statistics for ``terms``, an array column of ``documents``."""

    def __init__(self, documents: DataFrame, terms: Column):
        vectors = documents.select(evaluate_once(vector=count_terms(terms))).filter(
            size("vector") > 0
        )
        deduplicated = vectors.groupBy("vector").agg(count("*").alias("copies"))
        self._texts = materialize(
            deduplicated.withColumn("text_no", monotonically_increasing_id())
        )

    @cached_property
    def terms(self) -> DataFrame:
        """Every ``term`` with its document frequency (``df``) and ``own_weight``."""
        return materialize(self._counts.groupBy("term").agg(*_totals()))

    def weights(self, min_df: int = 1) -> DataFrame:
        """Return ``weight`` and ``n_texts`` for pairs ``term_a < term_b``, each term in at least ``min_df`` texts."""
        pairs = _aggregate_term_pairs(
            self._texts if min_df <= 1 else self._frequent(min_df), upper=True
        )
        return pairs.drop("own_a", "own_b")

    def matrix(self) -> DataFrame:
        """Return the ``weights`` with the directional strengths ``a_to_b`` and ``b_to_a``.

        Diagonal weights are attached to the term vectors first to avoid a join on the pairs.
        """
        strengths = {
            "a_to_b": col("weight") / col("own_a"),
            "b_to_a": col("weight") / col("own_b"),
        }
        return (
            _aggregate_term_pairs(self._annotated(self.terms), upper=True)
            .withColumns(strengths)
            .drop("own_a", "own_b")
        )

    def strongest(self, k: int = MAX_ASSOCIATIONS) -> DataFrame:
        """Return the top ``k`` ``neighbour`` terms by weight for each ``term``, with ``rank`` and ``strength``.

        Each matrix row is aggregated and pruned to its top ``k`` in one task, so the other pairs are dropped early.
        """
        top_pairs = (
            _aggregate_term_pairs(self._texts, k=k)
            .select("term_a", "term_b", "weight")
            .toDF("term", "neighbour", "weight")
        )
        return _with_strength(_top_k_by_weight(top_pairs, k), self.terms)

    def mutual_links(self, min_df: int, min_strength: float = 0.5) -> DataFrame:
        """Return the pairs (``term_a``, ``term_b``) whose strength is at least ``min_strength`` in both directions."""
        is_mutual = col("weight") >= greatest("own_a", "own_b") * min_strength
        return (
            _aggregate_term_pairs(self._frequent(min_df), upper=True)
            .filter(is_mutual)
            .select("term_a", "term_b")
        )

    def estimate_strong(
        self, min_df: int, min_strength: float = 0.5, n_samples: int = 300
    ) -> DataFrame:
        """Estimate the ``strength`` from each ``term`` to its strongly associated ``neighbour`` terms.

        Frequent terms use importance sampling: a text is sampled with probability proportional to its
        maximum contribution, which keeps the estimate unbiased and its variance below
        ``strength / n_samples``. Rare terms use all their texts, so their results are exact.
        """
        texts = self._frequent(min_df).select(
            "*",
            evaluate_once(
                reach=col("copies") * array_max("vector.tf"), digest=xxhash64("vector")
            ),
        )

        def sample_tf(entry: Column) -> Column:
            probability = least(
                lit(1.0), entry["tf"] / entry["own_weight"] * col("reach") * n_samples
            )
            uniform_draw = pmod(xxhash64("digest", entry["term"]), lit(1 << 52)) / (
                1 << 52
            )
            return when(
                uniform_draw < probability, entry["tf"] / probability
            ).otherwise(0.0)

        return (
            _aggregate_term_pairs(texts, factor=sample_tf, min_strength=min_strength)
            .filter(col("own_b") >= col("own_a") * min_strength**2)
            .select("term_a", "term_b", col("weight") / col("own_a"))
            .toDF("term", "neighbour", "strength")
        )

    @cached_property
    def _counts(self) -> DataFrame:
        return self._texts.select("text_no", "copies", inline("vector"))

    def _frequent(self, min_df: int) -> DataFrame:
        return self._annotated(self.terms.filter(col("df") >= min_df))

    def _annotated(self, terms: DataFrame) -> DataFrame:
        """Filter the vectors to ``terms`` and enrich each entry with the columns of ``terms`` other than ``df``."""
        entry = struct("term", "tf", *terms.drop("term", "df").columns)
        counts = skew_join(self._counts, terms, ["term"], frequency="df")
        filtered = counts.groupBy("text_no", "copies").agg(
            sort_array(collect_list(entry)).alias("vector")
        )
        # Deduplicate again: texts that differed only in dropped terms now have identical vectors.
        return materialize(
            filtered.groupBy("vector").agg(F.sum("copies").alias("copies"))
        )


def sparse_product_entries(
    texts: DataFrame, left: str, right: str | None = None
) -> DataFrame:
    """Return each text's contributions to a sparse product: entries ``a`` and ``b``, ``copies`` and ``weight``.

    ``left`` and ``right`` name count vector columns in the ``count_terms`` format. If ``right`` is omitted,
    multiply ``left`` by itself and return only the strict upper triangle.
    """
    is_symmetric = right is None
    right = right or left

    def explode_tile_starts(start: Column, vector: str) -> Column:
        return explode(
            when(size(vector) > 0, sequence(start, size(vector), lit(TILE_SIDE)))
        )

    tiles = (
        texts.withColumn("row", explode_tile_starts(lit(1), left))
        .withColumn(
            "column", explode_tile_starts(col("row") if is_symmetric else lit(1), right)
        )
        .select(
            "copies",
            (col("column") - col("row")).alias("shift"),
            F.slice(left, col("row"), TILE_SIDE).alias("rows"),
            F.slice(right, col("column"), TILE_SIDE).alias("columns"),
        )
        .repartition(task_count(texts))
    )
    cells = tiles.select("*", posexplode("rows").alias("i", "a")).select(
        "*", posexplode("columns").alias("j", "b")
    )
    if is_symmetric:
        cells = cells.filter(col("i") < col("j") + col("shift"))
    return cells.select(
        "a", "b", "copies", (col("copies") * col("a.tf") * col("b.tf")).alias("weight")
    )


def explode_symmetric_pairs(left: str, right: str) -> Column:
    """Explode a pair of columns into two (``src``, ``dst``) rows, one per direction."""
    directions = ((left, right), (right, left))
    return inline(
        array(
            *(struct(col(a).alias("src"), col(b).alias("dst")) for a, b in directions)
        )
    )


def seed_weights(
    documents: DataFrame, id_column: str, terms: Column, seeds: DataFrame
) -> DataFrame:
    """Compute only the matrix rows of the distinct ``seeds``, including diagonal entries.

    Returns ``term``, ``neighbour`` and ``weight``. Weights are additive across disjoint sets of documents,
    so they can be updated incrementally as the corpus grows.
    """
    if fits_broadcast(seeds):
        vectors = documents.select(evaluate_once(vector=count_terms(terms)))
        seed_matches = vectors.select("vector", inline("vector")).join(
            broadcast(seeds), "term", "left_semi"
        )
        cells = seed_matches.select(
            "term", "tf", inline("vector").alias("neighbour", "neighbour_tf")
        )
    else:
        counts = materialize(word_counts(documents, [id_column], terms))
        seed_matches = skew_join(
            counts.withColumnRenamed("word", "term"), seeds, ["term"], "left_semi"
        )
        cells = seed_matches.join(
            counts.toDF(id_column, "neighbour", "neighbour_tf"), id_column
        )
    weight = F.sum(col("tf").cast("long") * col("neighbour_tf"))
    return cells.groupBy("term", "neighbour").agg(weight.alias("weight"))


def top_seed_neighbours(weights: DataFrame, k: int = MAX_ASSOCIATIONS) -> DataFrame:
    """Return each ``seed``'s top ``k`` neighbours by weight, with rank and strength, from ``seed_weights`` output."""
    weights = materialize(weights)
    is_diagonal = col("term") == col("neighbour")
    diagonal_weights = weights.filter(is_diagonal).select(
        "term", col("weight").alias("own_weight")
    )
    return _with_strength(
        _top_k_by_weight(weights.filter(~is_diagonal), k), diagonal_weights
    ).select(
        col("term").alias("seed"),
        col("neighbour").alias("word"),
        col("rank").alias("word_rank"),
        "weight",
        "strength",
    )


def _aggregate_term_pairs(
    texts: DataFrame,
    upper: bool = False,
    factor: Callable[[Column], Column] = lambda entry: entry["tf"],
    k: int | None = None,
    min_strength: float = 0.0,
) -> DataFrame:
    """Aggregate ``n_texts`` and ``weight`` for off-diagonal pairs; with ``upper``, only for ``term_a < term_b``.

    ``factor`` gives the multiplier of a ``vector`` entry when it is ``term_a``. For each ``term_a``, keep the
    top ``k`` pairs by weight among those that reach ``min_strength``. The strength filter, ``own_a`` and
    ``own_b`` require vectors annotated with ``own_weight``.
    """
    n_terms = size("vector").cast("long")
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_cells = texts.agg(F.sum(n_terms * n_terms)).first()[0] or 0
    n_blocks = max(n_cells // (2 if upper else 1) // BLOCK_CELLS + 1, parallelism)
    has_own_weight = "own_weight" in texts.schema["vector"].dataType.elementType.names

    def with_strip_factor(entry: Column, index: Column) -> Column:
        masked_factor = when(
            (index - col("strip")).between(0, TILE_SIDE - 1), factor(entry)
        ).otherwise(0)
        own_weight = entry["own_weight"] if has_own_weight else lit(0)
        return entry.withField("factor", masked_factor).withField(
            "own_weight", own_weight
        )

    strips = (
        texts.withColumn(
            "strip", explode(sequence(lit(0), size("vector") - 1, lit(TILE_SIDE)))
        )
        .repartition(max(n_blocks // _BLOCKS_PER_TASK, parallelism))
        .select("copies", transform("vector", with_strip_factor).alias("vector"))
    )
    is_integer = (
        strips.schema["vector"].dataType.elementType["factor"].dataType.simpleString()
        != "double"
    )
    dtype, sql_type = (np.int64, "long") if is_integer else (np.float64, "double")
    schema = f"term_a string, term_b string, n_texts long, weight {sql_type}, own_a long, own_b long"
    packets = strips.mapInArrow(partial(sum_cells, n_blocks, upper), PACKET_SCHEMA)
    return packets.repartitionById(n_blocks, "block").mapInArrow(
        partial(add_packets, dtype, k, min_strength), schema
    )


def _totals() -> list[Column]:
    return [
        F.sum("copies").alias("df"),
        F.sum(col("copies") * col("tf") * col("tf")).alias("own_weight"),
    ]


def _top_k_by_weight(weights: DataFrame, k: int) -> DataFrame:
    return top_k(weights, ["term"], [desc("weight"), "neighbour"], k)


def _with_strength(weights: DataFrame, terms: DataFrame) -> DataFrame:
    """Add a ``strength`` column to ``weights``, which should have only a few rows per term."""
    strength = col("weight") / col("own_weight")
    return weights.join(terms.select("term", "own_weight"), "term").select(
        *weights.columns, strength.alias("strength")
    )

"""Train dense word vectors from co-occurrence in texts and find each word's nearest neighbours.

The word-by-text count matrix is factorised with implicit-feedback ALS, which keeps the vectors in a
distributed table regardless of vocabulary size.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    rint,
    sort_array,
    sqrt,
    transform,
    xxhash64,
)

from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import number_rows
from kiosque.operators.sizing import MEGABYTE, task_count
from kiosque.operators.vectors import word_counts
from kiosque.sources.scratch import materialize, materialized
from kiosque.tasks.cosine import (
    QUANTIZATION_SCALE,
    NEAREST_SCHEMA,
    compute_lsh_codes,
    find_nearest_in_bucket,
)

# Number of LSH hash tables and the maximum bucket size in each.
HASH_TABLES = 16
WORDS_PER_BUCKET = 1536

# Maximum matrix cells per ALS item (word) block. ALS stores each cell in eight bytes.
CELLS_PER_WORD_BLOCK = 1 << 25

_MIN_WORD_BLOCKS = 4
_HYPERPLANES = 40
# ALS requires 32-bit ids. Text ids collide only if the corpus has more distinct texts than this.
_MAX_CONTEXTS = 1 << 31


@materialized
def train_word_vectors(
    texts: DataFrame,
    terms: Column,
    dimensions: int = 32,
    iterations: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train an L2-normalised ``vector`` for every ``word`` in the texts, with no minimum frequency."""
    distinct_texts = texts.select(terms.alias("terms")).distinct()
    indexed_texts = number_rows(
        distinct_texts, [xxhash64("terms"), "terms"], name="text_no"
    )
    contexts = indexed_texts.withColumn("text_no", col("text_no") % _MAX_CONTEXTS)
    counts = materialize(word_counts(contexts, ["text_no"], col("terms")))
    vocabulary = materialize(
        number_rows(counts.groupBy("word").count(), ["word"], name="word_no")
    )
    if vocabulary.isEmpty():
        return vocabulary.select("word", array().cast("array<double>").alias("vector"))

    ratings = skew_join(counts, vocabulary, ["word"], frequency="count").withColumn(
        "confidence", log1p("tf")
    )
    # Each iteration shuffles a text's factors to nearly every word block, so use as few blocks as their size allows.
    # The block count affects the vectors only through rounding, because training starts from the text factors.
    n_word_blocks = max(
        math.ceil(counts.count() / CELLS_PER_WORD_BLOCK), _MIN_WORD_BLOCKS
    )
    model = ALS(
        userCol="text_no",
        itemCol="word_no",
        ratingCol="confidence",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=iterations,
        alpha=20.0,
        regParam=0.1,
        numUserBlocks=task_count(counts, 16 * MEGABYTE),
        numItemBlocks=n_word_blocks,
        seed=seed,
    ).fit(ratings)

    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    factors = model.itemFactors.select(
        col("id").alias("word_no"), "features", norm.alias("length")
    )
    unit_vector = transform(
        "features", lambda x: x / greatest("length", lit(sys.float_info.min))
    )
    return factors.join(vocabulary, "word_no").select(
        "word", unit_vector.alias("vector")
    )


def nearest_words(
    vectors: DataFrame,
    k: int = 20,
    n_tables: int = HASH_TABLES,
    words_per_bucket: int = WORDS_PER_BUCKET,
    seed: int = 0,
) -> DataFrame:
    """Find each word's approximate ``k`` nearest neighbours by cosine similarity.

    Returns ``word``, ``neighbour``, ``word_rank`` and the exact ``similarity``.

    Uses random-hyperplane LSH: in each of the ``n_tables`` hash tables, words are sorted by hash code, split into
    equal-sized buckets and compared within each bucket. The cost is linear in the vocabulary size. A neighbour
    that never shares a bucket with its word is missed; more tables improve recall.
    """
    dimension_means = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col").alias("mean"))
    )
    centroid = dimension_means.toArrow().sort_by("pos")["mean"].to_numpy()
    normals = np.random.default_rng(seed).normal(
        size=(n_tables, _HYPERPLANES, len(centroid))
    )

    @arrow_udf("array<long>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        return compute_lsh_codes(batch, centroid, normals)

    # Each word is shuffled once per hash table, so use integer ids and quantized vectors to reduce shuffle size.
    quantized = transform("vector", lambda x: rint(x * QUANTIZATION_SCALE).cast("int"))
    words = vectors.select(
        "word", quantized.alias("point"), hash_vectors("vector").alias("codes")
    )
    n_words = vectors.count()
    words = number_rows(words, ["word"], name="word_no").withColumn(
        "word_no", col("word_no").cast("int")
    )

    hash_codes = words.select("word_no", posexplode("codes").alias("table", "code"))
    bucket = floor(
        col("seq_no") * math.ceil(n_words / words_per_bucket) / max(n_words, 1)
    ).alias("bucket")
    bucketed = number_rows(hash_codes, ["code", "word_no"], ["table"]).select(
        "word_no", "table", bucket
    )
    bucketed = bucketed.join(words.select("word_no", "point"), "word_no")
    by_bucket = bucketed.repartition(task_count(vectors), "table", "bucket").groupBy(
        "table", "bucket"
    )
    candidates = by_bucket.applyInArrow(
        lambda group: find_nearest_in_bucket(group, k), NEAREST_SCHEMA
    )

    by_word = candidates.repartition(task_count(vectors), "word_no").groupBy("word_no")
    merged = by_word.agg(
        sort_array(flatten(collect_list(arrays_zip("distance", "other")))).alias(
            "found"
        )
    )
    deduplicated = F.filter(
        "found", lambda entry, i: ~entry.other.eqNullSafe(get("found", i - 1).other)
    )
    vocabulary = words.select("word_no", "word")
    nearest = merged.select(
        "word_no", F.slice(deduplicated, 1, k).alias("nearest")
    ).join(vocabulary, "word_no")
    # An inner explode would evaluate the list merge twice, once just to check for empty arrays.
    pairs = nearest.select("word", posexplode_outer("nearest")).select(
        "word", "pos", "col.*"
    )
    return pairs.join(vocabulary.toDF("other", "neighbour"), "other").select(
        "word",
        "neighbour",
        (col("pos") + 1).alias("word_rank"),
        (1 - col("distance")).alias("similarity"),
    )

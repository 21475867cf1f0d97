"""Filter documents with quality rules whose thresholds adapt to each language and source.

``compute_quality_metrics`` computes per-document counts. ``sketch`` summarises the ratios of those counts in
quantile sketches, which merge by adding counts, so sketches of separate batches can simply be appended.
``compute_thresholds`` derives bounds from the sketches, and ``apply_thresholds`` joins them back to the documents.

A sketch is a histogram with geometrically growing buckets, as in DDSketch. Its quantiles have a relative error
of at most 1% and, unlike those of a sampling sketch, do not depend on how the rows were partitioned.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from kiosque.llm.arrays import (
    sizes_to_bounds,
    merge_ranges,
    bounds_to_group_ids,
    ranges_to_mask,
    mix64,
    rolling_hashes,
)
from kiosque.llm.frames import pack_columns, unpack_columns
from kiosque.llm.texts import (
    TextBatch,
    WordBatch,
    struct_column,
    batched_text_udf,
    to_text_batch,
    tokenize_words,
)
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Base rules, applied to every language and source.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Smaller groups fall back to the language-level sketch, then to the corpus-level one if that is also too small.
MIN_GROUP_SIZE = 30
# Bounds lie this many interquartile ranges beyond the quartiles (Tukey's fences for extreme outliers).
IQR_MULTIPLIER = 3.0

_BUCKET_GROWTH = 1.02
_ZERO_BUCKET = -(1 << 20)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_NOT_NEWLINE = np.arange(256) != ord("\n")


class Rule(NamedTuple):
    """An outlier check on the ratio ``count / per``. Rejects high outliers, and low ones too if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range, so that, for example, a single symbol is not an
    outlier in a group where almost no text contains any.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "capitals": Rule("n_capitals", "word_chars", 0.05),
    "stutters": Rule("n_stutters", "n_words", 0.05),
    "repeated_lines": Rule("n_dup_lines", "n_lines", 0.1),
}


def judge_quality(documents: DataFrame) -> DataFrame:
    """Evaluate the quality rules using thresholds computed from ``documents``.

    Returns every input column except ``text``, plus ``COUNT_COLUMNS`` and the rule results.
    Null and empty texts have no words and fail the base rules. A null ``lang`` or ``source`` is treated as
    a regular grouping value, and duplicate rows are each counted.
    """
    metrics = materialize(compute_quality_metrics(documents).drop("text"))
    return apply_thresholds(metrics, compute_thresholds(sketch(metrics)))


def filter_by_quality_rules(
    documents: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Return the documents that pass all rules, unchanged.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    If ``thresholds`` is omitted, it is computed from ``documents``; the metrics are then computed twice
    rather than materialized.
    """
    metrics = compute_quality_metrics(
        pack_columns(
            documents, text=col("text"), lang=col("lang"), source=col("source")
        )
    ).drop("text")
    thresholds = (
        compute_thresholds(sketch(metrics)) if thresholds is None else thresholds
    )
    return unpack_columns(apply_thresholds(metrics, thresholds).filter("kept"))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for each ``text``, and ``base_failed`` to flag texts that are too short or repetitive.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only lines containing a
    word are counted; ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once in the text. ``n_capitals`` counts the letters A to Z, and
    ``n_stutters`` counts words identical to the preceding word.
    """
    counts_udf = batched_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    packed = pack_columns(
        documents, counts=counts_udf(col("text").cast("binary"))
    ).select("row", "counts.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return unpack_columns(
        packed, *COUNT_COLUMNS, base_failed=(col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Build quantile sketches: the document count ``n`` per ``lang``, ``source``, ``rule`` and ratio ``bucket``.

    Documents that fail the base rules are counted in a null bucket and do not affect the quantiles.
    """
    buckets = []
    for name, rule in RULES.items():
        exponent = F.round(
            log(try_divide(rule.count, rule.per)) / math.log(_BUCKET_GROWTH)
        ).cast("int")
        bucket = when(~col("base_failed"), coalesce(exponent, lit(_ZERO_BUCKET)))
        buckets.append(struct(lit(name).alias("rule"), bucket.alias("bucket")))
    bucketed = metrics.select("lang", "source", inline(array(*buckets)))
    return bucketed.groupBy(*bucketed.columns).agg(F.count("*").alias("n"))


def compute_thresholds(
    sketches: DataFrame,
    min_group_size: int = MIN_GROUP_SIZE,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return ``n_documents`` and ``bounds``, a map from rule to (low, high), per ``lang`` and ``source``."""
    sketches = materialize(sketches)
    group_bounds = _compute_outlier_bounds(
        sketches, struct("lang", "source"), iqr_multiplier
    )
    # Expand the group key so that small groups can be joined to their language and corpus fallbacks.
    thresholds = group_bounds.select("scope.*", "n_documents", "size", "bounds")
    for scope in (struct("lang"), lit("corpus")):
        fallback = _compute_outlier_bounds(sketches, scope, iqr_multiplier).select(
            "scope", struct("size", "bounds").alias("wider")
        )
        joined = skew_join(thresholds.withColumn("scope", scope), fallback, ["scope"])
        resolved = when(col("size") < min_group_size, col("wider")).otherwise(
            struct("size", "bounds")
        )
        thresholds = joined.select(
            "lang", "source", "n_documents", inline(array(resolved))
        )
    return thresholds.drop("size")


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Groups without thresholds are checked against the base rules only.

    Each count gets a tolerance of its own square root, to allow for random variation in short texts.
    """
    group_key = struct("lang", "source")
    group_thresholds = thresholds.select(
        group_key.alias("group"), "n_documents", "bounds"
    )
    joined = skew_join(
        pack_columns(metrics, group=group_key),
        group_thresholds,
        ["group"],
        "left",
        frequency="n_documents",
    )

    checks = []
    for name, rule in RULES.items():
        count = col("row")[rule.count]
        denominator = col("row")[rule.per]
        bounds = col("bounds")[name]
        too_high = count - sqrt(count) > bounds["high"] * denominator
        too_low = lit(rule.two_sided) & (
            count + sqrt(count) < bounds["low"] * denominator
        )
        checks.append(when(too_high | too_low, name))
    failed_rules = array_compact(array(*checks))
    return unpack_columns(
        joined,
        failed_rules=failed_rules,
        kept=~col("row.base_failed") & (size(failed_rules) == 0),
    )


def compute_quartiles(sketches: DataFrame, scope: Column) -> DataFrame:
    """Merge sketches by ``scope`` and return the ``lower`` and ``upper`` quartiles and sample ``size`` per ``rule``."""
    merged = sketches.groupBy(scope.alias("scope"), "rule", "bucket").agg(
        F.sum("n").alias("n")
    )
    valid_count = when(col("bucket").isNotNull(), col("n")).otherwise(0)
    # Each window partition holds the buckets of one sketch, so a few thousand rows at most.
    window = Window.partitionBy("scope", "rule")
    cdf = merged.withColumn(
        "share",
        try_divide(
            F.sum(valid_count).over(window.orderBy("bucket")),
            F.sum(valid_count).over(window),
        ),
    )

    def quantile(probability: float) -> Column:
        return F.pow(
            lit(_BUCKET_GROWTH), F.min(when(col("share") >= probability, col("bucket")))
        )

    return cdf.groupBy("scope", "rule").agg(
        F.sum("n").alias("n_documents"),
        F.sum(valid_count).alias("size"),
        quantile(0.25).alias("lower"),
        quantile(0.75).alias("upper"),
    )


def _compute_outlier_bounds(
    sketches: DataFrame, scope: Column, iqr_multiplier: float
) -> DataFrame:
    min_iqr_by_rule = create_map(
        *(
            lit(item)
            for name, rule in RULES.items()
            for item in (name, rule.least_spread)
        )
    )
    margin = iqr_multiplier * greatest(
        col("upper") - col("lower"), min_iqr_by_rule[col("rule")]
    )
    bounds = struct(
        (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
    )
    by_scope = compute_quartiles(sketches, scope).groupBy(
        "scope", "n_documents", "size"
    )
    return by_scope.agg(
        map_from_entries(collect_list(struct("rule", bounds))).alias("bounds")
    )


def _compute_text_counts(column: pa.Array) -> pa.Array:
    texts = to_text_batch(column)
    words = tokenize_words(texts)
    hashes = words.hashes()
    row_ids = bounds_to_group_ids(words.bounds)
    n_lines, n_distinct_lines = _count_lines(texts, words)
    word_bytes = np.diff(sizes_to_bounds(words.ends - words.starts)[words.bounds])
    return struct_column(
        n_words=np.diff(words.bounds),
        word_chars=word_bytes - _flagged(texts.data >> 6 == 0b10, texts.bounds),
        n_symbols=_flagged(_IS_SYMBOL.take(texts.data), texts.bounds),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_flagged(_repeated_window_mask(hashes, row_ids), words.bounds),
        n_lines=n_lines,
        n_capitals=_flagged(
            (texts.data >= ord("A")) & (texts.data <= ord("Z")), texts.bounds
        ),
        n_stutters=_flagged(
            (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1]), words.bounds
        ),
    )


def _flagged(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _count_lines(texts: TextBatch, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = tokenize_words(texts, _NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_first = np.zeros(len(has_words), bool)
    is_first[
        np.unique(
            mix64(lines.hashes(), bounds_to_group_ids(lines.bounds)), return_index=True
        )[1]
    ] = True
    return _flagged(has_words, lines.bounds), _flagged(
        has_words & is_first, lines.bounds
    )


def _repeated_window_mask(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        row_ids[: 1 - REPEAT_WINDOW] == row_ids[REPEAT_WINDOW - 1 :]
    )
    window_hashes = mix64(
        rolling_hashes(hashes, REPEAT_WINDOW)[starts], row_ids[starts]
    )
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    starts = starts[counts[inverse] > 1]
    return ranges_to_mask(len(hashes), *merge_ranges(starts, starts + REPEAT_WINDOW))

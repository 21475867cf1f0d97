"""Build the analysis corpus (one text per record in the daily files) and compute its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    least,
    length,
    lit,
    trim,
    when,
)

from kiosque.functions.columns import ColumnOrName, as_column
from kiosque.functions.text import concat_fields
from kiosque.functions.times import parse_utc
from kiosque.operators.ranking import number_rows
from kiosque.schemas import TEXT_FIELDS
from kiosque.sources.scratch import materialize


def daily_records(records: DataFrame) -> DataFrame:
    """Filter to records from the daily runs, which land in hour 0. Hourly runs only duplicate them."""
    return records.filter(col("landing_hour") == 0)


def corpus_texts(records: DataFrame) -> DataFrame:
    """Return the ``full_text`` of each daily record, with its outlet and publish time."""
    return daily_records(records).select(
        "record_id",
        parse_utc("published_at").alias("published_at"),
        col("source.name").alias("source_name"),
        concat_fields(*TEXT_FIELDS).alias("full_text"),
    )


def cleaned_texts(records: DataFrame) -> DataFrame:
    """Return the text of each daily record, omitting ``content`` when it duplicates ``description``."""
    description = trim("description")
    is_duplicate = coalesce(
        (description == trim("content")) & (description != ""), lit(False)
    )
    text = when(is_duplicate, concat_fields("title", "description")).otherwise(
        concat_fields(*TEXT_FIELDS)
    )
    return daily_records(records).select(
        "record_id", text.alias("full_text"), is_duplicate.alias("was_repeated")
    )


def with_publish_sequence(texts: DataFrame) -> DataFrame:
    """Add a zero-based ``seq_no`` ordered by publish time (nulls last) and sort by it."""
    return number_rows(texts, [asc_nulls_last("published_at"), "record_id"]).orderBy(
        "seq_no"
    )


def count_articles(texts: DataFrame, group_by: ColumnOrName) -> DataFrame:
    """Count texts for each non-null value of ``group_by``."""
    return texts.groupBy(group_by).agg(count("*").alias("n_articles")).dropna()


def length_histogram(
    texts: DataFrame, text: ColumnOrName = "full_text", bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of text lengths, including empty bins. The last bin includes its upper edge.

    If all texts have the same length, the bins span half a character on either side of it.
    """
    lengths = materialize(
        texts.groupBy(length(as_column(text)).cast("long").alias("length"))
        .count()
        .dropna()
    )
    min_length, max_length = lengths.agg(F.min("length"), F.max("length")).first()
    if min_length == max_length:
        lower_bound = (min_length or 0) - 0.5
        span = 1
        bin_no = lit(bins // 2)
    else:
        lower_bound = min_length
        span = max_length - min_length
        bin_no = least(
            floor(bins * (col("length") - lower_bound) / span), lit(bins - 1)
        )

    all_bins = texts.sparkSession.range(0 if min_length is None else bins).select(
        "id", lit(0).alias("count")
    )
    by_bin = (
        lengths.select(bin_no.alias("bin_no"), "count")
        .union(all_bins)
        .groupBy("bin_no")
    )
    return by_bin.agg(F.sum("count").alias("n_texts")).select(
        col("bin_no").cast("int"),
        (lower_bound + col("bin_no") * span / bins).alias("lower_edge"),
        (lower_bound + (col("bin_no") + 1) * span / bins).alias("upper_edge"),
        "n_texts",
    )

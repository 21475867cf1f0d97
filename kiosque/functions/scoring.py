"""BM25 relevance scoring (Robertson and Zaragoza, 2009), with exact field lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import log, rint

from kiosque.functions.columns import ColumnOrName, as_column

# Term-frequency saturation and length normalisation.
K1 = 1.2
B = 0.75


def idf(doc_freq: ColumnOrName, n_documents: ColumnOrName) -> Column:
    """Compute the inverse document frequency of a term. The result is always positive."""
    doc_freq = as_column(doc_freq)
    return log(1 + (as_column(n_documents) - doc_freq + 0.5) / (doc_freq + 0.5))


def term_score(
    term_idf: ColumnOrName,
    tf: ColumnOrName,
    field_length: ColumnOrName,
    avg_field_length: ColumnOrName,
) -> Column:
    """Compute the BM25 contribution of a query term that occurs ``tf`` times in ``field_length`` terms."""
    tf = as_column(tf)
    length_norm = K1 * (
        1 - B + B * as_column(field_length) / as_column(avg_field_length)
    )
    return as_column(term_idf) * (K1 + 1) * tf / (tf + length_norm)


def quantize_score(score: ColumnOrName) -> Column:
    """Scale a score by 1e6 and round it, so that floating-point summation order cannot break ties."""
    return rint(as_column(score) * 1e6)

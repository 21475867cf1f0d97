"""Surrogate keys and site domains for articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, md5, nullif, regexp_extract, regexp_replace

from kiosque.functions.columns import ColumnOrName
from kiosque.functions.text import NULL_PLACEHOLDER, concat_fields

_AUTHORITY = r"://([^/?#]*)"


def concat_key_parts(*parts: ColumnOrName) -> Column:
    """Concatenate the parts with ``|``, writing nulls as ``None``. A ``|`` inside a part is not escaped."""
    return concat_fields(*parts, separator="|", null_as=NULL_PLACEHOLDER)


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the MD5 hex digest of ``concat_key_parts``."""
    return md5(concat_key_parts(*parts))


def site_domain(url: ColumnOrName, prefix_only: bool = False) -> Column:
    """Extract a URL's host and port in the outlet directory's format, or null if there are none.

    Directories store hosts with *all* leading ``w`` and ``.`` characters stripped, so ``www.web.example``
    becomes ``eb.example``. With ``prefix_only``, only one leading ``www.`` is removed.
    """
    authority = regexp_extract(url, _AUTHORITY, 1)
    return nullif(
        regexp_replace(authority, r"\Awww\." if prefix_only else r"\A[w.]+", ""),
        lit(""),
    )

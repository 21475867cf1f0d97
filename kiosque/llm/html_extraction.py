"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts the pages that contain each hash per host.
Subtrees that recur across many pages form the host's template and are removed regardless of their markup.

Frequency counts cannot detect boilerplate that varies between pages, such as ads and reader comments, or any
boilerplate on a host with only one or two pages. Tag and attribute heuristics handle those cases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from kiosque.llm.frames import pack_columns, unpack_columns
from kiosque.llm.html_blocks import Block, Element, parse_page
from kiosque.llm.texts import struct_column, batched_text_udf
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize, materialized

MIN_TEMPLATE_PAGES = 3
MIN_TEMPLATE_FRACTION = 0.4

# Articles quote each other and reuse stock phrases, so template thresholds inside them are multiplied by this factor.
_ARTICLE_THRESHOLD_FACTOR = 2
# Outside an article, blocks above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.7
# Minimum fraction of a page's non-boilerplate text that a generic container needs to qualify as the article.
_MAIN_SHARE = 2 / 3
_MAIN_SHARE_WITH_HEADING = 1 / 2


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the main content blocks of each page's ``html``, in order, separated by blank lines.

    ``templates`` defaults to ``site_templates(pages)``. Null or empty HTML produces an empty string.
    No template is applied to a page whose ``url`` is null or has no host. Duplicate rows get identical text.
    """
    templates = site_templates(pages) if templates is None else templates
    joined_df = skew_join(
        pack_columns(pages, host=_normalized_host()),
        templates,
        ["host"],
        "left",
        frequency="n_rows",
    )
    return unpack_columns(
        joined_df,
        text=batched_text_udf(_extract_text_batch, "string")(
            col("row.html").cast("binary"), "template"
        ),
    )


@materialized
def site_templates(
    pages: DataFrame,
    min_pages: int = MIN_TEMPLATE_PAGES,
    min_share: float = MIN_TEMPLATE_FRACTION,
) -> DataFrame:
    """Return each ``host`` with its ``n_rows`` and ``template``, the hashes of subtrees that recur across its pages.

    A subtree must appear on at least ``min_pages`` pages and on at least a ``min_share`` fraction of the host's
    pages, which limits a template to a few pages' worth of subtrees. Pages are deduplicated by content, so
    copies of an article are not mistaken for a template.
    """
    features_udf = batched_text_udf(
        _extract_page_features,
        "content long, subtrees array<struct<hash: long, in_article: boolean>>",
    )
    features_df = materialize(
        pages.select(
            _normalized_host().alias("host"),
            features_udf(col("html").cast("binary")).alias("page"),
        )
    )
    hosts_df = materialize(
        features_df.groupBy("host").agg(
            count("*").alias("n_rows"), count_distinct("page.content").alias("n_pages")
        )
    )

    subtrees_df = features_df.filter(col("host") != "").select(
        "host", "page.content", inline("page.subtrees")
    )
    threshold_factor = when(
        bool_and("in_article"), _ARTICLE_THRESHOLD_FACTOR
    ).otherwise(1)
    counts_df = subtrees_df.groupBy("host", "hash").agg(
        (count_distinct("content") / threshold_factor).alias("evidence")
    )
    candidates_df = skew_join(
        counts_df.filter(col("evidence") >= min_pages),
        hosts_df,
        ["host"],
        frequency="n_rows",
    )
    recurring_df = candidates_df.filter(col("evidence") >= min_share * col("n_pages"))
    templates_df = recurring_df.groupBy("host").agg(
        collect_list("hash").alias("template")
    )
    return hosts_df.join(templates_df, "host", "left").select(
        "host", "n_rows", "template"
    )


def _normalized_host() -> Column:
    """Return the lowercase host of ``url`` without ``www.``, or an empty string if there is no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return regexp_extract(lower(coalesce("url", lit(""))), pattern, 1)


def _parse_pages(column: pa.Array) -> Iterable[tuple[list[Block], list[Element]]]:
    return (
        parse_page(html and html.decode(errors="replace"))
        for html in column.to_pylist()
    )


def _extract_page_features(column: pa.Array) -> pa.Array:
    content_hashes, subtrees = [], []
    for blocks, elements in _parse_pages(column):
        content_hashes.append(
            xxh3_64_intdigest(_extract_page_text(blocks, elements, ()).encode()) >> 1
        )
        subtrees.append(
            list({(element.digest, element.in_article) for element in elements})
        )
    subtree_type = pa.struct({"hash": pa.int64(), "in_article": pa.bool_()})
    return struct_column(
        content=np.array(content_hashes),
        subtrees=pa.array(subtrees, pa.list_(subtree_type)),
    )


def _extract_text_batch(column: pa.Array, templates: pa.Array) -> pa.Array:
    pages = zip(_parse_pages(column), templates.to_pylist())
    return pa.array(
        [_extract_page_text(*page, set(template or ())) for page, template in pages],
        pa.string(),
    )


def _extract_page_text(
    blocks: list[Block], elements: list[Element], template_hashes: Container[int]
) -> str:
    """Return the article text after filtering out template and boilerplate blocks."""
    excluded_ranges = {
        element.start: element.end
        for element in elements
        if element.digest in template_hashes or element.is_clutter
    }
    content_blocks, skip_until = {}, 0
    for index, block in enumerate(blocks):
        skip_until = max(skip_until, excluded_ranges.get(index, 0))
        if index >= skip_until and (
            block.element.in_article or block.link_share <= _MAX_LINK_DENSITY
        ):
            content_blocks[index] = block
    article_range = (
        _find_article_range(content_blocks, elements, len(blocks))
        if content_blocks
        else ()
    )
    return "\n\n".join(
        block.text for index, block in content_blocks.items() if index in article_range
    )


def _find_article_range(
    content_blocks: dict[int, Block], elements: list[Element], n_blocks: int
) -> range:
    """Return the block range of the article container, searching up through the main heading's ancestors.

    An ``article`` element takes precedence. Otherwise, use the first ancestor that is ``main`` or contains most of
    the text. Generic containers with a non-unique start tag are skipped, as they may hold only part of the article.
    """
    offsets = [
        0,
        *accumulate(
            len(content_blocks[index].text) if index in content_blocks else 0
            for index in range(n_blocks)
        ),
    ]
    semantic_indices = [
        index
        for index, block in content_blocks.items()
        if block.element.in_article or block.element.in_main
    ]
    longest_index = max(
        semantic_indices or content_blocks,
        key=lambda index: len(content_blocks[index].text),
    )
    heading_indices = [
        index
        for index, block in content_blocks.items()
        if block.element.tag == "h1" and index <= longest_index
    ]
    anchor_index = max(heading_indices, default=longest_index)
    min_chars = offsets[-1] * (
        _MAIN_SHARE_WITH_HEADING if heading_indices else _MAIN_SHARE
    )

    start_tag_counts = Counter(
        (element.tag, element.attributes) for element in elements
    )
    for element in elements:
        if element.start <= anchor_index < element.end:
            is_unique_container = (
                element.tag in ("div", "section", "td")
                and start_tag_counts[element.tag, element.attributes] == 1
            )
            has_most_text = (
                element.end - element.start > 2
                and offsets[element.end] - offsets[element.start] >= min_chars
            )
            if element.tag in ("article", "main") or (
                is_unique_container and has_most_text and not element.in_article
            ):
                return range(element.start, element.end)
    return (
        range(anchor_index, semantic_indices[-1] + 1)
        if semantic_indices
        else range(n_blocks)
    )

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kiosque.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_thresholds,
    judge_quality,
    filter_by_quality_rules,
    compute_quality_metrics,
    compute_quartiles,
    sketch,
    compute_thresholds,
)
from kiosque.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import rows


def insert_symbols(text):
    return text.replace(" ", " <> ")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with a plain-prose web source and a symbol-heavy code source."""
    rng = random.Random(0)
    web_rows = [
        (n, prose(rng, rng.randint(40, 300)), "north", "web") for n in range(200)
    ]
    code_rows = [
        (n, insert_symbols(prose(rng, 100)), "north", "code") for n in range(200, 240)
    ]
    return documents(spark, web_rows + code_rows)


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "a\na\n a\na\r\n\n \n \n",
        "la " * 5,
        "la " * 6,
        "a b c d e x a b c d e",
        "#*$%&|<>@ é🔴",
    ]
    texts += ["".join(rng.choices("ab  \n", k=rng.randrange(300))) for _ in range(100)]
    for row in compute_quality_metrics(
        documents(spark, [*make_edge_case_rows(), *texts])
    ).collect():
        assert tuple(
            row[name] for name in COUNT_COLUMNS[:5]
        ) == brute_force.compute_base_counts(row.text)
        assert row.base_failed == (
            row.n_words < 10 or row.n_repeat_words > row.n_words / 5
        )


def test_outlier_thresholds_depend_on_source(spark, corpus, as_if_large):
    rng = random.Random(1)
    symbol_text = insert_symbols(prose(rng, 100))
    plain_text = prose(rng, 100)
    failing_rows = [
        (-1, symbol_text, "north", "web"),
        (-2, symbol_text, "north", "tiny"),
        (-3, symbol_text, None, None),
    ]
    failing_rows += [(-4 - n, junk(rng, 100), "north", "web") for n in range(20)]
    passing_rows = [
        (1000, symbol_text, "north", "code"),
        (1001, plain_text, "north", "tiny"),
        (1002, f"{plain_text} 5 %", None, None),
    ]
    actual = rows(
        judge_quality(corpus.union(documents(spark, failing_rows + passing_rows))),
        "doc_id",
        "kept",
        "failed_rules",
    )
    assert len(actual) == 266 and all(
        is_kept == (doc_id >= 0) for doc_id, is_kept, _ in actual
    )
    assert all(
        "symbols" in failed_rules
        for doc_id, _, failed_rules in actual
        if doc_id in (-1, -2, -3)
    )


def test_merged_batch_sketches_approximate_exact_quartiles(spark, corpus):
    metrics_df = materialize(compute_quality_metrics(corpus))
    merged_sketch_df = sketch(metrics_df.filter("doc_id < 70")).union(
        sketch(metrics_df.filter("doc_id >= 70"))
    )
    quartiles_df = compute_quartiles(merged_sketch_df, col("source"))
    assert rows(quartiles_df) == rows(
        compute_quartiles(sketch(metrics_df), col("source"))
    )

    mean_word_lengths = [
        n_chars / n_words
        for n_chars, n_words in rows(
            metrics_df.filter("source = 'web'"), "word_chars", "n_words"
        )
    ]
    (estimates,) = rows(
        quartiles_df.filter("scope = 'web' AND rule = 'word_length'"), "lower", "upper"
    )
    assert estimates == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.01
    )


def test_group_without_thresholds_falls_back_to_base_rules(spark, corpus):
    unseen_group_df = documents(
        spark,
        [
            (0, insert_symbols(prose(random.Random(2), 50)), "new", "new"),
            (1, "court", "new", "new"),
        ],
    )
    result_df = apply_thresholds(
        compute_quality_metrics(unseen_group_df),
        compute_thresholds(sketch(compute_quality_metrics(corpus))),
    )
    assert rows(result_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_filter_returns_passing_rows_unchanged(spark, corpus):
    failing_df = documents(
        spark,
        [
            (-1, insert_symbols(prose(random.Random(3), 80)), "north", "web"),
            (-2, ""),
            (None, None),
        ],
    )
    input_df = with_clashing_columns(corpus.union(failing_df))
    expected_df = with_clashing_columns(corpus)
    filtered_df = filter_by_quality_rules(input_df)
    assert filtered_df.dtypes == input_df.dtypes and rows(
        filtered_df.drop("tags")
    ) == rows(expected_df.drop("tags"))

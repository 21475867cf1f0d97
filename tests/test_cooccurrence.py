import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from kiosque.operators.cooccurrence import Cooccurrence
from kiosque.plans import words_sql
from kiosque.plans.words import approx_word_associations
from tests.support import connect_duckdb, rows, sort_rows


def build_cooccurrence_graph(spark, texts):
    return Cooccurrence(
        spark.createDataFrame(zip(texts), "terms array<string>"), col("terms")
    )


def compute_exact_weights(texts):
    weights = Counter()
    for counts in map(Counter, texts):
        weights.update(
            {
                (a, b): counts[a] * counts[b]
                for a, b in itertools.product(counts, repeat=2)
            }
        )
    return weights


def assert_close_estimates(estimates, expected):
    assert min(estimates.values()) >= 0.5
    strong_pairs = [pair for pair, strength in expected.items() if strength >= 0.6]
    assert (
        sum(pair in estimates for pair in strong_pairs) >= 0.95 * len(strong_pairs) > 0
    )
    is_close = [
        estimate == pytest.approx(expected[pair], rel=0.2)
        for pair, estimate in estimates.items()
    ]
    assert sum(is_close) >= 0.95 * len(is_close)


def test_matrix_is_exact_for_long_and_duplicate_texts(spark):
    rng = random.Random(0)
    long_text = [f"w{rng.randrange(300)}" for _ in range(2000)]
    texts = [
        long_text,
        long_text[::-1],
        long_text[:50],
        ["seul"] * 50_000 + ["w1"] * 50_000,
        [],
        None,
    ]
    weights = compute_exact_weights(texts)
    expected = {
        (a, b): (w, w / weights[a, a], w / weights[b, b])
        for (a, b), w in weights.items()
        if a < b
    }
    matrix = rows(
        build_cooccurrence_graph(spark, texts).matrix(),
        "term_a",
        "term_b",
        "weight",
        "a_to_b",
        "b_to_a",
    )
    assert {row[:2]: row[2:] for row in matrix} == expected


def test_pruning_thresholds_preserve_top_k_neighbours(spark):
    rng = random.Random(0)
    texts = [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.choice([1, 4, 15, 80]))]
        for _ in range(80)
    ]
    texts += texts[:10]
    weights = compute_exact_weights(texts)
    ranked = sorted((a, -weight, b) for (a, b), weight in weights.items() if a != b)
    by_term = itertools.groupby(ranked, key=lambda entry: entry[0])
    expected = [
        (a, b, -weight)
        for _, entries in by_term
        for a, weight, b in itertools.islice(entries, 3)
    ]
    assert rows(
        build_cooccurrence_graph(spark, texts).strongest(k=3),
        "term",
        "neighbour",
        "weight",
    ) == sort_rows(expected)


def test_sampled_strengths_of_frequent_terms_are_within_tolerance(spark):
    rng = random.Random(0)
    texts = [
        [f"text{n}", *(f"w{w}" for w in range(12) if rng.random() < (w + 1) / 13)]
        for n in range(6000)
    ]
    weights = compute_exact_weights(text[1:] for text in texts)
    expected = {
        (a, b): weight / weights[a, a] for (a, b), weight in weights.items() if a != b
    }
    estimates = {
        row[:2]: row[2]
        for row in rows(
            build_cooccurrence_graph(spark, texts).estimate_strong(min_df=5)
        )
    }
    assert_close_estimates(estimates, expected)
    assert any(
        estimate != pytest.approx(expected[pair])
        for pair, estimate in estimates.items()
    )


def test_approx_word_associations_finds_strong_pairs(spark, sample_dir):
    exact = (
        connect_duckdb(sample_dir)
        .sql(f"SELECT a, b, strength FROM {words_sql.FREQUENT_WORD_WEIGHTS}")
        .fetchall()
    )
    estimates = {
        row[:2]: row[2] for row in rows(approx_word_associations(spark, sample_dir))
    }
    assert_close_estimates(estimates, {row[:2]: row[2] for row in exact})

import bisect
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from kiosque.operators.sketches import approx_frequent_values
from kiosque.plans import common_sql, corpus, entities, entities_sql
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_approx_top_k(estimates, counts, k, relative_error):
    tolerance = counts.total() * relative_error
    assert len(estimates) == min(k, len(counts))
    assert all(
        counts[value] and abs(estimate - counts[value]) <= tolerance
        for value, estimate in estimates.items()
    )
    max_excluded_count = max(
        (count for value, count in counts.items() if value not in estimates), default=0
    )
    assert (
        max_excluded_count <= min(counts[value] for value in estimates) + 2 * tolerance
    )


def test_approx_frequent_values_returns_top_k_per_group_within_error_bound(spark):
    id_col = col("id")
    skewed_df = spark.range(1, 60_000).select(
        lit("skewed"), when(id_col % 3 == 0, id_col % 21).otherwise(id_col)
    )
    uniform_df = spark.range(30_000).select(lit("even"), id_col)
    df = (
        skewed_df.union(uniform_df)
        .union(spark.range(2).select(lit("few"), id_col))
        .toDF("group", "value")
    )
    result_rows = rows(approx_frequent_values(df, "group", "value", k=5, error=0.01))
    input_rows = df.collect()
    for group in ("skewed", "even", "few"):
        estimates = {
            value: estimate for name, value, estimate in result_rows if name == group
        }
        assert_approx_top_k(
            estimates,
            Counter(value for name, value in input_rows if name == group),
            5,
            0.01,
        )


def test_top_words(spark, data_dir):
    sql = f"SELECT word, count(*) FROM {common_sql.ARTICLE_WORDS} WHERE word NOT {common_sql.IS_STOP_WORD} GROUP BY 1"
    assert_approx_top_k(
        dict(rows(corpus.approx_top_words(spark, data_dir))),
        Counter(dict(exact(data_dir, sql))),
        100,
        1e-4,
    )


def test_top_entities(spark, data_dir):
    result_rows = rows(entities.approx_entity_facet(spark, data_dir))
    mentions = exact(
        data_dir,
        f"SELECT fact, list(str_val) FROM {entities_sql.MENTIONS} WHERE fact NOTNULL GROUP BY 1",
    )
    assert {entity_type for entity_type, *_ in result_rows} == {
        entity_type for entity_type, _ in mentions
    }
    for entity_type, names in mentions:
        assert_approx_top_k(
            {name: count for fact, name, count in result_rows if fact == entity_type},
            Counter(names),
            10,
            1e-3,
        )


def test_distinct_counts(spark, data_dir):
    sql = f"""SELECT landing_day, count(DISTINCT {common_sql.ARTICLE_ID}), count(DISTINCT url), count(DISTINCT author)
              FROM landed_articles GROUP BY ROLLUP (landing_day)"""
    expected = {
        day: pytest.approx(counts, rel=0.05) for day, *counts in exact(data_dir, sql)
    }
    assert {
        day: counts
        for day, *counts in rows(corpus.approx_distinct_counts(spark, data_dir))
    } == expected


def test_vocabulary_growth(spark, data_dir):
    words_by_week = defaultdict(set)
    cumulative_words = set()
    expected = {}
    sql = f"SELECT {common_sql.week('published_at')} AS week, {common_sql.FULL_TEXT} FROM indexed_articles"
    for week, text in exact(data_dir, f"{sql} WHERE week NOTNULL ORDER BY week"):
        words_by_week[week].update(re.findall(r"\w+", text.lower()))
    for week, words in words_by_week.items():
        cumulative_words |= words
        expected[week] = pytest.approx([len(words), len(cumulative_words)], rel=0.05)
    assert {
        week: counts
        for week, *counts in rows(corpus.approx_vocabulary_growth(spark, data_dir))
    } == expected


def test_length_quantiles(spark, data_dir):
    sql = f"SELECT source_name, list_sort(list(length(full_text))) FROM {common_sql.CORPUS} WHERE source_name NOTNULL"
    lengths = dict(exact(data_dir, f"{sql} GROUP BY 1"))
    result_rows = rows(corpus.approx_length_quantiles(spark, data_dir))
    assert {source: count for source, count, *_ in result_rows} == {
        source: len(values) for source, values in lengths.items()
    }
    for source, count, *estimates in result_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths[source]
            assert (
                bisect.bisect_right(lengths[source], estimate)
                >= (quantile - 0.01) * count - 1
            )
            assert (
                bisect.bisect_left(lengths[source], estimate)
                <= (quantile + 0.01) * count + 1
            )

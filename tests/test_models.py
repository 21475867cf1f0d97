import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import split

from kiosque.models.word_vectors import HASH_TABLES, nearest_words, train_word_vectors
from kiosque.plans import common_sql, learning
from tests import made_up
from tests.support import connect_duckdb, rows


def make_topic_texts(n_texts, n_themes, seed=0):
    """Generate synthetic texts, each sampled from one theme's 30-word vocabulary (tokens such as ``t3w17``)."""
    rng = random.Random(seed)
    return [
        " ".join(f"t{n % n_themes}w{rng.randrange(30)}" for _ in range(12))
        for n in range(n_texts)
    ]


def test_entity_tagger_finds_entities_in_held_out_documents(
    spark, sample_dir, tmp_path
):
    mentions = sorted(
        rows(learning.learn_entity_tagger(spark, sample_dir, str(tmp_path)))
    )
    held_out = "NOT coalesce(facts NOTNULL AND published_at < '2024-03-11', false)"
    documents = (
        connect_duckdb(sample_dir)
        .sql(f"SELECT doc_id, body, facts FROM entity_docs WHERE {held_out}")
        .fetchall()
    )

    bodies = {doc_id: body for doc_id, body, _ in documents}
    assert all(
        text and text == bodies[doc_id][start:end]
        for doc_id, start, end, _, text in mentions
    )
    assert all(
        prev[0] != curr[0] or prev[2] <= curr[1]
        for prev, curr in itertools.pairwise(mentions)
    )

    labels = {doc_id: facts for doc_id, _, facts in documents if facts is not None}
    expected = {
        (doc_id, f["span_start"], f["span_end"], f["fact"])
        for doc_id, facts in labels.items()
        for f in facts
    }
    expected = {mention for mention in expected if None not in mention}
    predicted = {mention[:4] for mention in mentions if mention[0] in labels}
    f1 = 2 * len(predicted & expected) / (len(predicted) + len(expected))
    assert f1 > 0.8
    assert spark.read.parquet(f"{tmp_path}/report").first().f1 == pytest.approx(f1)
    assert spark.read.parquet(f"{tmp_path}/documents").count() == len(documents)


def test_long_articles_are_fully_tagged_with_code_point_offsets(spark, tmp_path):
    def make_labelled_doc(doc_id, name):
        span = {"fact": "PER", "span_start": 6, "span_end": 6 + len(name)}
        return {
            "doc_id": doc_id,
            "body": f"selon {name}, rien. Demain non plus.",
            "facts": [span],
        }

    content = "🔴 " * 5000 + "selon Zoé Quartz, oui"
    tables = {
        "entity_docs": [make_labelled_doc(i, f"Anne{i} Plume{i}") for i in range(30)],
        "indexed_articles": [
            {"article_id": "a", "content": content},
            {"article_id": "b"},
        ],
    }
    entities = learning.learnt_article_entities(
        spark, made_up.write_warehouse(tmp_path, tables)
    )
    assert rows(entities) == [("a", 10008, 10018, "PER", "Zoé Quartz")]


def test_category_classifier_meets_accuracy_threshold_on_held_out_headlines(
    spark, sample_dir, tmp_path
):
    predicted = dict(
        rows(learning.learn_article_category(spark, sample_dir, str(tmp_path)))
    )
    items = (
        connect_duckdb(sample_dir)
        .sql("SELECT DISTINCT item_id, category, seen_at FROM feed_articles")
        .fetchall()
    )
    labelled = [item for item in items if item[1] in learning.CATEGORIES]
    train_ids = {
        item_id for item_id, _, seen_at in labelled if seen_at < dt.datetime(2024, 4, 3)
    }
    assert predicted.keys() == {item_id for item_id, *_ in items} - train_ids

    accuracy = np.mean(
        [
            predicted[item_id] == category
            for item_id, category, _ in labelled
            if item_id in predicted
        ]
    )
    assert accuracy > 0.6
    assert spark.read.parquet(f"{tmp_path}/report").first().accuracy == pytest.approx(
        accuracy
    )


def test_topic_model_recovers_themes_and_assigns_duplicates_to_same_topic(
    spark, tmp_path
):
    texts = make_topic_texts(600, n_themes=6)
    texts += [texts[0]] * 300
    articles = [
        {"article_id": str(n), "content": f"partout {text}"}
        for n, text in enumerate(texts)
    ]
    tables = {
        "indexed_articles": [*articles, {"article_id": "bare", "title": "partout"}],
        "stop_words": [],
    }
    topic_by_id = dict(
        rows(
            learning.learn_topics(
                spark, made_up.write_warehouse(tmp_path, tables), f"{tmp_path}/out"
            )
        )
    )

    assert len(topic_by_id) == 901 and set(topic_by_id.values()) <= set(range(20))
    assert len({topic_by_id[str(n)] for n in [0, *range(600, 900)]}) == 1
    top_words = spark.read.parquet(f"{tmp_path}/out/topic_words").filter(
        "word_rank = 1"
    )
    theme_by_topic = {
        topic: word[:2] for topic, word in rows(top_words, "topic", "word")
    }
    assert (
        np.mean(
            [theme_by_topic[topic_by_id[str(n)]] == texts[n][:2] for n in range(600)]
        )
        > 0.8
    )


def test_real_articles_yield_multiple_balanced_and_coherent_topics(spark, sample_dir):
    topic_by_id = dict(rows(learning.learn_topics(spark, sample_dir)))
    term_counts_sql = f"""
        SELECT article_id, word, count(*), count(*) OVER (PARTITION BY word) AS df FROM {common_sql.ARTICLE_WORDS}
        WHERE length(word) > 1 AND word NOT {common_sql.IS_STOP_WORD} GROUP BY article_id, word QUALIFY df >= 5"""
    ids, words, tfs, doc_freqs = map(
        np.array, zip(*connect_duckdb(sample_dir).sql(term_counts_sql).fetchall())
    )
    (articles, row_idx), (_, col_idx) = np.unique(ids, return_inverse=True), np.unique(
        words, return_inverse=True
    )
    vectors = np.zeros((len(articles), col_idx.max() + 1))
    vectors[row_idx, col_idx] = tfs * np.log(len(articles) / doc_freqs)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    topics = np.array([topic_by_id.pop(article) for article in articles])
    assert (
        not topic_by_id
        and len(set(topics)) >= 5
        and np.bincount(topics).max() <= len(topics) / 2
    )
    cosines = vectors @ vectors.T
    off_diagonal = ~np.eye(len(articles), dtype=bool)
    assert (
        cosines[off_diagonal & (topics[:, None] == topics)].mean()
        >= 1.25 * cosines[off_diagonal].mean()
    )


def test_word_neighbours_belong_to_same_theme(spark, tmp_path):
    records = [
        made_up.record(i, text)
        for i, text in enumerate([*make_topic_texts(900, 30), None, "rare"])
    ]
    data_dir = made_up.write_warehouse(
        tmp_path, {"landed_articles": records, "stop_words": [{"word": "t0w0"}]}
    )
    pairs = rows(learning.learn_word_neighbours(spark, data_dir), "word", "neighbour")
    neighbour_counts = Counter(word for word, _ in pairs)
    assert set(neighbour_counts.values()) == {20}
    assert (
        len(neighbour_counts) == 900
        and "rare" in neighbour_counts
        and "t0w0" not in neighbour_counts
    )
    assert (
        np.mean(
            [
                word.split("w")[0] == other.split("w")[0] and word != other
                for word, other in pairs
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("dimensions", "n_words", "per_bucket", "recall"),
    [(3, 600, 20, 0.99), (12, 6000, 150, 0.9)],
)
def test_nearest_words_has_high_recall_with_small_buckets(
    spark, dimensions, n_words, per_bucket, recall
):
    points = np.random.default_rng(0).normal(size=(n_words, dimensions))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        zip(map(str, range(n_words)), points.tolist()),
        "word string, vector array<double>",
    )
    neighbours = rows(
        nearest_words(vectors, k=5, words_per_bucket=per_bucket),
        "word",
        "neighbour",
        "similarity",
    )

    cosines = points @ points.T
    exact_neighbours = np.argpartition(-cosines, 6, axis=1)[:, :6]
    pairs = {(int(a), int(b)) for a, b, _ in neighbours if a != b}
    assert len(pairs) == len(neighbours) == 5 * n_words
    assert all(
        abs(similarity - cosines[int(a), int(b)]) < 1e-7
        for a, b, similarity in neighbours
    )
    assert np.mean([b in exact_neighbours[a] for a, b in pairs]) >= recall


def test_als_item_blocks_scale_with_data_size_rather_than_task_count(
    spark, monkeypatch
):
    block_counts, original_fit = [], ALS.fit

    def spy_fit(als, ratings_df):
        block_counts.append(als.getNumItemBlocks())
        return original_fit(als, ratings_df)

    def train():
        return dict(rows(train_word_vectors(texts, split("text", " "), iterations=2)))

    monkeypatch.setattr(ALS, "fit", spy_fit)
    monkeypatch.setattr("kiosque.models.word_vectors.task_count", lambda *_: 12)
    texts = spark.createDataFrame(zip(make_topic_texts(100, 5)), "text string")
    baseline_vectors = train()
    assert block_counts == [4]

    monkeypatch.setattr("kiosque.models.word_vectors.CELLS_PER_WORD_BLOCK", 150)
    small_block_vectors = train()
    assert block_counts == [4, 7] and list(baseline_vectors) == list(
        small_block_vectors
    )
    np.testing.assert_allclose(
        list(baseline_vectors.values()), list(small_block_vectors.values()), atol=1e-6
    )


def test_nearest_words_bounds_shuffle_bytes_per_word_and_hash_table(spark, most_rows):
    points = np.random.default_rng(0).normal(size=(2000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    words = [random.Random(seed).randbytes(8).hex() for seed in range(2000)]
    vectors = spark.createDataFrame(
        zip(words, points.tolist()), "word string, vector array<double>"
    )
    neighbours = nearest_words(vectors, words_per_bucket=100)
    assert (
        most_rows(neighbours, metric="shuffleBytesWritten") <= 2000 * HASH_TABLES * 300
    )

"""Test that term pairs, hits and postings are not shuffled, since they far outnumber their source documents."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from kiosque.functions.analysis import Field
from kiosque.jobs.text_collections import CollectionSpec, TextCollection
from kiosque.operators.stored_index import StoredIndex
from tests.support import rows
from tests.test_cooccurrence import build_cooccurrence_graph, compute_exact_weights


def make_synthetic_texts(n_texts, words_per_text, vocabulary_size):
    rng = random.Random(0)
    return [
        [f"w{rng.randrange(vocabulary_size)}" for _ in range(words_per_text)]
        for _ in range(n_texts)
    ]


def test_cooccurrence_matrix_does_not_shuffle_term_pairs(spark, most_rows):
    texts = make_synthetic_texts(20, 60, 500)
    assert most_rows(build_cooccurrence_graph(spark, texts).matrix()) <= 20 * 60


def test_weights_are_exact_with_small_block_and_chunk_sizes(spark, monkeypatch):
    monkeypatch.setattr("kiosque.operators.cooccurrence.BLOCK_CELLS", 1000)
    monkeypatch.setattr("kiosque.tasks.products.PORTION", 50)
    texts = [["", "é", "😀", *text] for text in make_synthetic_texts(40, 30, 60)]
    doc_counts = compute_exact_weights(map(set, texts))
    expected = {
        (a, b, doc_counts[a, b], weight)
        for (a, b), weight in compute_exact_weights(texts).items()
        if a < b
    }
    assert sorted(rows(build_cooccurrence_graph(spark, texts).weights())) == sorted(
        expected
    )


def make_documents_df(spark, texts):
    return spark.createDataFrame(
        enumerate(map(" ".join, texts)), "id long, text string"
    )


def test_lookup_in_updated_index_does_not_shuffle_postings(
    spark, tmp_path, most_rows, monkeypatch
):
    monkeypatch.setattr("kiosque.operators.text_index.MAX_PUSHED_TERMS", 1)
    texts = make_synthetic_texts(200, 20, 40)
    old_df = make_documents_df(spark, texts)
    new_df = make_documents_df(spark, texts[::-1])
    index = StoredIndex(str(tmp_path), old_df, "id", [Field("text")]).build()
    index.update(new_df, old_df, generation=1)
    terms_df = spark.createDataFrame(
        [("text", "w1"), ("text", "w2")], "field_name string, term string"
    )
    postings_df = index.look_up(terms_df).postings
    assert most_rows(postings_df) <= 200 * 5
    expected = [
        (key, term)
        for key, text in enumerate(texts[::-1])
        for term in ("w1", "w2")
        if term in text
    ]
    assert sorted(rows(postings_df, "id", "term")) == expected


def test_top_k_neighbours_do_not_shuffle_term_pairs(spark, most_rows):
    assert (
        most_rows(
            build_cooccurrence_graph(
                spark, make_synthetic_texts(40, 60, 200)
            ).strongest(k=3)
        )
        <= 40 * 60
    )


def test_strong_and_mutual_links_do_not_shuffle_term_pairs(spark, most_rows):
    graph = build_cooccurrence_graph(spark, make_synthetic_texts(40, 60, 200))
    assert most_rows(graph.estimate_strong(min_df=5)) <= 40 * 60
    assert most_rows(graph.mutual_links(min_df=5)) <= 40 * 60


def test_postings_are_written_in_segments_of_bounded_size(
    spark, tmp_path, most_rows, monkeypatch
):
    monkeypatch.setattr("kiosque.operators.stored_index.SEGMENT_BYTES", 8000)
    texts = make_synthetic_texts(200, 20, 40)
    postings_df = (
        StoredIndex(
            str(tmp_path), make_documents_df(spark, texts), "id", [Field("text")]
        )
        .build()
        .all_postings()
    )
    assert most_rows(postings_df) <= 200
    assert sorted(rows(postings_df, "id", "term")) == sorted(
        {(key, term) for key in range(200) for term in texts[key]}
    )
    assert (
        len(
            {
                file.rpartition("/")[2][: len("part-00000")]
                for file in postings_df.inputFiles()
            }
        )
        == 2
    )


def test_postings_are_sorted_by_document_on_write_and_by_term_after_compaction(
    spark, tmp_path, monkeypatch
):
    def is_sorted_by(column):
        files = [
            Path(file.removeprefix("file:"))
            for file in index.all_postings().inputFiles()
            if "/postings/" in file
        ]
        values_per_file = [
            pq.ParquetFile(file).read()[column].to_pylist() for file in files
        ]
        return bool(values_per_file) and all(
            values == sorted(values) for values in values_per_file
        )

    documents_df = make_documents_df(spark, make_synthetic_texts(50, 40, 200))
    index = StoredIndex(str(tmp_path), documents_df, "id", [Field("text")]).build()
    assert is_sorted_by("document")

    monkeypatch.setattr("kiosque.sources.tables.COMPACT_AFTER", 1)
    index.update(documents_df, documents_df, generation=1)
    assert is_sorted_by("term")


def test_collection_indexing_does_not_shuffle_postings(spark, tmp_path, most_rows):
    collection = TextCollection(spark, str(tmp_path))
    collection.store(
        make_documents_df(spark, make_synthetic_texts(200, 20, 40)),
        CollectionSpec("id", ["text"], language="en"),
    )
    assert most_rows(collection.term_statistics()) <= 200

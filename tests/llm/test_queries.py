"""Integration tests for the queries and the pipeline against a realistic sample warehouse."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kiosque.llm import queries, queries_sql
from kiosque.sources.scratch import materialize
from kiosque.sources.warehouse import read_table
from tests.llm import brute_force
from tests.support import assert_matches_sql

QUERIES = [
    queries.quality_scores,
    queries.source_mix,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.page_texts,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.ring_shards,
    queries.language_predictions,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, sample_dir).toArrow(), query
            )
            for query in QUERIES
        }


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def with_documents(results, table):
    def join_documents(query):
        documents_df = table("documents").merge(table("labels"), "left")
        joined_df = (
            results[query]
            .result()
            .to_pandas()
            .merge(documents_df, on="doc_id", validate="1:1")
        )
        assert len(joined_df) == len(documents_df)
        return joined_df

    return join_documents


def compute_checksums(doc_ids):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))


def test_predicts_held_out_quality_labels(with_documents):
    df = with_documents(queries.quality_scores)
    assert (
        df.held_out.equals(compute_checksums(df.doc_id) % 3 == 1)
        and df.score.between(0, 1).all()
    )
    acceptance_rates = df[df.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] < 0.15 and acceptance_rates[1] > 0.98


def test_source_mix_meets_targets(with_documents):
    df = with_documents(queries.source_mix)
    assert (
        df["size"].equals(df.text.map(brute_force.words).map(len))
        and (df.taken <= 3 * df["size"]).all()
    )
    source_stats = df.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert source_stats.target.sum() == pytest.approx(df["size"].sum())
    assert list(source_stats.target[:6] / source_stats.target.iloc[2]) == pytest.approx(
        [5, 2, 1] * 2
    )


def test_repeated_bytes_match_brute_force(with_documents):
    df = with_documents(queries.repeated_bytes)
    for row, (kept_bytes, removed_spans) in zip(
        df.itertuples(), brute_force.without_repeated_bytes(df.text, 200)
    ):
        assert (row.n_bytes, row.n_bytes - row.n_removed) == (
            len(row.text.encode()),
            len(kept_bytes),
        )
        assert (row.n_spans, row.kept_sha256) == (
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_repeated_passages_match_reference_sql(results, sample_dir):
    assert_matches_sql(
        results[queries.repeated_passages].result(),
        sample_dir,
        queries_sql.REPEATED_PASSAGES_SQL,
    )


def test_extracts_article_text_from_each_page(results, table):
    df = results[queries.page_texts].result().to_pandas().merge(table("pages"), "outer")
    for row in df.itertuples():
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert (
            row.text.split()
            == html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)


def test_simhash_clusters_match_brute_force(with_documents):
    df = with_documents(queries.simhash_groups)
    fingerprints = list(map(brute_force.simhash, df.text))
    cluster_by_fingerprint = brute_force.cluster_near_duplicates(fingerprints, 4)
    assert list(df.fingerprint) == [f"{value:016x}" for value in fingerprints]
    cluster_ids = pd.Series(
        [str(cluster_by_fingerprint[value]) for value in fingerprints]
    )
    assert df.component_id.equals(df.doc_id.groupby(cluster_ids).transform("min"))


def test_contamination_flags_exact_matches_and_requires_token_overlap(
    with_documents, table
):
    df = with_documents(queries.benchmark_contamination)
    benchmark_items = table("benchmark").text
    has_exact_match = df.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert has_exact_match.any() and df.contaminated[has_exact_match].all()
    for text in df.text[df.contaminated & ~has_exact_match]:
        assert any(
            brute_force.find_overlapping_tokens(text, item) for item in benchmark_items
        )


def test_quality_rules_agree_with_labels(with_documents):
    df = with_documents(queries.quality_verdicts)
    acceptance_rates = df[~df.base_failed].groupby("quality").kept.mean()
    assert (
        acceptance_rates[0] < 0.05
        and acceptance_rates[1] > 0.98
        and not df.kept[df.base_failed].any()
    )


def test_shards_have_balanced_row_counts_and_correct_checksums(with_documents):
    df = with_documents(queries.ring_shards)
    encoded_texts = df.text.map(str.encode)
    assert df["size"].equals(encoded_texts.map(len) + 8) and df.text_crc32.equals(
        encoded_texts.map(zlib.crc32)
    )
    shard_sizes = df.shard.value_counts()
    assert (
        sorted(shard_sizes.index) == list(range(24))
        and shard_sizes.max() - shard_sizes.min() <= 1
    )


def test_predicts_held_out_languages(with_documents):
    df = with_documents(queries.language_predictions)
    assert df.held_out.equals(compute_checksums(df.doc_id) % 4 == 2)
    assert (df.lang == df.lang_pred)[
        df.held_out
    ].mean() > 0.98 and df.rejected.mean() < 0.02


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, with_documents
):
    documents_df = read_table(spark, sample_dir, "documents")
    input_columns = documents_df.columns
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns
        documents_df = materialize(stage(spark, documents_df, sample_dir))
        stage_outputs.append(documents_df.toPandas())
    filtered_df, deduped_df, decontaminated_df, mixed_df, sharded_df = stage_outputs

    scores_df = with_documents(queries.quality_scores)
    clusters_df = with_documents(queries.simhash_groups)
    contamination_df = with_documents(queries.benchmark_contamination)
    assert set(filtered_df.doc_id) == set(scores_df.doc_id[scores_df.predicted == 1])
    assert sorted(deduped_df.doc_id) == sorted(
        clusters_df.merge(filtered_df.doc_id).groupby("component_id").doc_id.min()
    )
    assert (
        set(decontaminated_df.doc_id)
        == set(deduped_df.doc_id)
        - set(contamination_df.doc_id[contamination_df.contaminated])
        != set(deduped_df.doc_id)
    )
    assert len(mixed_df.merge(decontaminated_df)) == len(
        mixed_df
    ) and mixed_df.doc_id.value_counts().max() in (2, 3)
    assert (
        sorted(sharded_df.doc_id) == sorted(mixed_df.doc_id)
        and not sharded_df.duplicated(["shard", "slot"]).any()
    )


def test_pipeline_runs_on_empty_warehouse(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-2:] == ["shard", "slot"]

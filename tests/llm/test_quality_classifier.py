import random

import numpy as np
import pyarrow as pa
import pytest

from kiosque.llm import quality_classifier
from kiosque.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from kiosque.llm.sampling import balanced_sample, collect_training_texts
from kiosque.llm.texts import to_text_batch
from tests.llm.made_up import SYLLABLES, documents, junk, prose
from tests.support import rows


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    labels = [int(i % 4 > 0) for i in range(count)]
    return [
        [junk, prose][label](rng, rng.randint(30, 300), rng.choice(list(SYLLABLES)))
        for label in labels
    ], labels


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def scores(spark, model, texts):
    return [
        score
        for _, score in sorted(
            rows(score_quality(documents(spark, texts), model), "doc_id", "score")
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(0, 400)
    edge_case_labels = [(None, 1), (0, None), (1, 7), (2, 1), (9999, 0)]
    return fit_quality_model(
        documents(spark, texts),
        make_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
    )


def test_held_out_junk_is_rejected_and_prose_is_kept(spark, model):
    texts, labels = make_labelled_texts(1, 300)
    accepted_ids = {
        doc_id
        for (doc_id,) in rows(
            filter_by_quality_score(documents(spark, texts), model), "doc_id"
        )
    }
    assert (
        np.mean(
            [(doc_id in accepted_ids) == label for doc_id, label in enumerate(labels)]
        )
        > 0.98
    )


def test_long_text_is_scored_without_truncation(spark, model):
    clean_text = prose(random.Random(2), 60_000)
    clean_score, edited_suffix_score, mostly_junk_score = scores(
        spark,
        model,
        [clean_text, clean_text[:-4] + "####", clean_text + " a###" * 400_000],
    )
    assert clean_score > edited_suffix_score > 0.5 > mostly_junk_score


def test_null_and_empty_texts_have_same_score(spark, model):
    null_score, empty_score = scores(spark, model, [None, ""])
    assert 0 <= null_score == empty_score <= 1


def test_empty_training_set_yields_neutral_scores(spark):
    untrained_model = fit_quality_model(
        documents(spark, ["un"]), make_labels_df(spark, [])
    )
    assert scores(spark, untrained_model, ["un", None]) == [0.5, 0.5]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [layer.shape for layer in quality_classifier._init_model(rng)]
    model = QualityModel(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = to_text_batch(pa.array([rng.bytes(300)]))
    windows = quality_classifier._byte_windows(
        texts, np.array([0, 60, 120, 250]), np.full(4, 300)
    )

    def compute_loss(weights):
        pooled = quality_classifier._conv_activations(weights, windows).max(axis=0)
        logits = (
            quality_classifier._hidden_layer(weights, pooled) @ weights.output
            + weights.output_bias
        )
        return np.logaddexp(0, logits.reshape(2, 2).mean(axis=1) * [1, -1]).sum()

    gradients = quality_classifier._compute_gradients(
        model, windows, np.array([0, 1]), np.ones(2)
    )
    for name, layer, gradient in zip(model._fields, model, gradients):
        perturbation = rng.normal(0, 1e-7, layer.shape)
        loss_delta = compute_loss(
            model._replace(**{name: layer + perturbation})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label_expr = (
        "CASE WHEN id < 20 THEN 'rare' WHEN id < 4000 THEN 'common' END AS label"
    )
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "repeat(string(id), 40) AS text", label_expr
    )
    sample, repartitioned_sample = (
        collect_training_texts(balanced_sample(input_df, 100, 0), 100, 30)
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == 100
    assert (
        sample["label"].to_pylist().count("rare") == 20
        and sample["label"].null_count == 0
    )
    assert set(map(len, sample["text"].to_pylist())) == {30}

import random

import numpy as np
import pytest

from kiosque.llm.language_id import fit_language_model, identify_language
from tests.llm.made_up import SYLLABLES, documents, prose
from tests.support import rows


def make_multilingual_documents(spark, seed, n_docs, lengths):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 3, 1], k=n_docs)
    return documents(
        spark,
        [
            (n, prose(rng, rng.choice(lengths), lang), lang)
            for n, lang in enumerate(languages)
        ],
    )


def predict_languages(spark, model, texts):
    return identify_language(documents(spark, texts), model).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_multilingual_documents(spark, 0, 900, [20, 80]))


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions = identify_language(
        make_multilingual_documents(spark, 1, 600, [3, 10, 200]), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert accuracy > 0.99
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02


def test_unseen_scripts_get_known_label_but_are_rejected(spark, model):
    for row in predict_languages(
        spark, model, ["新闻 报道 今天 天气", "καλημέρα σε όλο τον κόσμο"]
    ):
        assert row.lang_pred in SYLLABLES and row.rejected


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + ٣ = ?", "🔴 —", "́"]
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in predictions} == {
        ("und", 0.0, True)
    }


def test_long_text_is_classified_on_full_content(spark, model):
    rng = random.Random(2)
    (row,) = predict_languages(
        spark,
        model,
        [f"{prose(rng, 20_000, 'north')} {prose(rng, 80_000, 'south').upper()}"],
    )
    assert row.lang_pred == "south"


def test_predicts_when_trained_on_one_or_zero_languages(spark):
    for examples, expected in ([(0, "mot", "fr"), (1, "42", "xx")], "fr"), (
        [(0, "mot", None)],
        "und",
    ):
        model = fit_language_model(documents(spark, examples), steps=10)
        assert rows(
            identify_language(documents(spark, ["autre"]), model), "lang_pred"
        ) == [(expected,)]

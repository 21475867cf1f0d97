import random

import pytest

from kiosque.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.made_up import documents, make_edge_case_rows, prose


def assert_matches_brute_force(df, min_words):
    actual = remove_repeated_passages(df, min_words).collect()
    assert len(actual) == df.count()
    expected = brute_force.without_repeated_passages(
        [(row.doc_id, row.text) for row in actual], min_words
    )
    assert [brute_force.words(row.kept_text) for row in actual] == expected
    assert [row.n_words for row in actual] == [
        len(brute_force.words(row.text)) for row in actual
    ]
    assert [row.n_words - row.n_removed for row in actual] == list(map(len, expected))
    return {row.doc_id: row for row in actual}


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_min_length_duplicate_at_every_offset_pair(spark):
    texts = []
    for offset_a in range(31):
        for offset_b in range(31):
            passage = make_numbered_words(f"{offset_a}/{offset_b}/", 50)
            texts += [
                f"{make_numbered_words('a', offset_a)} {passage} a",
                f"{make_numbered_words('b', offset_b)} {passage} b",
            ]
    texts += [
        f"a {make_numbered_words('short', 49)} a",
        f"b {make_numbered_words('short', 49)} b",
    ]
    results_by_id = assert_matches_brute_force(documents(spark, texts), 50)
    assert [results_by_id[doc_id].n_removed for doc_id in range(len(texts))] == [
        0,
        50,
    ] * 31**2 + [0, 0]


def test_handles_edge_cases_and_periodic_texts_and_preserves_whitespace(spark):
    passage = make_numbered_words("w", 50)
    rows = [
        (10, passage),
        (11, f" Tête\n\n{passage}\nqueue\t1"),
        (12, "la " * 49),
        (13, "la " * 900),
        (14, "la " * 50),
    ]
    results_by_id = assert_matches_brute_force(
        documents(spark, [*make_edge_case_rows(), *rows]), 50
    )
    assert (results_by_id[11].kept_text, results_by_id[11].removed_spans) == (
        " Tête\n\nqueue\t1",
        [(8, 9 + len(passage))],
    )
    assert [results_by_id[doc_id].n_removed for doc_id in (12, 13, 14)] == [0, 0, 50]


def test_chained_near_duplicates_match_beyond_first_occurrence(spark, as_if_large):
    rng = random.Random(0)
    tokenized_texts = [prose(rng, 700).split()]
    for _ in range(60):
        words = rng.choice(tokenized_texts)[rng.randrange(20) :]
        for _ in range(6):
            words.insert(rng.randrange(len(words)), rng.choice("xy"))
        tokenized_texts.append(words)
    rng.shuffle(tokenized_texts)
    assert_matches_brute_force(documents(spark, map(" ".join, tokenized_texts)), 50)


def test_random_texts_with_small_vocabulary_match_brute_force(spark):
    rng = random.Random(0)
    assert_matches_brute_force(
        documents(
            spark,
            [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)],
        ),
        11,
    )

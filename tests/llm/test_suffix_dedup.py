import random

import pytest

from kiosque.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.made_up import documents, make_edge_case_rows, prose


def assert_matches_brute_force(df, min_bytes, **options):
    actual = remove_repeated_bytes(df, min_bytes, **options).collect()
    assert len(actual) == df.count()
    expected = brute_force.without_repeated_bytes(
        [row.text for row in actual], min_bytes
    )
    assert [
        (row.kept_bytes, list(map(tuple, row.removed_spans))) for row in actual
    ] == expected
    assert any(spans for _, spans in expected)


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, intra_doc_repeat = (
        rng.randbytes(size).hex()[:size] for size in (200, 199, 300, 230)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        f"{intra_doc_repeat}-{intra_doc_repeat}",
        "x" * 200,
        "y" * 201,
        "é" * 101,
        "ab " * 30_000,
        f"é{at_threshold}é",
        f"ĩ{at_threshold}è",
    ]
    assert_matches_brute_force(
        documents(spark, [*make_edge_case_rows(), *texts]).coalesce(2), 200
    )


@pytest.mark.parametrize("length", [1, 14])
def test_random_texts_with_small_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        documents(
            spark, ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80)]
        ),
        length,
    )


def test_detects_duplicates_with_varying_context_across_blocks(spark, as_if_large):
    rng = random.Random(2)
    passage, line = prose(rng, 30), prose(rng, 4)

    def make_noise():
        return "".join(rng.choices("xyz", k=rng.randrange(30)))

    texts = [
        make_noise() + rng.choice([passage, line]) + make_noise() for _ in range(300)
    ]
    assert_matches_brute_force(documents(spark, texts), 40, block_bytes=500)


def test_split_segment_duplicates_join_merged_spans_instead_of_individual_windows(
    spark, most_rows
):
    text = prose(random.Random(3), 200)
    deduped_df = remove_repeated_bytes(documents(spark, [text] * 100), block_bytes=199)
    assert most_rows(deduped_df, "Join", "numOutputRows") < 100 * len(text) / 20
    assert [row.kept_bytes for row in deduped_df.collect()] == [b""] * 100

import itertools
import random

from kiosque.llm.decontamination import (
    MIN_MATCHING_TOKENS,
    SEED_MASKS,
    SEED_WEIGHT,
    SPAN_TOKENS,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.made_up import documents, make_edge_case_rows, prose
from tests.support import rows, sort_rows


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_seed_masks_cover_all_allowed_substitution_patterns():
    assert {mask.count("1") for mask in SEED_MASKS} == {SEED_WEIGHT}
    shifted_seeds = [
        int(mask, 2) << shift
        for mask in SEED_MASKS
        for shift in range(SPAN_TOKENS - len(mask) + 1)
    ]
    for substitutions in itertools.combinations(
        range(SPAN_TOKENS), SPAN_TOKENS - MIN_MATCHING_TOKENS
    ):
        assert any(
            seed & sum(1 << position for position in substitutions) == 0
            for seed in shifted_seeds
        )


def test_overlaps_match_brute_force_alignment(spark, as_if_large, monkeypatch):
    # Shrink the filter so that it saturates and passes everything, as it would for a very large benchmark.
    monkeypatch.setattr("kiosque.llm.decontamination.MAX_FILTER_BITS", 1024)
    rng = random.Random(0)
    items = [prose(rng, size) for size in (3, 6, 7, 11, 12, 14, 15, 40, 90)]
    texts = []
    for item, substitution_rate in itertools.product(
        items, (0, 0.05, 0.1, 0.2, 0.2, 0.3, 0.3, 0.5)
    ):
        perturbed_item = " ".join(
            "autre" if rng.random() < substitution_rate else word
            for word in item.split()
        )
        texts.append(
            f"{prose(rng, rng.randrange(40))} {perturbed_item} {prose(rng, rng.randrange(3))}"
        )
    expected = [
        (doc_id, item_id, len(positions), min(positions), max(positions))
        for (doc_id, text), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if (positions := brute_force.find_overlapping_tokens(text, item))
    ]
    overlaps_df = benchmark_overlaps(
        documents(spark, texts), benchmark(spark, [*items, None, ""])
    )
    assert 20 < len(expected) < len(texts) - 20
    assert rows(
        overlaps_df,
        "key.doc_id",
        "item_id",
        "matched_tokens",
        "first_token",
        "last_token",
    ) == sort_rows(expected)


def test_detects_contamination_regardless_of_case_punctuation_or_length_and_keeps_clean_rows(
    spark,
):
    item = " ".join(f"mot{i}é" for i in range(20))
    contaminated_rows = [
        (10, item.upper().replace(" ", " —\n“")),
        (11, f"{prose(random.Random(0), 70_000)} {item}"),
        (4, item),
    ]
    partial_rows = [
        (12, item[: item.index("mot10")]),
        (13, item[item.index("mot10") :]),
    ]
    df = documents(
        spark, [*make_edge_case_rows(), *partial_rows, *contaminated_rows]
    ).coalesce(1)
    benchmark_df = benchmark(spark, [item, item])

    flagged_df = flag_contaminated(df, benchmark_df)
    assert rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "matched_tokens"
    ) == sort_rows((doc_id, 1, 20) for doc_id, _ in contaminated_rows)
    assert rows(drop_contaminated(df, benchmark_df)) == rows(
        documents(spark, [*make_edge_case_rows(), *partial_rows])
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    ).count() == len(make_edge_case_rows())

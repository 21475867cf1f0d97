import datetime as dt
import random

import pytest

from kiosque.api import ArticleSearch
from kiosque.operators.typos import spelling_variants
from kiosque.plans.indexing import french_light_stems
from kiosque.plans.search import light_stem_search
from tests import brute_force
from tests.made_up import make_df, write_warehouse
from tests.support import rows, sort_rows

STOP_WORDS = ["l", "la", "les", "de"]


@pytest.fixture(scope="module")
def articles(spark):
    columns = ["article_id", "title", "content", "source_name", "published_at"]
    values = [
        ("a", "L'école de la ville", "budget", "Le Phare", dt.datetime(2024, 3, 4)),
        (
            "b",
            "Budget",
            "les écoles et le budget de la ville",
            "Écho",
            dt.datetime(2024, 3, 25),
        ),
        ("c", "Vaccin", "école", "Matin", dt.datetime(2024, 3, 5)),
        ("d", "Projet de loi", None, "Le Phare", None),
    ]
    return make_df(
        spark, "indexed_articles", [dict(zip(columns, row)) for row in values]
    )


@pytest.fixture(scope="module")
def search(articles):
    return ArticleSearch(articles, STOP_WORDS)


def get_article_ids(dataset):
    return [hit.article_id for hit in dataset]


def test_stemming_applies_to_individual_fields_but_not_catch_all_field(search):
    assert get_article_ids(search.dataset("écoles")) == ["b"]
    assert len(search.dataset("écoles", ["title", "content"])) == 3


def test_dataset_is_sorted_newest_first_with_only_requested_stored_fields(search):
    hits = list(
        search.dataset(
            "budget loi", date_field="published_at", stored_fields=["all_text"]
        )
    )
    assert get_article_ids(hits) == ["b", "a", "d"]
    assert set(hits[0].asDict()) == {
        "article_id",
        "score",
        "seq_no",
        "published_at",
        "all_text",
    }
    assert hits[2].all_text == ["Projet de loi"]


def test_dataset_converts_to_count_vectors(search):
    vectors, vocabulary = search.dataset("vaccin loi").count_vectors()
    assert rows(vectors) == [("c", 5, [3, 4], [1, 1]), ("d", 5, [0, 1, 2], [1, 1, 1])]
    assert [
        row.word for row in vocabulary.orderBy("word_index").collect()
    ] == "de loi projet vaccin école".split()


def test_field_boosts_affect_ranking(search):
    assert (
        get_article_ids(search.dataset("école", {"title": 4, "content": 1}))[0] == "a"
    )
    assert (
        get_article_ids(search.dataset("école", {"title": 1, "content": 4}))[0] == "c"
    )


def test_keyword_fields_require_exact_match(search):
    assert get_article_ids(search.dataset("Le Phare", ["source_name"])) == ["a", "d"]
    assert len(search.dataset("phare", ["source_name"])) == 0


def test_unknown_fields_are_rejected(search):
    with pytest.raises(ValueError, match="body"):
        search.dataset("x", ["body"])


def test_similarity_search_omits_seed_articles_and_applies_exclusions(search):
    assert sorted(get_article_ids(search.similar(["a"], min_doc_freq=2))) == [
        "b",
        "c",
        "d",
    ]
    assert get_article_ids(
        search.similar(["a"], min_doc_freq=2, unlike_text="école", exclude_ids=["d"])
    ) == ["b"]


def test_stored_index_scores_match_full_scan(search, tmp_path):
    indexed_search = search.build_index(str(tmp_path))
    for query in (
        lambda s: s.dataset("école budget", ["title", "all_text"]),
        lambda s: s.similar(["a"], min_doc_freq=2),
    ):
        index_scores, scan_scores = (
            {hit.article_id: hit.score for hit in query(s)}
            for s in (indexed_search, search)
        )
        assert index_scores == pytest.approx(scan_scores)


def test_empty_page_includes_totals_and_all_facet_values(search):
    page = search.page("école", sources=["Le Phare", "Écho"], page_from=10, page_size=5)
    assert rows(page.hits) == []
    assert rows(page.totals, "total", "total_pages", "page_number") == [(2, 1, 2)]
    assert rows(page.facets.drop("request_id")) == [
        ("Le Phare", 1, True),
        ("Matin", 1, False),
        ("Écho", 1, True),
    ]


def test_supports_deep_pagination(spark):
    articles = make_df(
        spark, "indexed_articles", [{"article_id": f"{i:04d}"} for i in range(1500)]
    )
    page = ArticleSearch(articles).page(page_from=1498, page_size=5)
    assert rows(page.hits, "article_id", "hit_rank", "total") == [
        ("1498", 1499, 1500),
        ("1499", 1500, 1500),
    ]


def test_facets_ignore_own_filter_and_zero_fill_empty_weeks(search):
    facets = search.facets(
        sources=["Le Phare", "Écho"], date_max=dt.datetime(2024, 3, 11)
    )
    assert rows(facets.drop("facet")) == [
        ("2024-03-04", 1, True),
        ("2024-03-11", 0, True),
        ("2024-03-18", 0, False),
        ("2024-03-25", 1, False),
        ("Le Phare", 1, True),
        ("Matin", 1, False),
    ]


def test_phrase_search_does_not_match_across_fields(search):
    assert rows(search.phrase("DE LA, ville"), "article_id", "first_position") == [
        ("a", 2),
        ("b", 5),
    ]
    assert rows(search.phrase("ville budget")) == []


def test_fuzzy_hits_with_same_date_rank_by_typos_then_proximity_then_field(spark):
    docs = [
        {"title": "projet loi", "published_at": dt.datetime(2020, 1, 1)},
        {"content": "projet loi"},
        {"title": "loi projet"},
        {"content": "projet de loi"},
        {"title": "projet", "content": "loi projat"},
        {"content": "projat loi"},
    ]
    articles = make_df(
        spark,
        "indexed_articles",
        [{"article_id": str(9 - i), **doc} for i, doc in enumerate(docs)],
    )
    ranked_df = ArticleSearch(articles).despite_typos("projet loi").ranked(k=5)
    expected = [
        (1, "9", 1, 2),
        (2, "8", 1, 0),
        (3, "7", 1, 2),
        (4, "6", 2, 0),
        (5, "5", 8, 0),
    ]
    assert (
        rows(ranked_df, "hit_rank", "article_id", "proximity", "best_field") == expected
    )


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = sorted(
        {"".join(rng.choices("aé𝐚", k=rng.randint(1, 11))) for _ in range(1500)}
    )
    queries = rng.sample(vocabulary, 60) + ["a", "éa"]
    expected = [
        (query, word, distance)
        for query in queries
        for word in vocabulary
        if (distance := brute_force.edit_distance(query, word))
        <= (len(query) >= 4) + (len(query) >= 8)
    ]
    variants_df = spelling_variants(
        spark.createDataFrame(zip(queries), "query_word string"),
        spark.createDataFrame(zip(vocabulary), "word string"),
    )
    assert rows(variants_df) == sort_rows(set(expected))


def test_light_stemming_ignores_accents_only_in_french_fields(
    articles, search, tmp_path
):
    assert rows(search.page("ecole").hits) == []
    unindexed_search = ArticleSearch(articles, STOP_WORDS, light_stems=True)
    for stemmed_search in (
        unindexed_search,
        unindexed_search.build_index(str(tmp_path)),
    ):
        assert rows(stemmed_search.page("ecole").hits, "article_id") == [
            ("a",),
            ("b",),
            ("c",),
        ]
    assert get_article_ids(
        unindexed_search.dataset("ecole", ["title", "all_text"])
    ) == ["a"]


def test_light_stem_plans_return_expected_stems_and_ranking(spark, tmp_path):
    texts = {
        "a": ("Les chanteuses", "école"),
        "b": ("Loi", "le chanteur, les écoles, l'école"),
        "c": ("Loi", None),
    }
    tables = {
        "indexed_articles": [
            {"article_id": key, "title": text[0], "content": text[1]}
            for key, text in texts.items()
        ],
        "search_requests": [
            {"request_id": 1, "query_text": "chanter"},
            {"request_id": 2, "query_text": "les"},
        ],
        "stop_words": [{"word": word} for word in ["l", "le", "les"]],
    }
    data_dir = write_warehouse(tmp_path, tables)
    expected_stems = [
        ("chanteur", "chant", 1),
        ("chanteuses", "chant", 1),
        ("loi", "loi", 2),
    ]
    expected_stems += [("école", "ecol", 2), ("écoles", "ecol", 1)]
    assert (
        rows(french_light_stems(spark, data_dir), "word", "stem", "df")
        == expected_stems
    )

    title_score = brute_force.Bm25({"a": ["chant"], "b": ["loi"], "c": ["loi"]}).scores(
        ["chant"]
    )["a"]
    content_score = brute_force.Bm25(
        {"a": ["ecol"], "b": ["chant", "ecol", "ecol"]}
    ).scores(["chant"])["b"]
    expected_hits = [
        (1, "a", 1, pytest.approx(4 * title_score)),
        (1, "b", 2, pytest.approx(content_score)),
    ]
    assert rows(light_stem_search(spark, data_dir)) == expected_hits

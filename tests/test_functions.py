import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from kiosque.functions import times
from kiosque.functions.analysis import french_analyzer
from kiosque.functions.french import light_stem, strip_inflection
from kiosque.functions.identity import site_domain, surrogate_key
from kiosque.functions.json_lines import parse_object_members
from kiosque.functions.text import count_terms, locate_terms, words
from tests import made_up


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to strings and returns a {text: result} dict."""

    def run(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn(col("text"))).collect())

    return run


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(evaluate):
    expected = {
        "2024-03-31T02:30:00Z": "2024-03-31 02:30:00",
        "2024-02-29T23:59:59Z": "2024-02-29 23:59:59",
        **dict.fromkeys(
            [None, "0000-01-01T00:00:00Z", *made_up.INVALID_TIMESTAMP_STRINGS]
        ),
    }
    assert (
        evaluate(lambda text: times.parse_utc(text).cast("string"), expected)
        == expected
    )


def test_epoch_millis_ignores_session_time_zone(evaluate):
    expected = {
        "1969-12-31T23:59:59Z": -1000,
        "2024-03-31T02:30:00Z": 1711852200000,
        None: None,
    }
    assert (
        evaluate(lambda text: times.epoch_millis(times.parse_utc(text)), expected)
        == expected
    )


def test_last_completed_window_handles_dst_transitions(evaluate):
    expected = {
        "2024-03-30T22:59:59Z": "2024-03-29 00:00:00",
        "2024-03-30T23:00:00Z": "2024-03-30 00:00:00",
        "2024-03-31T22:00:00Z": "2024-03-31 00:00:00",
        "2024-10-26T22:30:00Z": "2024-10-26 00:00:00",
        "2024-10-27T22:30:00Z": "2024-10-26 00:00:00",
    }

    def get_window_start(text):
        return times.last_completed_window(
            times.parse_utc(text), 24, "Europe/Berlin"
        ).cast("string")

    assert evaluate(get_window_start, expected) == expected


def test_window_size_must_evenly_divide_24_hours(spark):
    with pytest.raises(ValueError, match="divide"):
        times.truncate_to_window("moment", 7)


def test_site_domain_strips_all_leading_w_and_dot_characters(evaluate):
    expected = {
        "http://www.a.example/x": "a.example",
        "https://www.web.example?q=1": "eb.example",
        "http://h:8080/": "h:8080",
        "HTTP://WWW.A.EXAMPLE#top": "WWW.A.EXAMPLE",
        "http://[bad url": "[bad url",
        **dict.fromkeys(["www.a.example/x", "http://www./", "", None]),
    }
    assert evaluate(site_domain, expected) == expected


def test_site_domain_can_strip_only_www_prefix(evaluate):
    expected = {
        "https://www.web.example": "web.example",
        "https://web.example": "web.example",
    }
    assert (
        evaluate(lambda url: site_domain(url, prefix_only=True), expected) == expected
    )


def test_surrogate_key_uses_placeholder_for_nulls(evaluate):
    expected = {
        title: made_up.article_id(title, "a") for title in [None, "", "Été | x"]
    }
    assert evaluate(lambda title: surrogate_key(title, lit("a")), expected) == expected


def test_words_are_lowercase_runs_of_letters_numbers_and_underscores(evaluate):
    expected = {
        "L’École, d'ÉTÉ_2": ["l", "école", "d", "été_2"],
        "e\u0301te\u0301": ["e", "te"],
        "İstanbul <b>新闻</b>": ["istanbul", "b", "新闻", "b"],
        "?!": [],
        None: [],
    }
    assert evaluate(words, expected) == expected


def test_term_counts_and_positions_are_computed_per_row(evaluate):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "é", "ｗ", "𝐚"], k=length))
        for length in range(30)
    ]
    term_counts = evaluate(lambda text: count_terms(words(text)), texts)
    term_positions = evaluate(lambda text: locate_terms(words(text)), texts)
    for text in texts:
        counts = sorted(Counter(text.split()).items())
        assert term_counts[text] == counts
        assert term_positions[text] == [
            (w, n, [i for i, x in enumerate(text.split()) if x == w]) for w, n in counts
        ]


def test_french_analyzer_removes_elided_articles_and_stems_tokens(evaluate):
    expected = {
        "L'École et l’écoles": ["écol", "écol"],
        "doses données": ["dose", "donn"],
    }
    assert evaluate(french_analyzer(["l", "et"]), expected) == expected


def test_strip_inflection_matches_reference_implementation(evaluate):
    def strip_suffixes(word):
        if len(word) > 3 and word[-1] in "sx":
            word = word[:-1]
        while len(word) > 4 and word[-1] in "eér":
            word = word[:-1]
        return word

    suffixes = ["".join(letters) for letters in itertools.product("aeérsx", repeat=3)]
    vocabulary = [
        "s",
        "es",
        *(
            prefix + suffix
            for prefix in ["", "b", "𝐚b", "bes", "abcr"]
            for suffix in suffixes
        ),
    ]
    assert evaluate(strip_inflection, vocabulary) == {
        word: strip_suffixes(word) for word in vocabulary
    }


def test_light_stem_maps_derived_forms_to_same_stem(evaluate):
    forms_by_stem = {
        "chant": ["chanter", "chanteur", "chanteuses", "chantée"],
        "cheval": ["cheval", "chevaux"],
        "chateau": ["château", "chateaux"],
        "ecol": ["école", "ecoles"],
        "investi": ["investir", "investissant", "investissements"],
        "modifi": ["modifier", "modificateur", "modificatrice"],
        "administratif": ["administratif", "administrative", "administrativement"],
        "complet": ["complet", "complète", "complètement"],
        "actuel": ["actuel", "actualisation"],
        "profesion": ["profession", "professionnel", "professionnelles"],
        "fou": ["fou", "folles"],
        "blé": ["blé", "blés"],
        "10000": ["10000"],
    }
    expected = {word: stem for stem, forms in forms_by_stem.items() for word in forms}
    assert evaluate(light_stem, expected) == expected


def test_parse_object_members_requires_exactly_one_json_object(evaluate):
    # Cover every truncation of a synthetic line, plus a range of trailing content.
    valid_line = '{"a": [1, {"b": "]}"}], "c": null}'
    suffixes = [" ", "x", "}", "]", ",", ",{}", "{}", ',{"seal":"0"}]', "] [", "//"]
    lines = [valid_line[:length] for length in range(len(valid_line) + 1)] + [
        valid_line + s for s in suffixes
    ]
    lines += [
        "null",
        "[]",
        f"[{valid_line}]",
        '"{}"',
        '{"a": 01}',
        "{a: 1}",
        '{"a": 1,}',
    ]

    def parse_keys(line):
        try:
            value = json.loads(line)
        except ValueError:
            return None
        return list(value) if isinstance(value, dict) else None

    assert evaluate(lambda line: parse_object_members(line)["key"], lines) == {
        line: parse_keys(line) for line in lines
    }

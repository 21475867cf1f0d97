"""Synthetic test corpora: artificial languages, deliberately corrupted texts and edge-case rows."""

import random

from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "sk ør ne vik hal dag fj en".split(),
    "south": "la mi ño ra se ta bo que".split(),
    "east": "ка ло ми ст ра но ве ду".split(),
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "row key cut count counts rank label score size order number shard slot point digest place group bounds host "
    "template guess fingerprint n_words n_items kept repeats _key _shard _row _range _rank"
).split()


def prose(pick, n_words, lang="north"):
    """Generate random sentences in a synthetic language."""
    words = [
        "".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + pick.choice("   \n") for sentence in sentences).strip()


def junk(pick, n_words, lang="north"):
    """Generate low-quality text by applying a randomly chosen corruption to synthetic prose."""
    words = prose(pick, n_words, lang).split()
    return pick.choice(
        [
            " ".join(word + pick.choice("#$%&") * 3 for word in words),
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[::25] for _ in range(25)),
        ]
    )


def documents(spark, rows):
    """Create a documents DataFrame from texts (ids assigned by position) or tuples of the leading columns."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return spark.createDataFrame(
        [(*row, *[None] * (4 - len(row))) for row in tuples], DOCUMENT_SCHEMA
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    rng = random.Random(0)
    shared_text = prose(rng, 90)
    long_text = prose(rng, 60_000, "south")
    return [
        (None, shared_text, "north", "web"),
        (None, None, None, None),
        (-3, None, "north", "web"),
        (1, "", "north", ""),
        (2, " \t\r\n\x0b\x0c", None, "web"),
        (3, "12 + 30 = 42", "south", None),
        *[(4, shared_text, "north", "web")] * 3,
        (4, prose(rng, 70, "east"), "east", "books"),
        (5, f"ÀB c 🔴 \x00\n\n{shared_text}\n\n{shared_text}", "north", "books"),
        (6, long_text, "south", "books"),
        (2**62, long_text[70_000:73_000], "south", "web"),
    ]


def with_clashing_columns(df):
    extra_cols = {name: lit(f"my {name}") for name in [*CLASHING_NAMES, "dotted.name"]}
    return df.withColumns({**extra_cols, "tags": create_map(lit("a"), lit(1))})

"""French stemming as column expressions."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    translate,
    when,
)

from kiosque.functions.columns import let


class SuffixRule(NamedTuple):
    """A rule that replaces the suffix ``ending`` in words of more than ``longer_than`` characters."""

    ending: str
    longer_than: int
    replacement: str
    final: bool = True


# The suffix rules of Savoy's light stemmer ("Light stemming approaches for the French, Portuguese,
# German and Hungarian languages", 2006). Each step applies its first matching rule, and a final
# rule skips the remaining steps.
_SUFFIX_STEPS = (
    # Plurals
    (
        SuffixRule("eaux", 5, "eau", False),
        SuffixRule("aux", 5, "al", False),
        SuffixRule("x", 3, "", False),
    ),
    (SuffixRule("s", 3, "", False),),
    # Adverbs, action nouns and agent nouns
    (
        SuffixRule("issement", 9, "ir"),
        SuffixRule("issant", 8, "ir"),
        SuffixRule("ivement", 7, "if"),
        SuffixRule("ement", 6, "e"),
        SuffixRule("ficatrice", 11, "fier"),
        SuffixRule("ficateur", 10, "fier"),
        SuffixRule("catrice", 9, "quer"),
        SuffixRule("cateur", 8, "quer"),
        SuffixRule("atrice", 8, "er"),
        SuffixRule("ateur", 7, "er"),
        SuffixRule("trice", 6, "teur", False),
    ),
    # Ordinals and feminine forms
    (
        SuffixRule("ième", 5, ""),
        SuffixRule("teuse", 7, "ter"),
        SuffixRule("teur", 6, "ter"),
        SuffixRule("euse", 5, "eu"),
        SuffixRule("ère", 8, "er"),
        SuffixRule("ive", 7, "if"),
        SuffixRule("folle", 4, "fou"),
        SuffixRule("molle", 4, "mou"),
        SuffixRule("nnelle", 9, "n"),
        SuffixRule("nnel", 9, "n"),
        SuffixRule("ète", 4, "et", False),
        SuffixRule("ique", 8, "", False),
    ),
    # Abstract nouns
    (
        SuffixRule("esse", 8, "e"),
        SuffixRule("inage", 7, "in"),
        SuffixRule("ualisation", 12, "uel"),
        SuffixRule("isation", 9, ""),
        SuffixRule("isateur", 9, ""),
        SuffixRule("ation", 8, ""),
        SuffixRule("ition", 8, ""),
    ),
)

# Character mapping for accent folding in the light stemmer.
_ACCENTED = "àáâçèéêîôùû"
_UNACCENTED = "aaaceeeiouu"

# Sentinel appended by a final rule. No suffix contains it, so no later rule can match.
_STOP_MARKER = " "


def strip_inflection(word: Column) -> Column:
    """Strip plural and feminine suffixes: ``écoles`` becomes ``écol``, ``données`` becomes ``donn``.

    Removes one trailing s or x from words longer than three characters, then any trailing e, é and r, down to
    a minimum of four characters.
    """
    return regexp_extract(word, r"\A(.{3}(?=[sx]\z)|.{0,4}(?:.*[^eér](?<![sx]\z))?)", 1)


def light_stem(word: Column) -> Column:
    """Return the light stem of a lowercase word: ``chanteuses`` becomes ``chant``, ``chevaux`` becomes ``cheval``.

    This costs a few dozen comparisons, so apply it to a vocabulary rather than to every occurrence.
    """
    steps = [partial(_rewrite_suffix, rules) for rules in _SUFFIX_STEPS]
    steps += [rtrim, _normalize_spelling, _drop_final_ie, _drop_verb_ending]
    return reduce(lambda stem, step: let(stem, lambda value: step(value)), steps, word)


def _rewrite_suffix(rules: tuple[SuffixRule, ...], word: Column) -> Column:
    length = F.length(word)
    rewrites = (
        when(
            word.endswith(rule.ending) & (length > rule.longer_than),
            concat(
                left(word, length - len(rule.ending)),
                lit(rule.replacement + (_STOP_MARKER if rule.final else "")),
            ),
        )
        for rule in rules
    )
    return coalesce(*rewrites, word)


def _apply_if_long(word: Column, replacement: Column) -> Column:
    return when(F.length(word) > 4, replacement).otherwise(word)


def _normalize_spelling(word: Column) -> Column:
    return _apply_if_long(
        word,
        regexp_replace(translate(word, _ACCENTED, _UNACCENTED), r"(\p{L})(?=\1)", ""),
    )


def _drop_final_ie(word: Column) -> Column:
    return _apply_if_long(word, regexp_replace(word, r"ie\z", ""))


def _drop_verb_ending(word: Column) -> Column:
    return _apply_if_long(word, regexp_replace(word, r"e?r?\z", ""))

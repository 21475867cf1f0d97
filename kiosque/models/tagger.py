"""Named entity recognition (NER) trained on labelled documents.

Each candidate token is classified from its spelling and context using BIO tags: the beginning of
a mention of some entity type (``B``), inside a mention (``I``) or outside any mention (``O``).
Window functions are partitioned by document.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lag,
    left,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from kiosque.functions.columns import evaluate_once
from kiosque.operators.sizing import task_count
from kiosque.operators.tagging import compute_precision_recall_f1
from kiosque.sources.scratch import materialize

SPAN_COLUMNS = ["span_start", "span_end", "fact"]
MENTION_SCHEMA = "span_start int, span_end int, fact string, str_val string"

# Features are hashed into this many buckets, so the model's size does not grow with the vocabulary.
NUM_FEATURES = 1 << 15

_OUTSIDE_TAG = "O"

# Matches a word or any other single character, plus trailing whitespace.
_TOKEN_PATTERN = r"(?s)([\p{L}\p{N}\p{M}_]+|.)[\s\p{Z}]*"

# Names are capitalised but may contain up to this many consecutive other tokens, as in "Aulnay-sur-Mer".
_MAX_JOINERS = 3

# Each template combines token attributes at the given offsets from the token being classified.
_FEATURE_TEMPLATES = (
    (("word", 0), ("shape", 0)),
    (("ending", 0), ("shape", 0)),
    (("shape", -1), ("ending", 0), ("shape", 0)),
    (("word", -1), ("shape", 0)),
    (("word", -2), ("shape", -1), ("shape", 0)),
    (("ending", -1), ("shape", -1), ("shape", 0)),
    (("shape", 0), ("ending", 1), ("shape", 1)),
    (("shape", -1), ("word", 0), ("shape", 1)),
    (("shape", -1), ("shape", 0), ("shape", 1)),
    (("shape", -2), ("shape", -1), ("shape", 0), ("shape", 1), ("shape", 2)),
)


def train_tagger(documents: DataFrame, iterations: int = 10) -> PipelineModel | None:
    """Fit a tagger on documents with ``doc_id``, ``body`` and ``facts``. Return None if no token has an entity tag."""
    documents = _repartition_by_document(documents.dropna(subset=["facts"]), "doc_id")
    tagged = _extract_candidate_tokens(documents, "doc_id", "body").join(
        _character_tags(documents), ["doc_id", "start"], "left"
    )
    examples = materialize(
        tagged.select("clues", coalesce("tag", lit(_OUTSIDE_TAG)).alias("tag"))
    )
    indexer = StringIndexer(
        inputCol="tag", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    if set(indexer.labels) <= {_OUTSIDE_TAG}:
        return None
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            maxIter=iterations,
            regParam=0.001,
            rawPredictionCol="",
            probabilityCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def tag_texts(
    model: PipelineModel, documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per predicted mention, with its code-point span, entity type and text."""
    candidates = _extract_candidate_tokens(
        _repartition_by_document(documents, id_column), id_column, text_column
    )
    tokens = model.transform(candidates).select(
        *candidates.columns, evaluate_once(tag=col("predicted"))
    )

    token_window = Window.partitionBy(id_column).orderBy("token_no")
    continues_mention = col("tag").startswith("I") & lag("token_no").over(
        token_window
    ).eqNullSafe(col("token_no") - 1)
    mentions = (
        tokens.filter(col("tag") != _OUTSIDE_TAG)
        .withColumn("begins", ~continues_mention)
        .withColumn("mention_no", count_if("begins").over(token_window))
        .groupBy(id_column, "mention_no")
        .agg(
            F.min("start").alias("span_start"),
            F.max("end").alias("span_end"),
            substr(min_by("tag", "token_no"), lit(2)).alias("fact"),
            sort_array(collect_list(struct("token_no", "piece")))["piece"].alias(
                "pieces"
            ),
        )
    )
    text = left(array_join("pieces", ""), col("span_end") - col("span_start"))
    return mentions.select(id_column, *SPAN_COLUMNS, text.alias("str_val"))


def evaluate_spans(predictions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row with exact-match precision, recall and F1 for mentions in the labelled documents."""
    labelled = documents.dropna(subset=["facts"])
    ground_truth = (
        labelled.select("doc_id", inline("facts"))
        .select("doc_id", *SPAN_COLUMNS)
        .dropna()
    )
    return compute_precision_recall_f1(
        predictions.join(labelled, "doc_id", "left_semi").select(
            "doc_id", *SPAN_COLUMNS
        ),
        ground_truth,
    )


def _repartition_by_document(documents: DataFrame, id_column: str) -> DataFrame:
    """Repartition by document id up front to avoid shuffling individual tokens later."""
    return documents.repartition(task_count(documents), id_column)


def _extract_candidate_tokens(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return candidate entity tokens with offsets, features (``clues``) and text up to the next token (``piece``)."""
    tokenized = documents.select(
        id_column,
        evaluate_once(
            pieces=regexp_extract_all(text_column, lit(_TOKEN_PATTERN), 0),
            tokens=regexp_extract_all(text_column, lit(_TOKEN_PATTERN), 1),
        ),
    )
    capitalised = array_compact(
        transform("tokens", lambda token, i: when(token.rlike(r"\A\p{Lu}"), i))
    )

    def with_joiners(token_no: Column, i: Column) -> Column:
        next_capitalised = get("capitalised", i + 1)
        return sequence(
            token_no,
            when(
                next_capitalised - token_no <= _MAX_JOINERS + 1, next_capitalised - 1
            ).otherwise(token_no),
        )

    candidates = (
        tokenized.select("*", evaluate_once(capitalised=capitalised))
        .select(
            "*", evaluate_once(chosen=flatten(transform("capitalised", with_joiners)))
        )
        .select("*", posexplode("chosen").alias("choice_no", "token_no"))
    )

    token_no = col("token_no")
    prev_token_no = coalesce(get("chosen", col("choice_no") - 1), lit(0))
    attribute_columns = {
        attribute: f"property_{i}"
        for i, attribute in enumerate(sorted(set().union(*_FEATURE_TEMPLATES)))
    }
    with_attributes = candidates.select(
        id_column,
        "token_no",
        col("pieces")[token_no].alias("piece"),
        length(col("tokens")[token_no]).alias("length"),
        length(
            array_join(
                F.slice("pieces", prev_token_no + 1, token_no - prev_token_no), ""
            )
        ).alias("advance"),
        *(
            _token_feature(kind, offset).alias(name)
            for (kind, offset), name in attribute_columns.items()
        ),
    )
    cumulative_window = (
        Window.partitionBy(id_column)
        .orderBy("token_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.sum("advance").over(cumulative_window).cast("int")
    features = (
        concat_ws(
            " ", lit(str(i)), *(attribute_columns[attribute] for attribute in template)
        )
        for i, template in enumerate(_FEATURE_TEMPLATES)
    )
    return with_attributes.withColumn("start", start).select(
        id_column,
        "token_no",
        "piece",
        "start",
        (col("start") + col("length")).alias("end"),
        array(*features).alias("clues"),
    )


def _token_feature(kind: str, offset: int) -> Column:
    token = coalesce(get("tokens", col("token_no") + offset), lit(""))
    if kind == "word":
        return lower(token)
    if kind == "ending":
        return lower(right(token, lit(3)))
    return (
        when(token.rlike(r"\A\p{Ll}"), "a")
        .when(token.rlike(r"\A\p{Lu}{2}"), "AA")
        .when(token.rlike(r"\A\p{Lu}"), "Aa")
        .when(token.rlike(r"\A\p{N}"), "0")
        .otherwise(substring(token, 1, 1))
    )


def _character_tags(documents: DataFrame) -> DataFrame:
    """Map each character offset within a mention to the BIO tag for a token starting there."""
    spans = documents.select("doc_id", length("body").alias("length"), "facts").select(
        "*", inline("facts")
    )
    valid_spans = spans.filter(
        col("fact").isNotNull()
        & (col("span_start") >= 0)
        & (col("span_start") < col("span_end"))
        & (col("span_end") <= col("length"))
    )
    characters = valid_spans.withColumn(
        "start", explode(sequence("span_start", col("span_end") - 1))
    )
    tag = concat(when(col("start") == col("span_start"), "B").otherwise("I"), "fact")
    return characters.groupBy("doc_id", "start").agg(F.min(tag).alias("tag"))

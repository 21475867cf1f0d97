"""Test every operator against edge-case rows, conflicting column names and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod

from kiosque.llm.decontamination import flag_contaminated
from kiosque.llm.html_extraction import extract_main_text
from kiosque.llm.language_id import fit_language_model, identify_language
from kiosque.llm.mixing import mix_sources
from kiosque.llm.quality_classifier import fit_quality_model, score_quality
from kiosque.llm.quality_rules import COUNT_COLUMNS, judge_quality
from kiosque.llm.sharding import assign_shards
from kiosque.llm.simhash import near_copy_groups
from kiosque.llm.substring_dedup import remove_repeated_passages
from kiosque.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import (
    CLASHING_NAMES,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def classify(table):
    labels_df = table.withColumn("quality", pmod("doc_id", lit(2)))
    return score_quality(table, fit_quality_model(table, labels_df, steps=5))


def decontaminate(table):
    return flag_contaminated(
        table,
        table.filter("length(text) < 5000").withColumnRenamed("doc_id", "item_id"),
    )


def extract(table):
    return extract_main_text(
        table.withColumns({"html": col("text"), "url": col("source")})
    )


def identify(table):
    return identify_language(table, fit_language_model(table, steps=50))


# Operator name -> (callable, columns it adds).
OPERATORS = {
    "quality classifier": (classify, {"score"}),
    "mixing": (
        lambda table: mix_sources(table, {"web": 1}).report(),
        {"size", "source_size", "target", "taken"},
    ),
    "suffix dedup": (remove_repeated_bytes, {"kept_bytes", "removed_spans"}),
    "substring dedup": (
        remove_repeated_passages,
        {"n_words", "n_removed", "kept_text", "removed_spans"},
    ),
    "html extraction": (extract, {"text"}),
    "simhash": (near_copy_groups, {"fingerprint", "component_id"}),
    "decontamination": (decontaminate, {"contaminated", "n_items", "matched_tokens"}),
    "quality rules": (
        judge_quality,
        {*COUNT_COLUMNS, "base_failed", "failed_rules", "kept"},
    ),
    "sharding": (lambda table: assign_shards(table, 4), {"shard", "slot"}),
    "language id": (identify, {"lang_pred", "score", "rejected"}),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run the operators concurrently, since small Spark jobs spend most of their time waiting."""
    # Deliberately corrupted text: these bytes are not valid UTF-8.
    invalid_utf8_df = documents(spark, [(9, "")]).withColumn(
        "text", lit(b"caf\xe9 \xff").cast("string")
    )
    tables = {
        "odd": documents(spark, make_edge_case_rows())
        .union(invalid_utf8_df)
        .coalesce(2),
        "empty": documents(spark, []).coalesce(1),
    }

    def run_operator(operator, table):
        result_df = operator(with_clashing_columns(table))
        text_columns = [
            name
            for name, dtype in result_df.dtypes
            if dtype == "string" and name.endswith(("text", "html"))
        ]
        return result_df.withColumns(
            {name: make_valid_utf8(name) for name in text_columns}
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            (name, scenario): pool.submit(run_operator, operator, table)
            for name, (operator, _) in OPERATORS.items()
            for scenario, table in tables.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_populates_every_row_and_preserves_other_columns(results, name):
    result = results[name, "odd"].result()
    added_columns = OPERATORS[name][1]
    assert sorted(result["doc_id"].to_pylist(), key=repr) == sorted(
        [9, *(row[0] for row in make_edge_case_rows())], key=repr
    )
    assert (
        len(set(result.column_names)) == result.num_columns
        and "tags" in result.column_names
    )
    for column in added_columns:
        assert (
            result[column].null_count == 0
            and f"my {column}" not in result[column].to_pylist()
        )
    for column in {*CLASHING_NAMES, "dotted.name"} - added_columns:
        assert set(result[column].to_pylist()) == {f"my {column}"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    result = results[name, "empty"].result()
    assert (
        result.num_rows == 0
        and result.column_names == results[name, "odd"].result().column_names
    )

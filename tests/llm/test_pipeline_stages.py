"""Test each pipeline stage against edge-case rows and conflicting pass-through column names."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from kiosque.sources.scratch import materialize
from tests.llm.made_up import (
    CLASHING_NAMES,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

INPUT_ROW_COUNTS = Counter(make_edge_case_rows())
(QUOTED,) = (row for row in INPUT_ROW_COUNTS if row[2] == "east")


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        with_clashing_columns(documents(spark, make_edge_case_rows()).coalesce(2))
    )


@pytest.fixture(scope="module")
def results(spark, table, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("stages")
    labels = {
        "doc_id": [-3, 1, 4, 4, 5, 6, None, 3],
        "quality": [0, 0, 1, 1, 1, 1, 1, None],
    }
    pq.write_table(pa.table(labels), warehouse_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1, 2, None], "text": [QUOTED[1], "", None]}),
        warehouse_dir / "benchmark.parquet",
    )

    def run_stage(stage):
        return materialize(stage(spark, table, str(warehouse_dir))).toArrow()

    with ThreadPoolExecutor(len(STAGES)) as pool:
        return {name: pool.submit(run_stage, stage) for name, stage in STAGES}


def kept(results, stage_name):
    return Counter(
        tuple(row.values())[:4] for row in results[stage_name].result().to_pylist()
    )


def is_wordless(row):
    return not (row[1] or "").split()


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_other_columns_pass_through(table, results, name):
    result = results[name].result()
    added_columns = ["shard", "slot"] if name == "sharding" else []
    assert (
        result.column_names
        == [column for column in table.columns if column not in added_columns]
        + added_columns
    )
    for column in {*CLASHING_NAMES, "dotted.name"}.difference(added_columns):
        assert set(result[column].to_pylist()) == {f"my {column}"}


def test_quality_filter_drops_null_and_empty_texts_and_keeps_high_quality_duplicates(
    results,
):
    accepted_counts = kept(results, "quality_classifier")
    assert all(text for _, text, *_ in accepted_counts)
    assert all(
        accepted_counts[row] == count
        for row, count in INPUT_ROW_COUNTS.items()
        if row[0] in (4, 5, 6)
    )


def test_dedup_keeps_one_row_with_min_id_for_duplicate_and_blank_texts(results):
    deduped_counts, ((duplicated_row, _),) = kept(
        results, "simhash_near_dedup"
    ), INPUT_ROW_COUNTS.most_common(1)
    assert set(deduped_counts.values()) == {1} and QUOTED in deduped_counts
    assert [row for row in deduped_counts if row[1] == duplicated_row[1]] == [
        duplicated_row
    ]
    assert [row[0] for row in deduped_counts if is_wordless(row)] == [-3]


def test_decontamination_drops_contaminated_row_but_keeps_others_with_same_id(results):
    assert kept(results, "benchmark_decontamination") == INPUT_ROW_COUNTS - Counter(
        [QUOTED]
    )


def test_mixing_excludes_blank_texts_and_samples_each_row_at_most_three_times(results):
    mixed_counts = kept(results, "source_mixing")
    assert not any(map(is_wordless, mixed_counts)) and all(
        count <= 3 * INPUT_ROW_COUNTS[row] for row, count in mixed_counts.items()
    )
    assert {source for *_, source in mixed_counts} == {"books", "web", None}


def test_sharding_assigns_unique_position_to_every_row(results):
    positions = results["sharding"].result().group_by(["shard", "slot"]).aggregate([])
    assert (
        kept(results, "sharding") == INPUT_ROW_COUNTS
        and positions.num_rows == INPUT_ROW_COUNTS.total()
    )

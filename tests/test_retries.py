"""Plans that change stored data can be run again in the same folder, on the same input or on more of it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kiosque.plans import crawl, ingest, streams
from kiosque.sources.stores import Collection, Quarantine
from tests.made_up import add_parquet_file, make_edge_case_tables, write_warehouse
from tests.support import assert_matches_sql, rows, get_reference_sql

# Each plan with the table that grows between its runs.
APPEND_TABLE_BY_PLAN = {
    crawl.daily_crawl: "feed_articles",
    crawl.filtered_crawl: "feed_articles",
    ingest.crawl_to_index: "feed_articles",
    ingest.repair_missing_days: "feed_articles",
    ingest.read_landed_files: "landed_lines",
    ingest.strict_schema_check: "landed_lines",
    ingest.index_rebuild: "landed_lines",
    ingest.load_articles: "landed_articles",
    ingest.index_upsert: "landed_articles",
    ingest.ingest_then_search: "landed_articles",
    ingest.refresh_term_statistics: "landed_articles",
    ingest.hosted_index_export: "landed_articles",
    ingest.export_annotation_tasks: "landed_articles",
    streams.stream_index_upsert: "landed_articles",
}


def read_stored_data(spark, output):
    """The tables below a plan's folder, and the lines of its landed and published files."""
    collection = Collection(spark, output / "collection")
    files = [*output.glob("*/2024-*/*/part-*"), *output.glob("records/**/part-*")]
    return {
        "articles": rows(collection.articles()),
        "terms": collection.has_index() and rows(collection.index().vocabulary),
        "quarantine": rows(Quarantine(spark, output / "quarantine").read()),
        "lines": sorted(
            (str(file.parent.relative_to(output)), line)
            for file in files
            for line in file.read_bytes().splitlines()
        ),
    }


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """What each plan returns and stores after half its input and then all of it twice, and what one run stores."""

    def run(plan, folder):
        tables = make_edge_case_tables()
        arrivals = tables[APPEND_TABLE_BY_PLAN[plan]]
        data_dir = write_warehouse(
            folder, {**tables, APPEND_TABLE_BY_PLAN[plan]: arrivals[1::2]}
        )
        plan(spark, data_dir, f"{folder}/grown")
        add_parquet_file(folder, APPEND_TABLE_BY_PLAN[plan], arrivals[::2])
        plan(spark, data_dir, f"{folder}/grown")
        result = plan(spark, data_dir, f"{folder}/grown").toArrow()
        plan(spark, data_dir, f"{folder}/fresh")
        return (
            data_dir,
            result,
            read_stored_data(spark, folder / "grown"),
            read_stored_data(spark, folder / "fresh"),
        )

    with ThreadPoolExecutor(7) as pool:
        return {
            plan: pool.submit(run, plan, tmp_path_factory.mktemp(plan.__name__))
            for plan in APPEND_TABLE_BY_PLAN
        }


@pytest.mark.parametrize("plan", APPEND_TABLE_BY_PLAN)
def test_runs_on_growing_and_unchanged_input_equal_one_run(outcomes, plan):
    data_dir, result, grown, fresh = outcomes[plan].result()
    assert_matches_sql(result, data_dir, get_reference_sql(plan))
    assert grown == fresh

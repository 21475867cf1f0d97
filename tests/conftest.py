import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kiosque.session import build_session
from tests import made_up
from tests.support import collect_plan_metrics, settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose unintended dependencies on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a sample warehouse with a few thousand realistic articles."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR does not name the sample warehouses")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small warehouse of edge cases: nulls, duplicates and malformed values."""
    return made_up.write_warehouse(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a warehouse of empty tables."""
    return made_up.write_warehouse(
        tmp_path_factory.mktemp("empty"), {name: [] for name in made_up.SCHEMAS}
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: no broadcast joins, many partitions, salted keys."""
    monkeypatch.setattr("kiosque.operators.joins.ROWS_PER_SHARD", 10)
    monkeypatch.setattr("kiosque.operators.graph.ROWS_PER_SHARD", 10)
    monkeypatch.setattr("kiosque.operators.cooccurrence.TILE_SIDE", 4)
    monkeypatch.setattr("kiosque.operators.text_index.MAX_PUSHED_TERMS", 1)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def most_rows(monkeypatch):
    """Return a function for the peak plan metric (shuffled rows by default) of a result and earlier Parquet writes."""
    write_metrics = []
    original_parquet = DataFrameWriter.parquet

    def write_with_metrics(writer, path):
        write_metrics.extend(collect_plan_metrics(writer._df))
        original_parquet(writer, path)

    def get_max_metric(df, node="Exchange", metric="shuffleRecordsWritten"):
        return max(
            value
            for node_type, name, value in write_metrics + collect_plan_metrics(df)
            if node_type.endswith(node) and name == metric
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return get_max_metric

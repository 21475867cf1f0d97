"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import importlib
import importlib.util
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from kiosque.sources.paths import StoragePath


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def sort_rows(expected):
    return sorted(expected, key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df):
    """Execute a DataFrame and return its shuffle and output row metrics as (node, name, value) tuples."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes, results = [plan], []
    while nodes:
        node = nodes.pop()
        node_name = node.nodeName()
        metrics = node.metrics()
        children = node.children()
        for name in filter(
            metrics.contains,
            ("shuffleRecordsWritten", "shuffleBytesWritten", "numOutputRows"),
        ):
            results.append((node_name, name, metrics.apply(name).value()))
        if node_name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += map(children.apply, range(children.size()))
    return results


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each warehouse table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def get_reference_sql(plan):
    """Return the reference SQL for a plan, or None if it has none."""
    module = f"{plan.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), plan.__name__.upper(), None
    )


def assert_matches_sql(result, data_dir, sql):
    """Assert that an Arrow table has the same columns, types and rows as a SQL query result."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    connection.register("actual", result)
    actual_types, types = (
        [r[:2] for r in connection.sql(f"DESCRIBE {t}").fetchall()]
        for t in ("actual", "expected")
    )
    assert actual_types == types

    exact_cols = [f'"{name}"' for name, dtype in types if dtype != "DOUBLE"]
    select_list = ", ".join(
        exact_cols + [f'"{name}"' for name, dtype in types if dtype == "DOUBLE"]
    )
    actual, expected = (
        connection.sql(f"SELECT {select_list} FROM {table} ORDER BY ALL").fetchall()
        for table in ("actual", "expected")
    )
    assert [row[: len(exact_cols)] for row in actual] == [
        row[: len(exact_cols)] for row in expected
    ]
    doubles = [
        np.array([row[len(exact_cols) :] for row in table], dtype=float)
        for table in (actual, expected)
    ]
    np.testing.assert_allclose(*doubles, rtol=1e-9)


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Crash(Exception):
    """Raised to simulate a job being killed."""


def crash_after(monkeypatch, method_name, calls=1):
    """Patch a ``StoragePath`` method to raise ``Crash`` once, right after it completes ``calls`` calls."""
    original = getattr(StoragePath, method_name)
    recorded_calls = []

    def crashing_wrapper(*args):
        original(*args)
        recorded_calls.append(args)
        if len(recorded_calls) == calls:
            raise Crash

    monkeypatch.setattr(StoragePath, method_name, crashing_wrapper)

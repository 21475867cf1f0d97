"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kiosque.sources.paths import StoragePath, TemporaryFolder
from kiosque.sources.warehouse import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kiosque-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir)


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path in the shared folder. It is never cleaned up."""
    return path or str(shared_folder(spark) / f"kiosque-output-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files last until the scope or application ends.

    Like a checkpoint, this truncates lineage and survives executor loss. Parquet also gives downstream
    steps column pruning and accurate size statistics for join planning. The upstream shuffle files
    are no longer needed and are cleaned up immediately.
    """
    temp_dir = TemporaryFolder(shared_folder(df.sparkSession))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    with _shuffle_cleanup(df.sparkSession):
        materialized_df = write_table(df, str(temp_dir / "rows"))
    _folders[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).remove()


def materialized[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate materializations."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as scope:
            token = _scope.set(scope)
            try:
                df = build(*args, **kwargs)
            finally:
                _scope.reset(token)
            return materialize(df)

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries in the block. Only the thread that enabled it disables it."""
    with _settings_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _settings_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")

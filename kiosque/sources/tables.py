"""Mutable Parquet tables with atomic commits.

Each write goes to its own folder and becomes visible only once its marker exists in ``_commits``, so
an interrupted write leaves the table unchanged. Superseded folders are retained. Concurrent writers
are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from kiosque.errors import SchemaError
from kiosque.operators.ranking import keep_last_per_key
from kiosque.sources.paths import StoragePath, safe_name

# Number of batches appended since the last snapshot that triggers compaction.
COMPACT_AFTER = 200

# A snapshot supersedes all earlier commits; a merge supersedes those since the last snapshot.
_SNAPSHOT = "snapshot"
_MERGE = "merge"
_APPEND = "append"
_COMMIT_GLOB = "[0-9]*"


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return ".".join(self)


class Table:
    """A table that enforces a declared schema and supports overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._markers = self.path / "_commits"

    def exists(self) -> bool:
        return self.n_writes() > 0

    def n_writes(self) -> int:
        return self._markers.count(_COMMIT_GLOB)

    def required(self) -> Self:
        """Return this table, raising if it has no commits so that a wrong path is not read as an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        snapshot, appended = self._current()
        return self._combine(snapshot + appended)

    def replace(self, df: DataFrame, batch_id: str = "") -> None:
        """Overwrite the table with ``df``. Retries are idempotent when ``batch_id`` is given."""
        self._write(df, _SNAPSHOT, batch_id)

    def append(self, df: DataFrame, batch_id: str = "") -> None:
        """Append ``df`` to the table. Retries are idempotent when ``batch_id`` is given."""
        self._write(df, _APPEND, batch_id)

    def compact(self) -> None:
        """Rewrite the table as one snapshot."""
        self._write(self._gathered(self.read()), _SNAPSHOT)

    def compact_if_fragmented(self) -> None:
        """Merge the appended batches into one commit once there are at least ``COMPACT_AFTER`` of them.

        If they total at least a quarter of the snapshot's size, compact the whole table instead.
        """
        snapshot, appended = self._current()
        if len(appended) < COMPACT_AFTER:
            return
        if 4 * self._size(appended) >= self._size(snapshot):
            self.compact()
        else:
            self._write(self._gathered(self._combine(appended)), _MERGE)

    def unused_folders(self) -> list[StoragePath]:
        """List the folders of superseded and uncommitted writes, which can be deleted once no job uses them."""
        active_names = {
            self._folder(commit).name
            for commits in self._current()
            for commit in commits
        }
        return [
            folder
            for folder in self.path.glob("commit=*")
            if folder.name not in active_names
        ]

    def _declared(self, df: DataFrame) -> DataFrame:
        """Validate column names and types, and return ``df`` with its columns in schema order."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        mismatched = sorted(set(df.dtypes) ^ set(expected_types.items()))
        if mismatched:
            raise SchemaError(
                f"columns differ from the schema of {self.path}: {mismatched}"
            )
        return df.select(*expected_types)

    def _write(self, df: DataFrame, kind: str, batch_id: str = "") -> None:
        df = self._declared(df)
        batch_id = safe_name(batch_id)
        if batch_id and self._markers.count(f"{_COMMIT_GLOB}.{batch_id}"):
            return
        commit = _Commit(
            f"{self.n_writes():010d}", kind, uuid.uuid4().hex[:8], batch_id or "_"
        )
        self._writer(df).parquet(str(self._folder(commit)))
        (self._markers / commit.name).touch()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to control how compaction distributes rows across files."""
        return df

    def _folder(self, commit: _Commit) -> StoragePath:
        return self.path / f"commit={commit.name}"

    def _commits(self, pattern: str, skip: int = 0) -> list[_Commit]:
        return [
            _Commit(*marker.name.split("."))
            for marker in self._markers.glob(pattern, skip)
        ]

    def _size(self, commits: list[_Commit]) -> int:
        return sum(self._folder(commit).size() for commit in commits)

    def _current(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and the active incremental commits on top of it."""
        rewrites = self._commits(f"{_COMMIT_GLOB}.{{{_SNAPSHOT},{_MERGE}}}.*")
        snapshot = [commit for commit in rewrites if commit.kind == _SNAPSHOT][-1:]
        merged = [commit for commit in rewrites[-1:] if commit.kind == _MERGE]
        later_commits = self._commits(
            _COMMIT_GLOB, skip=int(rewrites[-1].number) + 1 if rewrites else 0
        )
        # Stop at any rewrite committed between the two listings; the next read will pick it up.
        return snapshot, [
            *merged,
            *takewhile(lambda commit: commit.kind == _APPEND, later_commits),
        ]

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        return self._scan(commits).drop("commit")

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit", "string")
        if not commits:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*(str(self._folder(commit)) for commit in commits))


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key and last-write-wins semantics.

    An upsert writes only the incoming rows. Reads drop superseded snapshot rows with an anti join,
    which avoids shuffling the snapshot as long as the changes are small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        snapshot, appended = self._current()
        if not appended:
            return self._combine(snapshot)
        unchanged_df = self._combine(snapshot).join(
            self._scan(appended).select(*self.keys), self.keys, "left_anti"
        )
        return self._combine(appended).unionByName(unchanged_df)

    def upsert(self, df: DataFrame, batch_id: str = "") -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self.append(df, batch_id)
        self.compact_if_fragmented()

    def newer_than_stored(self, df: DataFrame, version: str) -> DataFrame:
        """Return the rows of ``df`` whose key has no stored row with a greater ``version``.

        Only stored rows above the minimum version in ``df`` matter, so predicate pushdown can use Parquet
        statistics to skip most of the table.
        """
        minimum = df.agg(F.min(version)).first()[0]
        stored = (
            self.read()
            .filter(col(version) > lit(minimum))
            .select(*self.keys, col(version).alias("_stored"))
        )
        is_newer = col("_stored").isNull() | (col("_stored") <= col(version))
        return df.join(stored, self.keys, "left").filter(is_newer).drop("_stored")

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        df = self._scan(commits)
        return (
            keep_last_per_key(df, self.keys, ["commit"]) if len(commits) > 1 else df
        ).drop("commit")


class TotalsTable(Table):
    """Running totals by key. Each batch stores only its deltas, which are summed on read.

    Keys whose first total column sums to zero are omitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *total_columns: str,
    ):
        super().__init__(spark, path, schema)
        self.totals = total_columns

    def add(self, deltas: DataFrame, batch_id: str = "") -> None:
        """Add ``deltas``, which may be negative, to the totals."""
        self.append(deltas, batch_id)
        self.compact_if_fragmented()

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        keys = [name for name in self.schema.fieldNames() if name not in self.totals]
        totals_df = (
            self._scan(commits)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in self.totals))
        )
        return totals_df.filter(col(self.totals[0]) != 0)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``Table`` at ``path`` with ``df`` and read it back. Safe to retry."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()

"""JSON Lines datasets published for downstream consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kiosque.functions.json_lines import LOSSLESS_JSON_OPTIONS
from kiosque.sources.paths import StoragePath


class PublishedFolder:
    """A folder containing exactly one complete snapshot, so consumers can safely read every file in it.

    A new snapshot is written to the sibling ``_staging`` folder and then swapped in. Previous snapshots are
    archived under ``_replaced``.
    """

    def __init__(self, path: StoragePath, schema: StructType | str):
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._replaced = path.parent / "_replaced" / path.name

    def read(self) -> DataFrame:
        """Read the published snapshot, falling back to the previous one if a swap was interrupted."""
        folders = [self.path] if self.path.exists() else self._replaced.glob("*")[-1:]
        return (
            self.path.spark.read.schema(self.schema)
            .options(**LOSSLESS_JSON_OPTIONS)
            .json(list(map(str, folders)))
        )

    def replace(self, df: DataFrame) -> None:
        staging_dir = self.path.parent / "_staging" / uuid.uuid4().hex
        df.select(*self.schema.names).write.options(**LOSSLESS_JSON_OPTIONS).json(
            str(staging_dir)
        )
        if self.path.exists():
            self.path.move_to(self._replaced / f"{self._replaced.count('*'):010d}")
        staging_dir.move_to(self.path)

"""Settings persisted alongside the data they describe."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql.functions import lit

from kiosque.sources.paths import StoragePath
from kiosque.sources.tables import Table


class SettingsStore[T]:
    """Stores one instance of the dataclass ``kind`` as JSON in a single-row table."""

    def __init__(self, path: StoragePath, kind: type[T]):
        self._table = Table(path.spark, str(path), "settings string")
        self._kind = kind

    def exists(self) -> bool:
        return self._table.exists()

    def save(self, settings: T) -> None:
        settings_json = lit(json.dumps(asdict(settings))).alias("settings")
        self._table.replace(
            self._table.spark.range(1, numPartitions=1).select(settings_json)
        )

    def load(self) -> T:
        return self._kind(**json.loads(self._table.required().read().first().settings))

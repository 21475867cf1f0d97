"""The landing zone: JSON Lines files partitioned into ``yyyy-MM-dd/HH`` folders."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring,
    to_json,
)

from kiosque.functions.columns import ColumnOrName
from kiosque.functions.json_lines import LOSSLESS_JSON_OPTIONS
from kiosque.operators.sizing import MEGABYTE, task_count
from kiosque.schemas import FOLDER_COLUMNS, RECORD_COLUMNS
from kiosque.sources.paths import StoragePath, safe_name

_DAY_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_LANDING_FILE_PATTERN = r"/(\d{4}-\d\d-\d\d/\d\d/[^/]+)\z"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Spark pads part file numbers to five digits, and file names must sort in line order.
_MAX_FILE_NUMBER = 99_999


def record_to_json() -> Column:
    """Serialize a record's eight raw fields as a JSON line, including nulls."""
    fields = (col(column).alias(key) for key, column in RECORD_COLUMNS.items())
    return to_json(struct(*fields), LOSSLESS_JSON_OPTIONS)


def with_origin(lines: DataFrame) -> DataFrame:
    """Add ``origin``, a string that sorts by day, hour, file and line. Apply directly after reading.

    Each file block is read sequentially by a single task, so the generated IDs increase in line order.
    """
    origin = format_string(
        "%s/%015d/%019d", "file", "block_start", monotonically_increasing_id()
    )
    return lines.select(*FOLDER_COLUMNS, origin.alias("origin"), "raw_line")


class LandingZone:
    """Text files partitioned by day and hour.

    Files are written under ``_staging`` and moved into place when complete. Overwritten partitions
    are archived under ``_replaced``. Both folders are hidden from readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    def write_records(
        self, records: DataFrame, order_by: Sequence[ColumnOrName]
    ) -> None:
        """Write records sorted by ``order_by``, overwriting only the partitions they belong to."""
        self.write_lines(records.withColumn("raw_line", record_to_json()), order_by)

    def write_lines(
        self,
        lines: DataFrame,
        order_by: Sequence[ColumnOrName],
        lines_per_file: int = 0,
    ) -> None:
        """Write ``raw_line`` values sorted by ``order_by``, overwriting only the partitions they belong to."""
        run_id = uuid.uuid4().hex
        staging_dir = self.path / "_staging" / run_id
        self._stage(lines, order_by, staging_dir, lines_per_file)
        for staged_path, partition in self._staged_folders(staging_dir):
            target = self.path / partition
            archive_dir = self.path / "_replaced" / partition
            if target.exists() or archive_dir.exists():
                _move_as_latest(staged_path, staged_path)
            if target.exists():
                target.move_to(archive_dir / run_id)
            staged_path.move_to(target)

    def append_records(
        self, records: DataFrame, order_by: Sequence[ColumnOrName], batch_id: str
    ) -> None:
        """Append records to their partitions. Retrying a fully staged batch only moves its remaining files."""
        batch_dir = self.path / "_staging" / safe_name(batch_id)
        staged_markers = batch_dir.glob("*/_STAGED")
        staging_dir = (
            staged_markers[0].parent if staged_markers else batch_dir / uuid.uuid4().hex
        )
        if not staged_markers:
            self._stage(
                records.withColumn("raw_line", record_to_json()), order_by, staging_dir
            )
            (staging_dir / "_STAGED").touch()
        for staged_path, partition in self._staged_folders(staging_dir):
            target = self.path / partition
            if target.exists():
                _move_as_latest(staged_path, target)
            else:
                staged_path.move_to(target)

    def read_lines(
        self, days: Iterable[dt.date] | None = None, hour: int | None = None
    ) -> DataFrame:
        """Read lines, optionally pruning partitions by ``days`` and ``hour`` before listing their files.

        Columns: ``landing_day``, ``landing_hour``, ``origin`` and ``raw_line``.
        """
        if not self.path.exists():
            raise FileNotFoundError(f"there is no landing folder at {self.path}")
        if days is None and hour is None:
            folders = [self.path]
        else:
            hour_suffix = "" if hour is None else f"/{hour:02d}"
            day_globs = (
                [_DAY_GLOB]
                if days is None
                else sorted({day.isoformat() for day in days})
            )
            folders = [
                folder
                for day in day_globs
                for folder in self.path.glob(day + hour_suffix)
            ]
        raw_df = self.spark.read.options(**_TEXT_OPTIONS).text(
            [str(folder) for folder in folders]
        )
        return with_origin(_with_folder_columns(raw_df))

    def stream_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream lines from new landing files. Callers must apply ``with_origin`` to each micro-batch."""
        self.path.make_folder()
        reader = self.spark.readStream.options(**_TEXT_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _with_folder_columns(reader.text(str(self.path)))

    def _stage(
        self,
        lines: DataFrame,
        order_by: Sequence[ColumnOrName],
        staging_dir: StoragePath,
        lines_per_file: int = 0,
    ) -> None:
        """Stage sorted lines, using range partitioning to spread a high-volume hour across tasks and files."""
        sort_keys = [*FOLDER_COLUMNS, *order_by]
        partitioned_df = lines.repartitionByRange(
            min(task_count(lines, 32 * MEGABYTE), _MAX_FILE_NUMBER), *sort_keys
        )
        writer = (
            partitioned_df.sortWithinPartitions(*sort_keys)
            .select(*FOLDER_COLUMNS, "raw_line")
            .write
        )
        writer.partitionBy(*FOLDER_COLUMNS).option(
            "maxRecordsPerFile", lines_per_file
        ).text(str(staging_dir))

    @staticmethod
    def _staged_folders(staging_dir: StoragePath) -> Iterable[tuple[StoragePath, str]]:
        for staged_path in staging_dir.glob("landing_day=*/landing_hour=*"):
            day, hour = (
                folder.name.partition("=")[2]
                for folder in (staged_path.parent, staged_path)
            )
            yield staged_path, f"{day}/{int(hour):02d}"


def _move_as_latest(source: StoragePath, target: StoragePath) -> None:
    """Move part files to timestamped names that sort after earlier files, so their lines are treated as newer."""
    timestamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    for file in source.glob("part-*"):
        file.move_to(target / file.name.replace("part-", f"part-at{timestamp}-", 1))


def _with_folder_columns(raw_df: DataFrame) -> DataFrame:
    relative_path = regexp_extract("_metadata.file_path", _LANDING_FILE_PATTERN, 1)
    return raw_df.filter(relative_path != "").select(
        substring(relative_path, 1, 10).try_cast("date").alias("landing_day"),
        substring(relative_path, 12, 2).try_cast("int").alias("landing_hour"),
        relative_path.alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("raw_line"),
    )

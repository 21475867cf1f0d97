"""Plain Parquet tables. A warehouse is a folder that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosque.operators.sizing import repartition_if_small

MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if small so text analysis (far costlier than the scan) uses every core."""
    return repartition_if_small(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a warehouse table as a stream, picking up files as they are added."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the stop words to the driver, since analyzers embed them in their column expressions."""
    rows = (
        read_table(spark, data_dir, "stop_words")
        .select("word")
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
    return sorted({row.word for row in rows})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. An existing path is never overwritten."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

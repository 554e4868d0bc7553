"""Idempotent changelog tables written from ``foreachBatch``.

Each micro-batch writes its rows into its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a restart replaces its own earlier
attempt instead of adding to it. Readers resolve the current row per key from
the log; the upsert rules used here are monotone (a later winner always wins
over an earlier one), so resolving takes the greatest version per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.raw import raw_schema, table_path
from ..sources.sinks import path_exists

BATCH_COLUMN = "batch"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>`` (replacing a previous attempt)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a changelog (with their batch id); empty when nothing was written yet."""
    full = StructType(schema.fields).add(BATCH_COLUMN, "long")
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def stream_path(root: str, name: str) -> str:
    """Path a file stream reads a raw table from: the folder itself, or a glob
    matching a single-file table (a file stream source needs a folder or a pattern)."""
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return path + "*"
    return path


def raw_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """A streaming read of one raw table with its declared schema."""
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def latest_batch_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch per key (NULL keys form their own group).

    Each key has at most one row per batch, so a key's group is bounded by
    the number of batches that touched it.
    """
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest) \
        .where(F.col(BATCH_COLUMN) == F.col("_newest")).drop("_newest", BATCH_COLUMN)

"""Writing tables: full-refresh Parquet writes and build publication markers."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_MARKER = "_PUBLISHED"


def full_refresh(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with the rows of ``df`` (Parquet).

    Rerunning with the same input gives the same rows. Most of the data are random ids,
    which zstd stores in about half the space that Parquet's usual snappy takes.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back from the files.

    The read uses the written schema, so an empty table (which leaves no data
    files) reads back as an empty DataFrame instead of failing.
    """
    full_refresh(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_tables_concurrently(parts: dict[str, DataFrame], root: str,
                              parallelism: int = 8) -> dict[str, DataFrame]:
    """Write each DataFrame to ``root/<name>`` with several Spark jobs at a time and
    return them read back.

    Used for many small, independent results (one profile row per table): run
    as one union they would wait on each other stage by stage.
    """
    def run(name: str):
        return name, write_table(parts[name], f"{root.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(run, list(parts)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def mark_published(spark: SparkSession, build_path: str) -> None:
    """Publish a finished build by creating its marker file (a single atomic create)."""
    fs, hpath, jvm = _fs(spark, build_path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, PUBLISHED_MARKER), True).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def latest_published(spark: SparkSession, builds_root: str) -> str | None:
    """The newest build folder under ``builds_root`` that carries the published marker.

    Build folder names sort by creation time, so readers always see the last
    build that passed its checks, never one still being written.
    """
    fs, hpath, jvm = _fs(spark, builds_root)
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
                   reverse=True)
    for name in names:
        marker = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(hpath, name),
                                                PUBLISHED_MARKER)
        if fs.exists(marker):
            return f"{builds_root.rstrip('/')}/{name}"
    return None

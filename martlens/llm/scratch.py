"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.sinks import write_table

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Other session settings for the length of a block."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it read back.

    The written table survives lost executors and cuts the lineage. The shuffle
    files of the write are dropped when it ends, since nothing reads them again.
    """
    spark = df.sparkSession
    with settings(spark, {_CLEANUP: "true"}):
        return write_table(df, scratch_path(spark, name))

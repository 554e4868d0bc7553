"""Keep one row per key: the first row of each key in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first in ``order`` (SQL ``DISTINCT ON``).

    Written as ``row_number() = 1`` so that Spark plans a partial group limit
    before the shuffle: each map task forwards at most one row per key, so a
    key holding a large share of the rows does not overload one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

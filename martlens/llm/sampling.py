"""Samples that stay the same for the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_hashed(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """``rows`` rows of ``df``, or all if there are fewer: those whose ids hash lowest.

    Only hashes are ranked, so wide rows outside the sample are never moved.
    """
    hashed = F.xxhash64(id_col)
    last = df.select(hashed.alias("hash")).orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    return df.where(hashed <= F.lit(last)).limit(rows)

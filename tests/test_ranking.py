"""Distributed tiles and keys equal what a single ordered window gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlens.operators.ranking import dense_keys, source_row_ids, tile_of, with_ntile, with_row_number


@pytest.mark.parametrize("n", [1, 3, 7, 10_003])
def test_ntile_matches_window_ntile(spark, n):
    rng = random.Random(n)
    # Many ties and some NULLs in the metric; the id breaks ties.
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 5, 5])) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, metric int").repartition(5)
    order = [F.col("metric").asc_nulls_last(), F.col("id").asc()]
    ours = with_ntile(df, order, 5, "tile")
    native = df.withColumn("tile", F.ntile(5).over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(native.collect())


def test_tile_sizes_differ_by_at_most_one(spark):
    df = spark.range(0, 23).select(F.col("id"), F.lit(23).alias("n"))
    tiles = df.select(tile_of(F.col("id"), F.col("n"), 5).alias("t")).groupBy("t").count()
    sizes = sorted((r["t"], r["count"]) for r in tiles.collect())
    assert sizes == [(1, 5), (2, 5), (3, 5), (4, 4), (5, 4)]


def test_row_number_is_global_order(spark):
    df = spark.createDataFrame([(c,) for c in "dbeacfg"], "c string").repartition(3)
    out = with_row_number(df, [F.col("c").asc()], "rn").orderBy("rn").collect()
    assert [(r["rn"], r["c"]) for r in out] == list(enumerate("abcdefg", start=1))


def test_dense_keys_are_dense_reproducible_and_spread_copies(spark):
    # 400 rows, of which 300 are exact copies of one row.
    rows = [(1, "hot")] * 300 + [(i, f"v{i % 7}") for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(4)
    tagged = source_row_ids(df, "_row")
    first = dense_keys(tagged, "k", ["_row"])
    keys = sorted(r["k"] for r in first.collect())
    assert keys == list(range(1, 401))
    again = dense_keys(tagged, "k", ["_row"])
    assert sorted(first.collect()) == sorted(again.collect())
    per_part = (tagged.repartition(8, "_row")
                .groupBy(F.spark_partition_id().alias("p")).count().collect())
    assert max(r["count"] for r in per_part) < 300


def test_dense_keys_lose_no_rows_when_partitions_merge(spark):
    # Wide text columns make adaptive execution merge the full rows' partitions
    # differently from those of a narrow counting query.
    n = 100_000
    df = spark.range(n).select(
        F.col("id").alias("a"),
        *[F.repeat(F.sha2(F.concat_ws("-", F.lit(k), "id"), 512), 3).alias(f"t{k}") for k in range(4)])
    keyed = dense_keys(source_row_ids(df, "_row"), "k", ["_row"])
    row = keyed.agg(F.count("*").alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi"),
                    F.countDistinct("k").alias("d"), F.countDistinct("a").alias("a")).first()
    assert tuple(row) == (n, 1, n, n, n)

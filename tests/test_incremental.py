"""An updated warehouse equals one built from scratch, and a second update changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlens.plans.incremental import KEYS, NATURAL_IDS, _touched_orders, load_export
from martlens.plans.warehouse import FACT_DIMENSIONS, TABLES, open_published, warehouse_for
from martlens.sources.raw import RAW_TABLES, read_raw
from martlens.sources.staging import Staging


def _content(wh, name):
    df = wh[name]
    for dim in FACT_DIMENSIONS.get(name, ()):
        df = df.join(wh[dim].select(KEYS[dim], NATURAL_IDS[dim]), KEYS[dim]).drop(KEYS[dim])
    return df.drop(KEYS.get(name, ""))


def test_update_equals_a_build_from_scratch(spark, odd, workdir):
    # An earlier export, made up from this one: fewer orders and reviews, other sellers and products.
    for name in RAW_TABLES:
        df = read_raw(spark, odd, name)
        if name in ("raw_orders", "raw_reviews"):
            df = df.where(F.crc32(F.col("order_id").cast("binary")) % 5 > 0)
        if name == "raw_sellers":
            df = df.withColumn("seller_city", F.when(F.col("seller_id") > "8", "elsewhere").otherwise(F.col("seller_city")))
        if name == "raw_products":
            df = df.where("product_id > '2'")
        df.write.parquet(f"{workdir}/earlier/{name}.parquet")
    builds = f"{workdir}/builds"
    first = {r["table_name"]: r for r in load_export(spark, f"{workdir}/earlier", builds).collect()}
    second = {r["table_name"]: r for r in load_export(spark, odd, builds).collect()}
    updated, fresh = open_published(spark, builds), warehouse_for(spark, odd)
    assert set(second) == set(TABLES)
    for name in TABLES:
        a, b = _content(updated, name), _content(fresh, name)
        assert not a.exceptAll(b).count() and not b.exceptAll(a).count(), name
        row = second[name]
        assert row["rows_before"] == first[name]["rows_after"]
        assert row["rows_after"] == row["rows_before"] + row["rows_added"] - row["rows_removed"] == b.count(), name
    assert second["dim_seller"]["rows_removed"] > 0 and second["dim_customer"]["rows_added"] == 0
    again = load_export(spark, odd, builds).collect()
    assert all(r["rows_added"] == r["rows_removed"] == 0 for r in again)


def test_unchanged_orders_are_left_alone(spark):
    def staged(orders, reviews):
        rows = {"raw_orders": (orders, "order_id string, customer_id string, order_status string"),
                "raw_order_items": ([("a", "p", "s")], "order_id string, product_id string, seller_id string"),
                "raw_payments": ([("a", 1)], "order_id string, payment_sequential int"),
                "raw_reviews": (reviews, "order_id string, review_id string, review_score int, review_creation_date string")}
        return Staging({name: spark.createDataFrame(*own) for name, own in rows.items()})

    # Made-up orders: "b" loses one of two copies, in "c" a text moves to another column, "d" gets a review.
    before = staged([("a", "x", "y"), ("b", "x", "y"), ("b", "x", "y"), ("c", "x", None), ("d", "x", "y")], [])
    after = staged([("d", "x", "y"), ("c", None, "x"), ("b", "x", "y"), ("a", "x", "y")], [("d", "r", 5, None)])
    none = {dim: spark.createDataFrame([], f"{NATURAL_IDS[dim]} string") for dim in ("dim_customer", "dim_product", "dim_seller")}

    touched = _touched_orders(before, after, none)
    ids = spark.createDataFrame([(i,) for i in "abcd"], "order_id string")
    found = ids.join(touched, F.hash("order_id") == touched["mark"], "left_semi")
    assert sorted(r[0] for r in found.collect()) == ["b", "c", "d"]
    # Whole rows and long ids stay where they are.
    shuffled = [line for line in touched._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(" in line]
    assert shuffled and not any("order_id" in line for line in shuffled)

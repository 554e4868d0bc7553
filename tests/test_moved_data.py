"""How much is shuffled: packed ids, summaries computed once, and repeated rows found in place."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlens import jobs
from martlens.functions.exprs import packed_id, unpacked_id
from martlens.operators.quality import table_profile
from martlens.plans import customers, facts, nearest, revenue
from martlens.plans.warehouse import warehouse_for

# Ids made up for the test: hexadecimal, nearly so, and any other text.
IDS = ["0a" * 16, "0b" * 16, "0A" * 16, "abc", "ab", "ab\n", "", "\0", "\1ab", "São", "0a0a", None]


def test_packed_ids_are_shorter_and_come_back(spark):
    rows = spark.createDataFrame([(i,) for i in IDS], "id string").select("id", packed_id(F.col("id")).alias("packed"))
    got = rows.select("id", unpacked_id(F.col("packed")).alias("back"), "packed").collect()
    assert [r["back"] for r in got] == IDS
    assert len({r["packed"] for r in got}) == len(IDS) and len(got[0]["packed"]) == 17


def test_profile_shuffles_no_whole_rows_to_find_repeats(spark):
    rows = spark.range(3_000_000).select("id", F.lit("a text").alias("text"))
    assert "SortMergeJoin" not in table_profile(rows, "t")._jdf.queryExecution().executedPlan().toString()
    assert table_profile(rows.limit(10).union(rows.limit(10)), "t").first()["duplicate_rows"] == 10


def test_summaries_are_computed_once_per_build(spark, tiny):
    wh = warehouse_for(spark, tiny)
    for facts_of in (revenue.monthly_facts, customers.customer_ltv):
        assert facts_of(wh) is facts_of(wh)


def test_customers_and_facts_are_joined_by_packed_ids(spark, tiny, monkeypatch):
    seen = []
    scored = customers.customer_orders
    monkeypatch.setattr(customers, "customer_orders", lambda items, *a, **b: seen.append(dict(items.dtypes)) or scored(items, *a, **b))
    wh = warehouse_for(spark, tiny)
    customers._rfm_scores(wh, customers.AS_OF)
    assert seen[0]["customer_unique_id"] == seen[0]["order_id"] == "binary"
    latest = facts.latest_review
    monkeypatch.setattr(facts, "latest_review", lambda reviews: seen.append(dict(reviews.dtypes)) or latest(reviews))
    s = wh.tables.staging
    facts.fact_orders(s["raw_order_items"], s["raw_orders"], s["raw_reviews"], wh.dim_customer, wh.dim_product, wh.dim_seller,
                      wh.dim_order_status)
    assert seen[-1]["order_id"] == "binary"


def test_sellers_of_one_place_travel_together(spark, tiny, monkeypatch):
    written = {}
    write = nearest.write_table

    def kept(df, path):
        written[path.rsplit("/", 1)[1].rsplit("-", 1)[0]] = out = write(df, path)
        return out

    monkeypatch.setattr(nearest, "write_table", kept)
    jobs.nearest_sellers(spark, tiny)
    offers = written["seller-offers"]
    assert offers.count() == offers.select("category", "zip").distinct().count() > 0

"""Hand-computed cases on small made-up raw tables (see tests/rawdata.py)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martlens import jobs
from martlens.plans.customers import customer_orders

from .rawdata import customer, item, order, payment, product, review, seller, write_raw


def _root(workdir, name):
    return os.path.join(workdir, name)


def test_delivery_measures_late_and_delay(spark, workdir):
    root = write_raw(spark, _root(workdir, "w10"), {
        "raw_orders": [
            order("o1", "c1", purchase="2017-01-01 00:00:00", delivered="2017-01-10 10:00:00",
                  estimated="2017-01-10 00:00:00"),
            order("o2", "c2", purchase="2017-01-01 00:00:00", delivered="2017-01-08 12:00:00",
                  estimated="2017-01-10 00:00:00"),
            order("o3", "c3", delivered=""),
        ]})
    got = {r["order_id"]: r for r in jobs.delivery_measures(spark, root).collect()}
    assert got["o1"]["is_late_delivery"] is True and got["o1"]["delivery_delay_days"] == 0
    assert got["o2"]["is_late_delivery"] is False and got["o2"]["delivery_delay_days"] == -1
    o3 = got["o3"]
    assert (o3["delivery_date_key"], o3["delivery_days_actual"], o3["delivery_delay_days"],
            o3["is_late_delivery"]) == (None, None, None, None)


def test_latest_review_prefers_undated(spark, workdir):
    root = write_raw(spark, _root(workdir, "w9"), {
        "raw_reviews": [review("r1", "o1", 5, "2017-02-01 00:00:00"), review("r2", "o1", 2, None),
                        review("r3", "o2", 4), review("r0", "o2", 3)]})
    got = dict((r["order_id"], r["review_score"]) for r in jobs.latest_review(spark, root).collect())
    assert got == {"o1": 2, "o2": 3}


def _shop(spark, root, orders, items, customers=None, payments=None, reviews=None, products=None):
    custs = customers or [customer(o[1], "person-" + o[1]) for o in orders]
    prods = products or [product("p1"), product("p2", "cat_b"), product("p3", "cat_c"), product("p4", None)]
    return write_raw(spark, root, {
        "raw_orders": orders, "raw_order_items": items, "raw_customers": custs,
        "raw_products": prods, "raw_sellers": [seller("s1"), seller("s2")],
        "raw_payments": payments or [], "raw_reviews": reviews or [],
        "raw_geolocation": [("01000", None, None, "city", "SP")],
    })


def test_fact_drops_unknown_product_keeps_missing_review(spark, workdir):
    root = _shop(spark, _root(workdir, "w11"),
                 [order("o1", "c1"), order("o2", "c2")],
                 [item("o1", 1, product="p1"), item("o2", 1, product="nope")])
    rows = jobs.fact_orders(spark, root).collect()
    assert [(r["order_id"], r["review_score"]) for r in rows] == [("o1", None)]


def test_customer_ltv_examples(spark, workdir):
    root = _shop(spark, _root(workdir, "a3"),
                 [order("o1", "c1", purchase="2017-01-01 00:00:00"),
                  order("o2", "c2", purchase="2017-03-15 00:00:00"),
                  order("o3", "c3", purchase="2017-01-01 08:00:00"),
                  order("o4", "c4", purchase="2017-01-01 10:00:00")],
                 [item("o1", 1, price="90.00", freight="10.00"), item("o2", 1, price="190.00", freight="10.00"),
                  item("o3", 1, price="90.00", freight="10.00"), item("o4", 1, price="190.00", freight="10.00")],
                 customers=[customer("c1", "ann"), customer("c2", "ann"),
                            customer("c3", "bob"), customer("c4", "bob")])
    got = {r["customer_unique_id"]: r for r in jobs.customer_ltv(spark, root).collect()}
    assert got["ann"]["customer_lifespan_days"] == 73
    assert got["ann"]["purchase_frequency_annual"] == 10.01
    assert got["ann"]["estimated_clv_2yr"] == 3002.05
    assert got["bob"]["purchase_frequency_annual"] == 2.0
    assert got["bob"]["estimated_clv_2yr"] == 150.0


def test_lifetime_value_without_a_purchase_time(spark, workdir):
    root = _shop(spark, _root(workdir, "a3-undated"), [order("o1", "c1", purchase=None), order("o2", "c2", purchase=None)],
                 [item("o1", 1, price="90.00", freight="10.00"), item("o2", 1, price="190.00", freight="10.00")],
                 customers=[customer("c1", "ann"), customer("c2", "ann")])
    ann = jobs.customer_ltv(spark, root).first()
    assert ann["customer_lifespan_days"] is None
    assert (ann["purchase_frequency_annual"], ann["estimated_clv_2yr"]) == (2.0, 150.0)


def test_market_basket_example(spark, workdir):
    orders, items = [], []
    for i in range(10):
        orders.append(order(f"ab{i}", f"cab{i}"))
        items += [item(f"ab{i}", 1, "p1"), item(f"ab{i}", 2, "p1"), item(f"ab{i}", 3, "p2")]
    for i in range(9):
        orders.append(order(f"ac{i}", f"cac{i}"))
        items += [item(f"ac{i}", 1, "p1"), item(f"ac{i}", 2, "p3")]
    orders += [order("a", "ca"), order("n", "cn")]
    items += [item("a", 1, "p1"), item("n", 1, "p4")]
    root = _shop(spark, _root(workdir, "a4"), orders, items)
    rows = [tuple(r) for r in jobs.market_basket(spark, root).collect()]
    assert rows == [("a", "b", 10, 50.0)]


def test_pareto_examples(spark, workdir):
    orders = [order("o1", "c1"), order("o2", "c2"), order("o3", "c3")]

    def run(name, prices):
        items = [item(f"o{i + 1}", 1, f"p{i + 1}", price=p, freight="0.00") for i, p in enumerate(prices)]
        root = _shop(spark, _root(workdir, name), orders, items)
        analysis = jobs.pareto_analysis(spark, root).orderBy("rank_position").collect()
        curve = jobs.pareto_curve(spark, root).orderBy("rank").collect()
        return analysis, curve

    analysis, _ = run("a5a", ["50.00", "30.00", "20.00"])
    assert [r["pareto_classification"] for r in analysis] == ["Star (Top 80%)", "Star (Top 80%)", "Long Tail"]
    analysis, curve = run("a5b", ["60.00", "20.00", "20.00"])
    assert [r["cumulative_revenue"] for r in analysis] == [60.0, 100.0, 100.0]
    assert [r["cumulative_pct"] for r in curve] == [60.0, 80.0, 100.0]


def test_revenue_trends_lag_counts_rows(spark, workdir):
    root = _shop(spark, _root(workdir, "a8"),
                 [order("o1", "c1", purchase="2017-01-05 00:00:00"),
                  order("o2", "c2", purchase="2017-03-05 00:00:00")],
                 [item("o1", 1, price="90.00", freight="10.00"), item("o2", 1, price="140.00", freight="10.00")])
    rows = jobs.revenue_trends(spark, root).orderBy("month").collect()
    march = rows[-1]
    assert march["month"] == 3 and march["mom_growth_pct"] == 50.0 and march["ytd_revenue"] == 250.0
    from martlens.plans.revenue import revenue_trends
    from martlens.plans.warehouse import warehouse_for
    aligned = revenue_trends(warehouse_for(spark, root), calendar_aligned=True).orderBy("month").collect()
    assert aligned[-1]["prev_month_revenue"] is None and aligned[-1]["mom_growth_pct"] is None


def test_payment_median_and_all_statuses(spark, workdir):
    root = _shop(spark, _root(workdir, "a9"),
                 [order("o1", "c1"), order("o2", "c2", status="canceled", delivered=None)],
                 [item("o1", 1)],
                 payments=[payment("o1", 1, "boleto", 1, "1.01"), payment("o2", 1, "boleto", 1, "2.02")])
    row = jobs.payment_analysis(spark, root).collect()[0]
    assert row["transaction_count"] == 2 and row["median_payment_value"] == 1.515


def test_delivery_buckets(spark, workdir):
    spans = {"o5": "2017-01-06", "o6": "2017-01-07", "o20": "2017-01-21", "o21": "2017-01-22"}
    orders = [order(o, "c" + o, purchase="2017-01-01 00:00:00", delivered=d + " 00:00:00",
                    estimated="2017-02-01 00:00:00") for o, d in spans.items()]
    root = _shop(spark, _root(workdir, "e11"), orders, [item(o, 1) for o in spans])
    got = [(r["delivery_bucket"], r["orders"], r["bucket_order"])
           for r in jobs.delivery_speed_reviews(spark, root).orderBy("bucket_order").collect()]
    assert got == [("0-5 days", 1, 1), ("6-10 days", 1, 2), ("11-20 days", 1, 3), ("20+ days", 1, 4)]


def test_unique_customers_sum_months(spark, workdir):
    root = _shop(spark, _root(workdir, "m1"),
                 [order("o1", "c1", purchase="2017-01-05 00:00:00"),
                  order("o2", "c2", purchase="2017-02-05 00:00:00")],
                 [item("o1", 1), item("o2", 1)],
                 customers=[customer("c1", "ann"), customer("c2", "ann")])
    assert jobs.executive_measures(spark, root).collect()[0]["unique_customers"] == 2


def test_frequency_tiles_follow_key_order(spark, workdir):
    orders = [order(f"o{i}", f"c{i}") for i in range(7)]
    root = _shop(spark, _root(workdir, "a1"), orders, [item(f"o{i}", 1) for i in range(7)],
                 customers=[customer(f"c{i}", f"person{i}") for i in range(7)])
    rows = jobs.rfm_segmentation(spark, root).orderBy("customer_unique_id").collect()
    assert [r["f_score"] for r in rows] == [1, 1, 2, 2, 3, 4, 5]


def test_cohort_example(spark, workdir):
    orders = [order("j1", "c1", purchase="2017-01-03 00:00:00"),
              order("j2", "c2", purchase="2017-01-04 00:00:00"),
              order("j3", "c3", purchase="2017-01-05 00:00:00"),
              order("m1", "c4", purchase="2017-03-05 00:00:00")]
    root = _shop(spark, _root(workdir, "a2"), orders, [item(o[0], 1) for o in orders],
                 customers=[customer("c1", "ann"), customer("c2", "bob"), customer("c3", "cy"),
                            customer("c4", "ann")])
    got = [(r["month_number"], r["retention_rate_pct"]) for r in
           jobs.cohort_retention(spark, root).orderBy("month_number").collect()]
    assert got == [(0, 100.0), (2, 33.33)]


def test_seller_on_time_can_be_negative_and_minimum_orders(spark, workdir):
    orders = [order(f"o{i}", f"c{i}", delivered="2017-02-01 00:00:00", estimated="2017-01-20 00:00:00")
              for i in range(5)]
    orders += [order(f"q{i}", f"d{i}") for i in range(4)]
    items = [item(f"o{i}", n, seller="s1") for i in range(5) for n in (1, 2)]
    items += [item(f"q{i}", 1, seller="s2") for i in range(4)]
    root = _shop(spark, _root(workdir, "a7"), orders, items)
    rows = jobs.seller_scorecard(spark, root).collect()
    assert [(r["seller_id"], r["on_time_delivery_pct"]) for r in rows] == [("s1", -100.0)]


def test_shipping_ratios(spark, workdir):
    root = _shop(spark, _root(workdir, "a6"), [order("o1", "c1"), order("o2", "c2")],
                 [item("o1", 1, price="100.00", freight="10.00"), item("o2", 1, price="0.00", freight="5.00")])
    assert jobs.logistics_performance(spark, root).collect()[0]["shipping_cost_ratio_pct"] == 10.0
    assert jobs.executive_summary(spark, root).collect()[0]["shipping_cost_ratio"] == 13.04


def test_segment_slice_adds_up(spark, odd):
    from martlens.plans import customers, measures
    from martlens.plans.warehouse import warehouse_for
    wh = warehouse_for(spark, odd)
    segs = customers.customer_segments(customers.rfm_segmentation(wh, exact=True))
    groups = ["High Value", "Growth", "At Risk", "Low Priority"]
    total = 0.0
    for g in groups:
        rows = measures.sliced_measures_by_segment(wh, segs, [g]).collect()
        total += sum(r["total_orders"] for r in rows)
    everyone = measures.sliced_measures_by_segment(wh, segs, groups).collect()
    assert total >= sum(r["total_orders"] for r in everyone) > 0
    whole = jobs.sliced_measures(spark, odd).collect()
    assert [r["total_revenue"] for r in everyone] == [r["total_revenue"] for r in whole]


def test_added_queries_agree_with_their_bases(spark, odd):
    trends = {(r["year"], r["month"]): r for r in jobs.revenue_trends(spark, odd).collect()}
    aligned = jobs.revenue_trends_calendar(spark, odd).collect()
    for r in aligned:
        assert r["total_revenue"] == trends[(r["year"], r["month"])]["total_revenue"]
    # With no month missing from the series, calendar and row lags agree.
    assert [r["prev_month_revenue"] for r in aligned] == \
        [trends[(r["year"], r["month"])]["prev_month_revenue"] for r in aligned]
    per_group = jobs.segment_sliced_measures(spark, odd).collect()
    whole = {r["year"]: r for r in jobs.sliced_measures(spark, odd).collect()}
    for year, row in whole.items():
        total = sum(r["total_revenue"] for r in per_group if r["year"] == year)
        assert abs(total - row["total_revenue"]) < 1e-6
    rows = {r["metric"]: r["value"] for r in jobs.sales_overview_rows(spark, odd).collect()}
    assert rows["total_orders"] == jobs.sales_overview(spark, odd).first()["total_orders"]


def test_measure_filters_and_grouping(spark, odd):
    import pytest
    from martlens.plans import measures, revenue
    from martlens.plans.warehouse import warehouse_for
    wh = warehouse_for(spark, odd)
    summary = revenue.executive_summary(wh, exact=True)
    per_year = {r["year"]: r for r in measures.executive_measures(summary, by=["year"]).collect()}
    one = measures.executive_measures(summary, filters={"year": [2017]}).collect()[0]
    assert one["total_revenue"] == per_year[2017]["total_revenue"]
    with pytest.raises(ValueError):
        measures.executive_measures(summary, filters={"segment_group": ["Growth"]})
    trends = revenue.monthly_trends(wh, exact=True)
    total = measures.ytd_revenue(trends, by=()).collect()[0]["ytd_revenue"]
    assert abs(total - sum(r["ytd_revenue"] for r in measures.ytd_revenue(trends).collect())) < 1e-6


def test_customers_are_not_joined_with_themselves(spark):
    items = spark.createDataFrame(
        [("ann", "o1", "toys", 5), ("ann", "o1", "books", 7), ("ann", "o2", "toys", 1), (None, "o3", None, 2)],
        "person string, order_id string, category_name_en string, total_order_value int") \
        .withColumn("purchase_timestamp", F.lit("2018-01-01").cast("timestamp_ntz"))
    found = customer_orders(items, ["person"], categories=True)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = found.select("person", "orders", "value_sum", "items", "distinct_categories").collect()
    assert {tuple(r) for r in rows} == {("ann", 2, 13, 3, 2), (None, 1, 2, 1, 0)}

"""Service and pricing distributions on small made-up rows, and builds from partial sources."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from martlens.plans import loading, service, warehouse
from martlens.plans.customers import retention
from martlens.sources.raw import RAW_SCHEMAS, raw_schema
from martlens.sources.staging import load_staging
from martlens.streaming.sales import run_daily_sales


def test_three_sellers_of_which_one_returns_in_march(spark):
    rows = [("a", datetime(2018, 1, 3)), ("b", datetime(2018, 1, 9)), ("c", datetime(2018, 1, 31)),
            ("a", datetime(2018, 3, 1)), ("a", datetime(2018, 3, 1)), ("d", None)]
    items = spark.createDataFrame(rows, "seller_id string, purchase_timestamp timestamp_ntz")
    got = [tuple(r) for r in retention(items, "seller_id", "active_sellers").collect()]
    assert got == [(date(2018, 1, 1), 0, 3, 3, 100.0), (date(2018, 1, 1), 2, 1, 3, 33.33)]


def test_promise_accuracy(spark):
    at = datetime(2018, 5, 2)
    rows = [("SP", at, d, d > 0) for d in (-12, -8, -4, 2)] + [("SP", None, 5, True), ("SP", at, None, None), (None, at, 0, True)]
    items = spark.createDataFrame(
        rows, "customer_state string, purchase_timestamp timestamp_ntz, delivery_delay_days int, is_late_delivery boolean")
    got = {r["customer_state"]: r for r in service.promise_accuracy(items).collect()}
    assert tuple(got["SP"])[1:6] == (2018, 5, 4, -5.5, pytest.approx(-10.8))
    assert tuple(got["SP"])[6:] == (-9.0, -6.0, -2.5, pytest.approx(0.2), 25.0)
    assert got[None]["late_delivery_pct"] == 100.0


def test_response_time(spark):
    day = "2018-05-01 00:00:00"
    rows = [("a", "o1", 1, day, "2018-05-01 10:00:00"), ("a", "o2", 1, day, "2018-05-01 10:00:00"),
            ("b", "o3", 1, day, "2018-05-01 20:00:00"), ("c", "o4", 1, day, "2018-05-03 12:00:00"),
            ("d", "o5", 1, day, None), ("e", "o6", 5, day, None), ("f", "o7", 5, None, day)]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                          "review_creation_date string, review_answer_timestamp string")
    got = sorted(tuple(r) for r in service.response_time(reviews).collect())
    assert got == [(1, 2018, 5, 4, 1, 30.0, 20.0, pytest.approx(52.0)), (5, 2018, 5, 1, 1, None, None, None)]


def test_price_bands(spark):
    money = "decimal(12,2)"
    rows = [("toys", Decimal(p), Decimal(0), Decimal(p)) for p in (10, 20, 30, 40)]
    rows += [("art", Decimal(5), Decimal(5), Decimal(10))] * 3 + [(None, Decimal(1), Decimal(1), Decimal(2))]
    items = spark.createDataFrame(rows, f"category_name_en string, price {money}, shipping_cost {money}, total_order_value {money}")
    got = sorted(tuple(r) for r in service.price_bands(items).collect())
    assert [r[:5] for r in got] == [("art", 1, 5.0, 5.0, 5.0)] + [("toys", b, 17.5, 25.0, 32.5) for b in (1, 2, 3, 4)]
    assert got[0][5:] == (Decimal(5), Decimal(5), 3, Decimal(15), 50.0)


def _copy(spark, source: str, target: str, names) -> None:
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_sellers_need_only_their_own_source(spark, tiny, workdir):
    _copy(spark, tiny, workdir, ["raw_sellers"])
    assert warehouse.warehouse_for(spark, workdir).dim_seller.count() == spark.read.parquet(f"{tiny}/raw_sellers.parquet").count()


def test_profile_reports_a_missing_column(spark, tiny, workdir):
    _copy(spark, tiny, workdir, ["raw_sellers"])
    spark.read.parquet(f"{tiny}/raw_order_items.parquet").drop("seller_id").write.parquet(f"{workdir}/raw_order_items.parquet")
    got = {r["table_name"]: r for r in loading.table_profiles(load_staging(spark, workdir)).collect()}
    assert (got["raw_order_items"]["status"], got["raw_order_items"]["missing_columns"]) == ("FAIL", ["seller_id"])
    assert got["raw_sellers"]["status"] == "PASS"


def test_a_build_that_lost_rows_is_refused(spark, tiny, workdir):
    staging = load_staging(spark, tiny)
    built = warehouse.materialize_build(spark, staging, f"{workdir}/build")
    loading.check_build(built, staging, loading.warehouse_report(built))
    fewer = dict(built.tables, fact_payments=built.fact_payments.where("payment_key > 1"))
    cut = warehouse.Warehouse(fewer, built.path)
    with pytest.raises(loading.WarehouseCheckError, match="row counts"):
        loading.check_build(cut, staging, loading.warehouse_report(cut))


def test_items_count_once_their_order_is_delivered(spark, workdir):
    def add(name: str, **values) -> None:
        schema = raw_schema(name)
        row = tuple(values.get(f.name) for f in schema.fields)
        spark.createDataFrame([row], RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")

    source, work = os.path.join(workdir, "src"), os.path.join(workdir, "work")
    day = "2018-02-03 04:05:06"
    add("raw_orders", order_id="o", order_status="shipped", order_purchase_timestamp=day)
    add("raw_order_items", order_id="o", order_item_id=1, price=Decimal(3), freight_value=Decimal(1))
    assert run_daily_sales(spark, source, work).count() == 0
    add("raw_orders", order_id="o", order_status="delivered", order_purchase_timestamp=day,
        order_delivered_customer_date="2018-02-09 00:00:00")
    for folder in (work, os.path.join(workdir, "fresh")):
        got = [tuple(r) for r in run_daily_sales(spark, source, folder).collect()]
        assert got == [(date(2018, 2, 3), 1, 1, Decimal(4))]

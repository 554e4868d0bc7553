"""Streams give the batch answer whatever the arrival order, batch size or restarts."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from martlens.plans.facts import latest_review
from martlens.sources.raw import read_raw
from martlens.sources.staging import stage
from martlens.streaming.orders import current_orders, orders_table, start_orders_upsert
from martlens.streaming.reviews import reviews_table, start_review_latest
from martlens.streaming.sales import daily_totals, delivered_order_dates, run_daily_sales
from martlens.streaming.sessions import run_sessions, sessions_table, start_sessions


def _split(spark, src_root, name, dst_root, parts, shuffle_seed):
    """Copy one raw table into ``parts`` files of shuffled rows (a folder-shaped table)."""
    df = read_raw(spark, src_root, name)
    df.withColumn("_p", F.pmod(F.xxhash64(*df.columns, F.lit(shuffle_seed)), F.lit(parts))) \
        .repartition(parts, "_p").drop("_p") \
        .write.mode("overwrite").parquet(os.path.join(dst_root, f"{name}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orders_upsert_restart_equals_batch(spark, odd, workdir):
    src = os.path.join(workdir, "src")
    _split(spark, odd, "raw_orders", src, 4, 7)
    work = os.path.join(workdir, "orders")
    # First run stops after one micro-batch of one file; the second run resumes.
    q = start_orders_upsert(spark, src, work, max_files_per_trigger=1, available_now=False)
    while not any(p.get("numInputRows") for p in q.recentProgress):
        q.awaitTermination(1)
    q.stop()
    start_orders_upsert(spark, src, work, max_files_per_trigger=1).awaitTermination()
    streamed = orders_table(spark, f"{work}/table")
    batch = current_orders(stage(read_raw(spark, odd, "raw_orders")))
    assert _same(streamed, batch)
    assert streamed.count() == streamed.select("order_id").distinct().count()


def test_review_stream_equals_latest_review(spark, odd, workdir):
    src = os.path.join(workdir, "src")
    _split(spark, odd, "raw_reviews", src, 3, 11)
    work = os.path.join(workdir, "reviews")
    start_review_latest(spark, src, work, max_files_per_trigger=1).awaitTermination()
    streamed = reviews_table(spark, f"{work}/table")
    assert _same(streamed, latest_review(stage(read_raw(spark, odd, "raw_reviews"))))


def test_daily_sales_stream_equals_batch(spark, odd, workdir):
    src = os.path.join(workdir, "src")
    for name, parts in (("raw_orders", 2), ("raw_order_items", 3)):
        _split(spark, odd, name, src, parts, 5)
    streamed = run_daily_sales(spark, src, os.path.join(workdir, "sales"), max_files_per_trigger=1)
    orders = current_orders(stage(read_raw(spark, odd, "raw_orders")))
    items = stage(read_raw(spark, odd, "raw_order_items")).dropDuplicates(["order_id", "order_item_id"])
    expected = daily_totals(items.join(delivered_order_dates(orders), "order_id").select(
        "order_id", (F.col("price") + F.col("freight_value")).alias("value"), "purchase_date"))
    assert _same(streamed, expected.select(*streamed.columns))


EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def _event(no: int, hour: int, minute: int, kind: str = "view", user: int | None = 1) -> tuple:
    return no, datetime(2024, 1, 1, hour, minute), user, kind, None, None


def test_a_late_event_joins_two_sessions(spark, workdir):
    """Made-up events arrive in three files, the run being started anew for the last."""
    path, work = f"{workdir}/events.parquet", f"{workdir}/work"

    def arrive(events):
        spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(path)
        return sorted(tuple(r) for r in run_sessions(spark, workdir, work, max_files_per_trigger=1).collect())

    ten, late = datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10, 50)
    assert arrive([_event(1, 10, 0), _event(2, 10, 50, "purchase")]) == [(1, ten, ten, 1, 0), (1, late, late, 1, 1)]
    arrive([_event(2, 10, 50, "purchase"), _event(5, 9, 0, "PURCHASE", 2), _event(6, 9, 0, user=None)])
    joined = arrive([_event(3, 10, 25), _event(7, 11, 20), _event(8, 11, 51)])
    end, alone, nine = datetime(2024, 1, 1, 11, 20), datetime(2024, 1, 1, 11, 51), datetime(2024, 1, 1, 9)
    assert joined == [(1, ten, end, 4, 1), (1, alone, alone, 1, 0), (2, nine, nine, 1, 0)]


def test_sessions_do_not_depend_on_arrival(spark, odd, workdir):
    events = spark.read.parquet(f"{odd}/events.parquet")
    events.withColumn("_p", F.pmod(F.xxhash64(*events.columns), F.lit(4))).repartition(4, "_p").drop("_p") \
        .write.parquet(f"{workdir}/events.parquet")
    start_sessions(spark, workdir, f"{workdir}/work", max_files_per_trigger=1).awaitTermination()
    split = sessions_table(spark, f"{workdir}/work/table")
    assert _same(split, run_sessions(spark, odd, f"{workdir}/whole"))
    known = events.where("user_id is not null and ts is not null").distinct().count()
    assert split.agg(F.sum("events")).first()[0] == known

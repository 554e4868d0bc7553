"""Open orders over time on made-up orders."""

from __future__ import annotations

from datetime import datetime

from martlens.plans.workload import open_orders, order_spans
from martlens.sources.raw import raw_schema

from .rawdata import item


def _order(oid: str, bought: str | None, carrier: str | None = None, delivered: str | None = None, status="shipped"):
    times = [t and f"2018-05-{t}:00" for t in (bought, carrier, delivered)]
    return oid, f"c{oid}", status, times[0], None, times[1], times[2], None


def test_open_orders(spark):
    orders = [_order("1", "01 09:00", "01 12:00", "03 00:00"), _order("2", "01 10:00", None, "01 12:00"),
              _order("3", "31 09:00"), _order("4", "01 09:00", "01 09:00"), _order("5", "01 11:00", status="canceled"),
              _order("6", "01 11:00", status="delivered"), _order("7", None, "01 12:00"),
              # One order's end is another's begin: the number does not change.
              _order("8", "02 10:00", "02 11:00"), _order("9", "02 11:00", "02 12:00")]
    items = [item(o[0], n, seller="s") for o in orders for n in (1, 2)] + [item("1", 3, seller=None), item("1", 4, seller="t")]
    spans = order_spans(spark.createDataFrame(items * 2, raw_schema("raw_order_items")),
                        spark.createDataFrame(orders, raw_schema("raw_orders")))
    got = sorted((tuple(r) for r in open_orders(spans).collect()), key=lambda r: r[:2])
    may = [datetime(2018, 5, *t) for t in ((1, 9), (1, 10), (1, 12), (2, 10), (2, 12), (31, 9))]
    counts = [1, 2, 0, 1, 0, 1]
    assert got[:6] == [("s", a, b, n, 2) for a, b, n in zip(may, [*may[1:], None], counts)]
    assert got[6:] == [("t", may[0], may[2], 1, 1), ("t", may[2], None, 0, 1)]

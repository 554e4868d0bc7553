"""Demand forecasts: levels add up, later purchases change nothing, steady demand is met."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from martlens import jobs
from martlens.plans.demand import forecast_demand
from martlens.plans.warehouse import sales_items, warehouse_for

ROWS = "order_id string, order_item_id int, purchase_timestamp timestamp_ntz, category_name_en string, customer_state string"
SINCE = date(2018, 8, 6)


def _weekly(counts: dict[tuple, list[int]]) -> list[tuple]:
    """Items of each pair by weeks before the forecast, the latest first; made up."""
    start = datetime(2018, 8, 6)
    return [(f"{pair}-{age}-{n}", 1, start - timedelta(days=7 * age, hours=-(n % 160)), *pair)
            for pair, own in counts.items() for age, count in enumerate(own, 1) for n in range(count)]


def _by_level(rows) -> dict:
    out = defaultdict(dict)
    for r in rows:
        out[r["level"]][r["week_start"], r["category"], r["customer_state"]] = (r["forecast"], r["actual"])
    return out


def test_growth_goes_on_and_shares_stay(spark):
    rows = _weekly({("toys", "SP"): [30 - 2 * k for k in range(10)], (None, "SP"): [10] * 10, ("toys", None): [10] * 10})
    later = [("x", 1, datetime(2018, 8, 6), "toys", "SP"), ("x", 1, datetime(2018, 8, 20), "toys", "SP"),
             ("y", 1, datetime(2018, 9, 30, 23, 59), None, None), ("z", 1, datetime(2018, 10, 1), "toys", "SP"),
             ("new", 1, datetime(2018, 8, 7), "new category", "SP"), ("none", 1, None, "toys", "SP")]
    got = forecast_demand(spark.createDataFrame(rows + rows[:50] + later, ROWS), SINCE).collect()
    levels = _by_level(got)
    assert [len(levels[name]) for name in ("pair", "category", "state", "total")] == [32, 16, 16, 8]
    totals = [levels["total"][SINCE + timedelta(days=7 * k), None, None] for k in range(8)]
    assert [t[0] for t in totals] == pytest.approx([52 + 2 * k for k in range(8)])
    assert [t[1] for t in totals] == [1, 0, 0, 0, 0, 0, 0, 1]
    assert levels["pair"][SINCE, "toys", "SP"][0] > levels["pair"][SINCE, None, "SP"][0] > levels["pair"][SINCE, None, None][0] > 0
    before = forecast_demand(spark.createDataFrame(rows, ROWS), SINCE).collect()
    assert {k: v[0] for k, v in _by_level(before)["pair"].items()} == pytest.approx({k: v[0] for k, v in levels["pair"].items()})


def test_short_falling_and_missing_history(spark):
    one = forecast_demand(spark.createDataFrame(_weekly({("a", "SP"): [5]}), ROWS), SINCE).collect()
    assert {r["forecast"] for r in one} == {5.0}
    falling = forecast_demand(spark.createDataFrame(_weekly({("a", "SP"): [0, 0, 5, 40]}), ROWS), SINCE).collect()
    assert all(r["forecast"] == 0 for r in falling)
    assert forecast_demand(spark.createDataFrame([], ROWS), SINCE).count() == 0


def test_levels_add_up_and_beat_the_recent_mean(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    levels = _by_level(jobs.category_demand_forecast(spark, folder).collect())
    for name, keep in (("category", (0, 1)), ("state", (0, 2)), ("total", (0,))):
        sums = defaultdict(lambda: [0.0, 0])
        for key, (forecast, actual) in levels["pair"].items():
            at = tuple(v if k in keep else None for k, v in enumerate(key))
            sums[at][0] += forecast
            sums[at][1] += actual
        assert sums.keys() == levels[name].keys()
        assert all(levels[name][k] == (pytest.approx(v[0]), v[1]) for k, v in sums.items())
    recent = defaultdict(set)
    items = sales_items(warehouse_for(spark, folder)).where("purchase_timestamp >= '2018-06-11' and purchase_timestamp < '2018-08-06'")
    for r in items.select("order_id", "order_item_id", "category_name_en").collect():
        recent[r["category_name_en"]].add((r["order_id"], r["order_item_id"]))
    error = sum(abs(f - a) for f, a in levels["category"].values())
    assert error < sum(abs(len(recent[c]) / 8 - a) for (_, c, _), (_, a) in levels["category"].items())

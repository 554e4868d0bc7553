"""Revenue drivers and delivery time changes on made-up items."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from martlens.plans.changes import delay_changes, revenue_drivers

SALES = ("category_name_en string, customer_state string, seller_id string, purchase_timestamp timestamp_ntz, "
         "total_order_value decimal(12,2)")
DELIVERIES = ("seller_state string, customer_state string, order_id string, purchase_timestamp timestamp_ntz, "
              "delivery_days_actual int")


def test_growth_below_the_trend(spark):
    """Revenue doubles; toys go from 100 to 150 and lag by 50."""
    before, after = datetime(2018, 6, 30, 23), datetime(2018, 7, 1)
    rows = [("toys", "SP", "a", before, Decimal(100)), ("toys", "SP", "a", after, Decimal(150)), (None, "SP", "b", before, Decimal(50)),
            (None, None, "b", after, Decimal(75)), (None, None, "c", after, Decimal(75)),
            ("toys", "SP", "a", datetime(2018, 3, 31), Decimal(999)), ("toys", "SP", "a", None, Decimal(999))]
    got = revenue_drivers(spark.createDataFrame(rows, SALES), 2018, 3).collect()
    assert {r["attribute_set"] for r in got} == {"category", "customer_state", "seller_id", "category+customer_state",
                                                 "category+seller_id", "customer_state+seller_id",
                                                 "category+customer_state+seller_id"}
    assert [tuple(r)[1:] for r in got if r["attribute_set"] == "category"] == [
        (1, "toys", None, None, 100, 150, -50.0), (2, None, None, None, 50, 150, 50.0)]
    assert [tuple(r)[1:] for r in got if r["attribute_set"] == "category+seller_id"] == [
        (1, None, None, "c", 0, 75, 75.0), (2, "toys", None, "a", 100, 150, -50.0), (3, None, None, "b", 50, 75, -25.0)]
    new = revenue_drivers(spark.createDataFrame(rows[1:2], SALES), 2018, 3).first()
    assert (new["revenue_before"], new["excess_change"]) == (0, 150.0)


def _deliveries(days_by_week: list[list[int]], route=("SP", None)) -> list[tuple]:
    monday = datetime(2018, 1, 1)
    return [(*route, f"o{week}-{n}", monday + timedelta(days=7 * week + n % 7), days)
            for week, own in enumerate(days_by_week) for n, days in enumerate(own)]


def _cheapest(weeks: list[list[int]]) -> tuple[int, ...]:
    """First weeks of the best stretches, found by trying all cuts."""
    def deviation(values: list[int]) -> float:
        return sum((v - sum(values) / len(values)) ** 2 for v in values)

    every = sum(weeks, [])
    penalty = 3 * deviation(every) / len(every) * math.log(len(every))
    costs = []
    for count in range(len(weeks)):
        for cuts in combinations(range(1, len(weeks)), count):
            ends = (0, *cuts, len(weeks))
            cost = sum(deviation(sum(weeks[a:b], [])) for a, b in zip(ends, ends[1:])) + penalty * count
            costs.append((round(cost, 6), count, cuts))
    return (0, *min(costs)[2])


def test_ten_slower_weeks(spark):
    rows = _deliveries([[5]] * 10 + [[9]] * 10)
    got = delay_changes(spark.createDataFrame(rows * 2 + [("SP", None, "x", None, 3)], DELIVERIES)).orderBy("valid_from").collect()
    assert [(str(r["valid_from"]), *tuple(r)[3:]) for r in got] == [("2018-01-01", 10, 5.0, None), ("2018-03-12", 10, 9.0, 4.0)]
    same = delay_changes(spark.createDataFrame(_deliveries([[5]] * 10), DELIVERIES)).collect()
    assert [r["deliveries"] for r in same] == [10]


def test_cuts_equal_trying_all(spark):
    rng = random.Random(1)
    routes = {f"r{k}": [[rng.choice([3, 4, 5, 6]) + (4 if 3 < week < rng.choice([6, 9]) else 0) for _ in range(rng.randint(1, 9))]
                        for week in range(10)] for k in range(12)}
    rows = [row for name, weeks in routes.items() for row in _deliveries(weeks, (name, "SP"))]
    got = delay_changes(spark.createDataFrame(rows, DELIVERIES)).collect()
    first = datetime(2018, 1, 1).date()
    found = {name: tuple(sorted((r["valid_from"] - first).days // 7 for r in got if r["seller_state"] == name)) for name in routes}
    assert found == {name: _cheapest(weeks) for name, weeks in routes.items()}
    assert any(len(cuts) > 1 for cuts in found.values())
    assert sum(r["deliveries"] for r in got) == pytest.approx(len(rows))

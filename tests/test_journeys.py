"""Category paths and repeat purchases on made-up purchases, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from martlens.plans import journeys
from martlens.plans.journeys import category_paths, repeat_purchase_survival
from martlens.sources.sinks import write_table

ITEMS = "customer_unique_id string, order_id string, category_name_en string, purchase_timestamp timestamp_ntz"
START = datetime(2018, 1, 1)


def _follows(bought: list[tuple], path: tuple) -> bool:
    """Whether the categories were bought at strictly later times each."""
    reached = datetime.min
    for category in path:
        later = [at for own, at in bought if own == category and at > reached]
        if not later:
            return False
        reached = min(later)
    return True


def test_paths_equal_trying_every_path(spark):
    rng = random.Random(3)
    rows = [(f"p{rng.randrange(25)}", f"o{k}", rng.choice("aaabbcd"), START + timedelta(days=rng.randrange(12)))
            for k in range(160)]
    rows += rows[:40] + [("p1", "x", None, START), ("p2", "y", "a", None), ("q", "z", "toys", START)]
    people = defaultdict(list)
    for person, _, category, at in rows:
        if category and at:
            people[person].append((category, at))
    counts = {path: sum(_follows(own, path) for own in people.values())
              for steps in range(1, 7) for path in product("abcd", repeat=steps)}
    expected = {(" > ".join(p), len(p), n, counts[p[:-1]]) for p, n in counts.items() if n >= 5 and len(p) > 1}
    got = category_paths(spark.createDataFrame(rows, ITEMS), min_people=5).collect()
    assert {tuple(r)[:4] for r in got} == expected and len(got) == len(expected)
    assert max(r["steps"] for r in got) in (3, 4, 5)
    assert all(r["follow_pct"] == pytest.approx(100 * r["people"] / r["previous_people"], abs=0.0051) for r in got)


def test_one_who_buys_toys_books_toys(spark):
    rows = [("p", "1", "toys", START), ("p", "2", "books", START + timedelta(1)), ("p", "2", "art", START + timedelta(1)),
            ("p", "3", "toys", START + timedelta(2))]
    got = {r["path"] for r in category_paths(spark.createDataFrame(rows, ITEMS), min_people=1).collect()}
    assert got == {"toys > books", "toys > art", "toys > toys", "books > toys", "art > toys", "toys > books > toys",
                   "toys > art > toys"}
    assert category_paths(spark.createDataFrame(rows, ITEMS), min_people=2).count() == 0


def test_two_return_and_two_wait(spark):
    """Two persons return after 10 and 30 days, two have waited 20 and 40."""
    end = datetime(2018, 10, 1)
    days = {"a": (50, 40), "b": (60, 30), "c": (20,), "d": (40,)}
    rows = [(who, f"{who}{n}", "x", end - timedelta(days=n)) for who, own in days.items() for n in own]
    rows += rows + [("e", "e1", "x", end), ("f", "f1", "x", None), ("a", "a9", "x", end - timedelta(days=1))]
    got = repeat_purchase_survival(spark.createDataFrame(rows, ITEMS), "2018-10-01 00:00:00").orderBy("days").collect()
    assert [tuple(r)[:3] for r in got] == [(10, 4, 1), (30, 2, 1)]
    assert [r["return_pct"] for r in got] == pytest.approx([25, 62.5])


def test_simultaneous_orders_are_no_days_apart(spark):
    rows = [("a", "1", "x", START), ("a", "2", "x", START), ("b", "3", "x", START)]
    got = repeat_purchase_survival(spark.createDataFrame(rows, ITEMS), "2018-10-01 00:00:00").collect()
    assert [tuple(r) for r in got] == [(0, 2, 1, 50.0)]


def test_buyers_are_counted_without_shuffling_every_purchase(spark, monkeypatch):
    shuffles = []

    def write(df, path):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write_table(df, path)

    monkeypatch.setattr(journeys, "write_table", write)
    items = spark.createDataFrame([("ann", "toys", "2018-01-01"), ("ann", "books", "2018-01-02")],
                                  "customer_unique_id string, category_name_en string, day string") \
        .withColumn("purchase_timestamp", F.col("day").cast("timestamp_ntz"))
    assert [r["path"] for r in category_paths(items, min_people=1).collect()] == ["toys > books"]
    # One for the distinct buyers of each category, one for their number.
    assert shuffles[0] == 2

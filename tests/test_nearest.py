"""Closest sellers against comparing every zip with every seller, on made-up places."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest

from martlens.plans.nearest import nearest_sellers

GEO = "zip_code_prefix string, latitude decimal(12,8), longitude decimal(12,8)"


def _km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(half))), 3)


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """A dense town, a country, and places at the poles and on both sides of the date line."""
    rng = random.Random(9)
    spots = [(-23.5 + rng.gauss(0, 0.1), -46.6 + rng.gauss(0, 0.1)) for _ in range(60)]
    spots += [(rng.uniform(-33, 5), rng.uniform(-70, -35)) for _ in range(60)]
    spots += [(90, 0), (89.99, 120), (-90, 0), (10, 179.99), (10, -179.99), (0, 0), (0, 180), (0, 1), (1, 0)]
    return {f"z{k:03d}": (round(lat, 6), round(lng, 6)) for k, (lat, lng) in enumerate(spots)}


def test_equal_to_comparing_all(spark, places):
    rng = random.Random(2)
    sellers = [(f"s{k:03d}", rng.choice(list(places))) for k in range(200)] + [("s900", "nowhere"), ("s901", None)]
    offers = [(rng.choice(["toys", "art"]), s) for s, _ in sellers for _ in range(2)]
    offers += [("rare", f"s{k:03d}") for k in (1, 2, 3)] + [(None, "s001"), ("toys", "s900")]
    offers += offers[:50]
    geo = [(z, Decimal(str(a)), Decimal(str(b))) for z, (a, b) in places.items()] + [("empty", None, None)]
    customers = [(z,) for z in [*places, "nowhere", None, "empty", "z001"]]
    got = nearest_sellers(
        spark.createDataFrame(offers, "category_name_en string, seller_id string"),
        spark.createDataFrame(customers, "customer_zip_code string"),
        spark.createDataFrame(sellers, "seller_id string, seller_zip_code string"), spark.createDataFrame(geo, GEO))
    expected = set()
    for home, at in places.items():
        for category in ("toys", "art", "rare"):
            ranked = sorted({(_km(at, places[z]), s) for s, z in sellers if z in places and (category, s) in offers})
            expected |= {(home, category, n, s, km) for n, (km, s) in enumerate(ranked[:5], 1)}
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_a_degree_of_latitude(spark):
    geo = spark.createDataFrame([("a", Decimal(0), Decimal(0)), ("b", Decimal(1), Decimal(0))], GEO)
    offers = spark.createDataFrame([("toys", "s")], "category_name_en string, seller_id string")
    got = nearest_sellers(offers, spark.createDataFrame([("a",)], "customer_zip_code string"),
                          spark.createDataFrame([("s", "b")], "seller_id string, seller_zip_code string"), geo)
    assert [tuple(r) for r in got.collect()] == [("a", "toys", 1, "s", 111.195)]
    assert nearest_sellers(offers.limit(0), spark.createDataFrame([("a",)], "customer_zip_code string"),
                           spark.createDataFrame([("s", "b")], "seller_id string, seller_zip_code string"), geo).count() == 0

"""Address periods and city names, against made-up cases and a plain Python version."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

from martlens import jobs
from martlens.plans import addresses
from martlens.sources.raw import raw_schema
from martlens.sources.staging import staged_table
from martlens.streaming.orders import current_orders

from .rawdata import customer, order


def test_a_return_to_a_former_zip_is_a_new_stay(spark):
    moves = [("2017-01-05", "A", "x"), ("2017-01-09", "A", "X "), ("2017-03-01", "B", "y"), ("2017-03-02", "A", "z")]
    orders = [order(f"o{n}", f"c{n}", purchase=f"{day} 00:00:00") for n, (day, _, _) in enumerate(moves)]
    people = [customer(f"c{n}", "p", zip_, city) for n, (_, zip_, city) in enumerate(moves)]
    # Left out: no purchase time, no zip. Of two at one time, the greater order id counts.
    orders += [order("o8", "c8", purchase=None), order("o9", "c9"), order("oa", "ca"), order("ob", "cb")]
    people += [customer("c8", "p", "Q"), customer("c9", "q", None), customer("ca", "r", "A"), customer("cb", "r", "B")]
    got = addresses.address_history(spark.createDataFrame(people * 2, raw_schema("raw_customers")),
                                    current_orders(spark.createDataFrame(orders * 2, raw_schema("raw_orders"))))
    got = sorted(tuple(r) for r in got.drop("customer_state").collect())
    one, two, three = datetime(2017, 1, 5), datetime(2017, 3, 1), datetime(2017, 3, 2)
    assert got == [("p", "A", "x", one, two, False), ("p", "A", "z", three, None, True), ("p", "B", "y", two, three, False),
                   ("r", "B", "city", datetime(2017, 1, 10, 10), None, True)]


def _standard_names(rows: list[tuple]) -> set[tuple]:
    spellings, cities = Counter(), defaultdict(Counter)
    for city, state in rows:
        if city is None:
            continue
        state = None if state is None else state.strip(" ").upper()
        plain = "".join(c for c in unicodedata.normalize("NFKD", city) if not unicodedata.category(c).startswith("M"))
        spellings[city, state] += 1
        cities[re.sub(r"\s+", " ", plain.lower()).strip(), state][city.strip(" ").lower()] += 1
    best = {}
    for (_, state), names in cities.items():
        top = min(names, key=lambda n: (-names[n], n.encode()))
        best |= {(name, state): top for name in names}
    return {(city, state, best[city.strip(" ").lower(), state], n) for (city, state), n in spellings.items()}


def test_city_names_match_a_plain_version(spark, tiny, odd):
    for folder in (tiny, odd):
        rows = [tuple(r) for table, columns in addresses.PLACE_COLUMNS.items()
                for r in staged_table(spark, folder, table).select(*columns).collect()]
        got = [tuple(r) for r in jobs.city_standardization(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == _standard_names(rows)


def test_spellings_of_one_city(spark):
    names = ["São Paulo", "sao  paulo", "SÃO PAULO", "São Paulo", "ｓａｏ paulo", "sao paolo", None]
    rows = spark.createDataFrame([(n, "SP") for n in names], "c string, s string")
    staged = {t: rows.toDF(*columns) for t, columns in addresses.PLACE_COLUMNS.items()}
    got = {r["raw_city"]: r["standard_city"] for r in addresses.city_standardization(staged).collect()}
    assert set(got) == set(names[:-1])
    assert got.pop("sao paolo") == "sao paolo" and set(got.values()) == {"são paulo"}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspellings_equal_comparing_all_names(spark):
    """Made-up names, also very short, accented and wide ones, and a missing state."""
    rng = random.Random(4)
    names = {"são paulo", "sao palo", "são paluo", "", "a", "ab", "xy", "abc", "日本", "日木", "é", "rio-x", "rio x"}
    names |= {"".join(rng.choices("abc ", k=rng.randint(1, 9))).strip() for _ in range(120)}
    names = sorted({_identity(n): n for n in names}.values())
    rows = [(n.upper(), state, n, rng.randint(1, 4)) for n in names for state in ("SP", None)]
    rows += [("other spelling", "SP", names[5], 3), ("são paulo", "RJ", "são paulo", 9)]
    df = spark.createDataFrame(rows, "raw_city string, state string, standard_city string, row_count bigint")
    uses = Counter()
    for _, state, city, n in rows:
        uses[state, city] += n
    expected = set()
    for (state, a), (other, b) in combinations(uses, 2):
        edits = _edits(_identity(a), _identity(b))
        if state == other and edits <= 2:
            rare, common = sorted((a, b), key=lambda c: (-uses[state, c], c.encode()), reverse=True)
            expected.add((state, rare, common, uses[state, rare], uses[state, common], edits))
    got = addresses.city_misspellings(df).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100


def _identity(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.lower().split())

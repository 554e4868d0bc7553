"""What changed: the sales behind a revenue change, and when routes became slower or faster."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_double, ratio, rnd

ATTRIBUTES = {"category": "category_name_en", "customer_state": "customer_state", "seller_id": "seller_id"}
_ROUTE = ["seller_state", "customer_state"]
_STRETCH = "seller_state string, customer_state string, valid_from date, deliveries bigint, avg_delivery_days double, change_days double"


def revenue_drivers(items: DataFrame, year: int, quarter: int, k: int = 10) -> DataFrame:
    """For every set of attributes the ``k`` combinations of values whose revenue changed most
    beyond the general trend, from the quarter before to ``quarter``.

    The trend is the growth of all revenue. Items are first summed by all three attributes,
    so every set is computed from those sums and not from the items again. A missing value
    is a value of its own.
    """
    at = F.year("purchase_timestamp") * 4 + F.quarter("purchase_timestamp")
    now = year * 4 + quarter
    sums = [F.coalesce(F.sum(F.when(at == q, F.col("total_order_value"))), F.lit(0)).cast("decimal(22,2)").alias(name)
            for name, q in (("revenue_before", now - 1), ("revenue_after", now))]
    finest = items.where(at.between(now - 1, now)).groupBy(
        *[F.col(source).alias(name) for name, source in ATTRIBUTES.items()]).agg(*sums)
    levels = finest.cube(*ATTRIBUTES).agg(
        F.sum("revenue_before").cast("decimal(22,2)").alias("revenue_before"),
        F.sum("revenue_after").cast("decimal(22,2)").alias("revenue_after"), F.grouping_id().alias("_left_out"))
    total = finest.agg(F.sum("revenue_before").alias("_before"), F.sum("revenue_after").alias("_after"))
    # Share of the earlier revenue times all later revenue, exact to 16 digits.
    trend = ratio(F.col("revenue_before"), F.col("_before")).cast("decimal(20,18)") * F.col("_after").cast("decimal(17,2)")
    excess = rnd(F.col("revenue_after") - F.coalesce(trend.cast("decimal(32,10)"), F.lit(0)), 2)
    names = F.concat_ws("+", *[F.when(F.col("_left_out").bitwiseAND(4 >> n) == 0, F.lit(name)) for n, name in enumerate(ATTRIBUTES)])
    ranked = Window.partitionBy("attribute_set").orderBy(
        F.desc(F.abs("excess_change")), *[F.asc_nulls_last(name) for name in ATTRIBUTES])
    # The totals are a single row.
    return levels.where("_left_out < 7").join(F.broadcast(total)).withColumns({"attribute_set": names, "excess_change": excess}) \
        .withColumn("rank_position", F.row_number().over(ranked)).where(F.col("rank_position") <= k) \
        .select("attribute_set", "rank_position", *ATTRIBUTES, "revenue_before", "revenue_after",
                as_double(F.col("excess_change")).alias("excess_change"))


def delay_changes(items: DataFrame) -> DataFrame:
    """Stretches of purchase weeks in which a route's delivery time stayed the same, but for chance.

    A route leads from a seller's to a customer's state. Its weeks are cut where that lowers
    the squared deviations from the stretches' means by more than a penalty, which grows with
    the route's variance and the logarithm of its deliveries. A delivery counts once however
    many items or repeated rows it has. Only one row per route and week reaches the search
    for the best cuts, so it depends on the length of time, not on the number of deliveries.
    """
    days = F.col("delivery_days_actual").cast("bigint")
    weeks = items.where("purchase_timestamp is not null and delivery_days_actual is not null") \
        .select(*_ROUTE, "order_id", "purchase_timestamp", "delivery_days_actual").distinct() \
        .groupBy(*_ROUTE, F.trunc("purchase_timestamp", "week").alias("week")) \
        .agg(F.count("*").alias("n"), F.sum(days).alias("total"), F.sum(days * days).alias("squares"))
    return weeks.groupBy(*_ROUTE).applyInArrow(_stretches, _STRETCH)


def _stretches(weeks: pa.Table) -> pa.Table:
    """The stretches of one route."""
    rows = weeks.sort_by("week").select(["week", "n", "total", "squares"]).to_pylist()
    sums = [(0, 0, 0)]
    for r in rows:
        sums.append(tuple(a + b for a, b in zip(sums[-1], (r["n"], r["total"], r["squares"]))))

    def between(i: int, j: int) -> tuple[int, int, int]:
        return tuple(b - a for a, b in zip(sums[i], sums[j]))

    def deviation(i: int, j: int) -> float:
        n, total, squares = between(i, j)
        return (n * squares - total * total) / n

    n = sums[-1][0]
    penalty = 3 * deviation(0, len(rows)) / n * math.log(n)
    # Sums of integers are exact, so costs that differ by less than this are equal.
    slack = 1e-9 * (1 + deviation(0, len(rows)))
    best: list[tuple[float, tuple[int, ...]]] = [(-penalty, ())]
    for end in range(1, len(rows) + 1):
        cost, cuts = math.inf, ()
        for start in range(end):
            new = best[start][0] + deviation(start, end) + penalty
            own = (*best[start][1], start)
            if new < cost - slack or (new <= cost + slack and (len(own), own) < (len(cuts), cuts)):
                cost, cuts = new, own
        best.append((cost, cuts))
    cuts = best[-1][1]
    out, before = [], None
    for start, end in zip(cuts, (*cuts[1:], len(rows))):
        deliveries, total, _ = between(start, end)
        mean = total / deliveries
        out.append({"seller_state": weeks["seller_state"][0].as_py(), "customer_state": weeks["customer_state"][0].as_py(),
                    "valid_from": rows[start]["week"], "deliveries": deliveries, "avg_delivery_days": mean,
                    "change_days": None if before is None else mean - before})
        before = mean
    return pa.Table.from_pylist(out, pa.schema([
        ("seller_state", pa.string()), ("customer_state", pa.string()), ("valid_from", pa.date32()),
        ("deliveries", pa.int64()), ("avg_delivery_days", pa.float64()), ("change_days", pa.float64())]))

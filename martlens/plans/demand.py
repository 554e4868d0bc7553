"""Weekly item demand, forecast by category and customer state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 52  # weeks
HALF_LIFE = 26  # weeks after which an item counts half for its category's and state's share
PRIOR_ITEMS = 10.0  # items by which a category's states lean towards those of all categories


def _items(rows: DataFrame) -> DataFrame:
    """Each item once, at its earliest purchase; of several categories or states the lowest."""
    return rows.where("purchase_timestamp is not null").groupBy("order_id", "order_item_id").agg(
        F.min("purchase_timestamp").cast("date").alias("day"), F.min("category_name_en").alias("category"),
        F.min("customer_state").alias("customer_state"))


def _expected_items(weekly: DataFrame, weeks: int) -> DataFrame:
    """Items expected of all pairs together in week 0, 1, ...: last year's trend goes on, and each
    week deviates from it half as much as the same week a year before did from its neighbours.

    ``weekly`` has one row per past week: its age (1: the latest) and its items.
    """
    past = weekly.agg(F.map_from_entries(F.collect_list(F.struct("age", "items"))).alias("past"),
                      F.max("age").alias("oldest")).where("oldest is not null")

    def items(age: Column) -> Column:
        return F.coalesce(F.try_element_at("past", age), F.lit(0)).cast("double")

    def total(first: Column, last: Column, value) -> Column:
        return F.aggregate(F.sequence(first, last), F.lit(0.0), lambda done, age: done + value(age))

    span = F.least(F.lit(YEAR), F.col("oldest"))
    middle, one = (span + 1) / 2, F.lit(1)
    slope = F.when(span > 1, total(one, span, lambda age: items(age) * (middle - age)) * 12 / (span * (span * span - 1))) \
        .otherwise(0.0)
    trend = F.greatest(total(one, span, items) / span + slope * (middle + F.col("week")), F.lit(0.0))
    year_ago = F.lit(YEAR) - F.col("week")
    around = total(year_ago - 4, year_ago + 4, items) / 9
    season = F.when((F.col("oldest") >= year_ago + 4) & (around > 0), (items(year_ago) + around) / (2 * around)).otherwise(1.0)
    return past.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))) \
        .select("week", (trend * season).alias("expected"))


def forecast_demand(rows: DataFrame, since: date, weeks: int = 8) -> DataFrame:
    """Expected and actual items of each week from the Monday ``since``, for every pair of a
    category and a customer state, and added up by category, by state and in total.

    ``rows`` are sales items; repeated ones count once. Only purchases before ``since`` enter
    the forecast. All demand is forecast first and then shared out: to categories by their
    recent items, and within a category to states by theirs, leaning towards the states of all
    categories where it sold little. So levels add up, and every category seen so far has a
    forecast in every state seen so far. A missing category or state is a value of its own.
    Without earlier purchases there is no row.
    """
    start = F.lit(since)
    age = (F.floor((F.date_diff(start, F.col("day")) - 1) / 7) + 1).cast("int")
    # One row per pair and week: small, however many items there are.
    past = _items(rows.where(F.col("purchase_timestamp") < start.cast("timestamp_ntz"))) \
        .groupBy("category", "customer_state", age.alias("age")).agg(F.count("*").alias("items"))
    weight = F.sum(F.col("items") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE))
    pairs = past.groupBy("category", "customer_state").agg(weight.alias("own"))
    categories = past.groupBy(F.col("category").alias("_category")).agg(weight.alias("of_category"))
    states = past.groupBy(F.col("customer_state").alias("_state")).agg(weight.alias("of_state"))
    everything = past.agg(weight.alias("of_all"))
    expected = _expected_items(past.groupBy("age").agg(F.sum("items").alias("items")), weeks)

    of_state = F.col("of_state") / F.col("of_all")
    share = F.col("of_category") / F.col("of_all") * (F.coalesce("own", F.lit(0.0)) + PRIOR_ITEMS * of_state) \
        / (F.col("of_category") + PRIOR_ITEMS)
    # Every category meets every state and week: all three are short lists.
    grid = categories.crossJoin(states).crossJoin(everything) \
        .join(pairs, F.col("category").eqNullSafe(F.col("_category")) & F.col("customer_state").eqNullSafe(F.col("_state")), "left") \
        .select("_category", "_state", share.alias("share")).crossJoin(expected) \
        .select("_category", "_state", F.date_add(start, F.col("week") * 7).alias("week_start"),
                (F.col("expected") * F.col("share")).alias("forecast"))
    bought = _items(rows).where(F.col("day").between(start, F.date_add(start, 7 * weeks - 1))) \
        .groupBy("category", "customer_state", F.trunc("day", "week").alias("week")).agg(F.count("*").alias("actual"))
    both = grid.join(bought, F.col("category").eqNullSafe(F.col("_category")) & F.col("customer_state").eqNullSafe(F.col("_state"))
                     & (F.col("week") == F.col("week_start")), "left") \
        .select("week_start", F.col("_category").alias("category"), F.col("_state").alias("customer_state"), "forecast",
                F.coalesce("actual", F.lit(0)).alias("actual"))
    week, category, state = (F.col(c) for c in ("week_start", "category", "customer_state"))
    left_out = F.grouping_id()
    level = F.when(left_out == 0, "pair").when(left_out == 1, "category").when(left_out == 2, "state").otherwise("total")
    return both.groupingSets([[week, category, state], [week, category], [week, state], [week]], week, category, state) \
        .agg(level.alias("level"), F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual")) \
        .select("level", "week_start", "category", "customer_state", "forecast", "actual")

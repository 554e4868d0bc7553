"""Delivery promises, answers to reviews and price bands: distributions for service and pricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import as_double, count_true, mean_of, parse_ts, pct, rnd


def _percentiles(c: Column, points: dict[str, float]) -> list[Column]:
    """Exact percentiles, interpolated between neighbours. A group keeps its distinct values."""
    return [F.percentile(c.cast("double"), F.lit(p)).alias(name) for name, p in points.items()]


def promise_accuracy(items: DataFrame) -> DataFrame:
    """Days between promised and actual delivery (negative: early) by customer state and
    purchase month, over items with both dates."""
    delay = F.col("delivery_delay_days")
    known = items.where(F.col("purchase_timestamp").isNotNull() & delay.isNotNull())
    return known.groupBy("customer_state", F.year("purchase_timestamp").alias("year"),
                         F.month("purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        as_double(rnd(mean_of(F.sum(delay), F.count(F.lit(1))), 1)).alias("avg_delay_days"),
        *_percentiles(delay, {"p10_delay_days": 0.1, "q1_delay_days": 0.25, "median_delay_days": 0.5,
                              "q3_delay_days": 0.75, "p90_delay_days": 0.9}),
        as_double(rnd(pct(count_true(F.col("is_late_delivery")), F.count(F.lit(1))), 2)).alias("late_delivery_pct"))


def response_time(reviews: DataFrame) -> DataFrame:
    """Hours from a review's creation to its answer by score and month of creation.

    A review filed on several orders, or repeated, counts once; one without a creation
    date does not count.
    """
    created, answered = parse_ts("review_creation_date"), parse_ts("review_answer_timestamp")
    once = reviews.select("review_id", "review_score", "review_creation_date", "review_answer_timestamp").distinct()
    timed = once.select("review_score", created.alias("created"),
                        F.timestamp_diff("SECOND", created, answered).alias("seconds")).where("created is not null")
    seconds, answers = F.col("seconds"), F.count("seconds")
    spread = timed.groupBy("review_score", F.year("created").alias("year"), F.month("created").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), (F.count(F.lit(1)) - answers).alias("unanswered"),
        as_double(rnd(mean_of(F.sum(seconds), answers * 3600), 2)).alias("avg_response_hours"),
        *_percentiles(seconds, {"median_response_hours": 0.5, "p90_response_hours": 0.9}))
    return spread.withColumns({c: F.col(c) / 3600 for c in ("median_response_hours", "p90_response_hours")})


def price_bands(items: DataFrame) -> DataFrame:
    """Price quartiles of each category, and sales and freight share of the items in each band.

    Band 1 reaches to the first quartile, 2 to the median, 3 to the third, 4 beyond; equal
    prices share a band.
    """
    sold = items.where(F.col("category_name_en").isNotNull()).withColumnRenamed("category_name_en", "category")
    price = F.col("price")
    quartiles = sold.groupBy("category").agg(
        *_percentiles(price, {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}))
    exact = price.cast("double")
    band = F.when(exact <= F.col("q1_price"), 1).when(exact <= F.col("median_price"), 2) \
        .when(exact <= F.col("q3_price"), 3).otherwise(4)
    # One row per category: the item rows are joined to it and reduced before any shuffle.
    return sold.join(quartiles, "category").groupBy(
        "category", band.alias("price_band"), "q1_price", "median_price", "q3_price").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(22,2)").alias("revenue"),
        as_double(rnd(pct(F.sum("shipping_cost"), F.sum("total_order_value")), 2)).alias("freight_share_pct"))

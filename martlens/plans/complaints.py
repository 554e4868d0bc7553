"""What unhappy customers write about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import as_double, pct, rnd
from ..functions.text import without_accents


def complaint_terms(reviews: DataFrame, items: DataFrame, products: DataFrame, least: int = 10) -> DataFrame:
    """Words of each category's reviews, and how much commoner they are in low ones (score 2 or less).

    ``excess_points`` is the percentage of low reviews with the word less that of the others,
    NULL if the category lacks either kind. Words are runs of letters, without accents and in
    lower case, and count once a review; those in fewer than ``least`` reviews of a category
    are left out. A review belongs to every category of its order and counts once there,
    however often it is repeated or filed on other orders.

    ``reviews`` and ``items`` are staged; ``products`` has product_id and category_name_en.
    """
    categories = items.select("order_id", "product_id").distinct() \
        .join(products.select("product_id", F.col("category_name_en").alias("category")), "product_id") \
        .where("category is not null").select("order_id", "category").distinct()
    once = reviews.where("review_score is not null and review_comment_message is not null") \
        .join(categories, "order_id").select("category", "review_id", "review_score", "review_comment_message").distinct()
    low = F.col("review_score") <= 2
    plain = once.select("category", low.alias("low"), without_accents(F.col("review_comment_message")).alias("text"))
    totals = once.groupBy(F.col("category").alias("_category")).agg(
        F.count_if(low).alias("low_reviews"), F.count_if(~low).alias("other_reviews"))
    words = plain.select("category", "low", F.explode(F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    counts = words.groupBy("category", "word").agg(
        F.count_if("low").alias("low_with_word"), F.count_if(~F.col("low")).alias("other_with_word")) \
        .where(F.col("low_with_word") + F.col("other_with_word") >= least)
    all_low, all_other = F.col("low_reviews"), F.col("other_reviews")
    excess = pct(F.col("low_with_word") * all_other - F.col("other_with_word") * all_low, all_low * all_other)
    return counts.join(totals, F.col("category") == F.col("_category")).select(
        "category", "word", "low_reviews", "other_reviews", "low_with_word", "other_with_word",
        as_double(rnd(excess, 2)).alias("excess_points"))

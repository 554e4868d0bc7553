"""Risk that an order arrives after its promised date, scored at purchase."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import trim_upper
from .facts import order_lifecycle

LEARN_UNTIL = "2018-07-01 00:00:00"
FEATURES = ["promised_days", "purchase_hour", "items", "value", "freight", "weight", "other_state"]


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """What is known of each order when it is placed, its purchase and delivery times and ``is_late``.

    ``orders`` holds one current row per order; the other tables are staged. Features that
    an order lacks are NULL. Nothing that happens after the purchase enters a feature.
    """
    homes = customers.groupBy("customer_id").agg(F.max(trim_upper("customer_state")).alias("home"))
    bought = items.groupBy("order_id", "order_item_id").agg(
        F.max(F.struct("price", "freight_value", "product_id", "seller_id")).alias("i")).select("order_id", "i.*")
    baskets = bought.join(products.select("product_id", "product_weight_g"), "product_id", "left") \
        .join(sellers.select("seller_id", trim_upper("seller_state").alias("origin")), "seller_id", "left") \
        .groupBy("order_id").agg(
            F.count(F.lit(1)).alias("items"), F.sum("price").alias("value"), F.sum("freight_value").alias("freight"),
            F.sum("product_weight_g").alias("weight"), F.min("origin").alias("first"), F.max("origin").alias("last"))
    placed = order_lifecycle(orders).join(homes, "customer_id", "left").join(baskets, "order_id", "left")
    bought_at = F.col("purchase_timestamp")
    features = {
        "promised_days": F.timestamp_diff("HOUR", bought_at, F.col("estimated_delivery_date")) / 24,
        "purchase_hour": F.hour(bought_at),
        "other_state": ((F.col("first") != F.col("home")) | (F.col("last") != F.col("home"))).cast("int"),
        **{c: F.log1p(F.greatest(F.col(c), F.lit(0))) for c in ("items", "value", "freight", "weight")},
    }
    return placed.select("order_id", "purchase_timestamp", "delivered_timestamp", "is_late_delivery",
                         *[features[c].cast("double").alias(c) for c in FEATURES])


def learn_late_risk(features: DataFrame, until: str = LEARN_UNTIL) -> PipelineModel | None:
    """A logistic regression over the orders placed and delivered before ``until``.

    Missing features take their mean; one that no order has is left out. None if there is
    no order to learn from.
    """
    end = F.lit(until).cast("timestamp_ntz")
    known = features.where((F.col("purchase_timestamp") < end) & (F.col("delivered_timestamp") < end)) \
        .where("is_late_delivery is not null").withColumn("label", F.col("is_late_delivery").cast("double"))
    seen = known.agg(*[F.count(c).alias(c) for c in FEATURES]).first()
    used = [c for c in FEATURES if seen[c]]
    if not used:
        return None
    filled = [f"{c}_filled" for c in used]
    return Pipeline(stages=[
        Imputer(inputCols=used, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
        LogisticRegression(regParam=1e-4)]).fit(known)


def score_late_risk(model: PipelineModel | None, features: DataFrame, since: str = LEARN_UNTIL) -> DataFrame:
    """Risk of each order placed at or after ``since``, and whether it was late (NULL while
    unknown). Without a model every risk is 0.5."""
    new = features.where(F.col("purchase_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    scored = new.withColumn("late_risk", F.lit(0.5)) if model is None else \
        model.transform(new).withColumn("late_risk", vector_to_array("probability")[1])
    return scored.select("order_id", "late_risk", F.col("is_late_delivery").alias("is_late"))

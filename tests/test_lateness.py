"""Late-delivery risk: ranking, calibration and independence from what happens after the purchase."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from martlens import jobs
from martlens.plans import lateness
from martlens.session import lasting_path
from martlens.sources.staging import staged_table
from martlens.streaming.orders import current_orders


def test_late_orders_rank_above_punctual_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = jobs.late_delivery_risk(spark, folder).toPandas()
    assert scored["late_risk"].between(0, 1).all() and scored["order_id"].is_unique
    known = scored.dropna()
    late = known["is_late"].astype(bool)
    assert len(known) > 500
    wins = known["late_risk"].rank()[late].sum() - late.sum() * (late.sum() + 1) / 2
    assert wins / (late.sum() * (~late).sum()) > 0.75
    assert abs(known["late_risk"].mean() - late.mean()) < 0.05
    kept = PipelineModel.load(lasting_path(spark, "late-risk-model", folder))
    assert kept.stages[-1].numFeatures == len(lateness.FEATURES)


def test_later_events_change_no_risk(spark, tiny):
    orders = current_orders(staged_table(spark, tiny, "raw_orders"))
    others = [staged_table(spark, tiny, f"raw_{t}") for t in ("order_items", "customers", "products", "sellers")]
    new = F.col("order_purchase_timestamp") >= lateness.LEARN_UNTIL
    changed = orders.withColumn("order_status", F.when(new, "canceled").otherwise(F.col("order_status"))).withColumn(
        "order_delivered_customer_date",
        F.when(new, "2018-06-01 00:00:00").otherwise(F.col("order_delivered_customer_date")))

    def risks(rows, *parts):
        features = lateness.purchase_features(rows, *parts)
        scored = lateness.score_late_risk(lateness.learn_late_risk(features), features)
        return {r["order_id"]: round(r["late_risk"], 9) for r in scored.collect()}

    before = risks(orders, *others)
    assert before and before == risks(changed, *others)
    # Without items, customers, products and sellers, and without anything to learn from.
    assert risks(orders, *[df.limit(0) for df in others]).keys() == before.keys()
    assert set(risks(orders.where(new), *others).values()) == {0.5}

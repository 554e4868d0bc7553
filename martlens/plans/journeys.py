"""What the same person buys next, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_double, pct, rnd, whole_days
from ..session import scratch_path
from ..sources.sinks import write_table

SEPARATOR = " > "


def category_paths(items: DataFrame, min_people: int = 10) -> DataFrame:
    """Every path of two or more categories that at least ``min_people`` persons bought one after another.

    A person follows a path if they bought its categories at strictly later times each.
    Paths grow by one category per round. All that a path's continuations need to know of
    a person is the earliest time by which they can have followed it, so a round keeps one
    row per person and path, joins it with the person's later purchases, and goes on with
    the paths that enough persons follow; a longer path can never have more followers.
    Categories that too few persons buy are dropped at the start.
    """
    spark = items.sparkSession
    bought = items.where("purchase_timestamp is not null and category_name_en is not null").select(
        F.col("customer_unique_id").alias("person"), F.col("category_name_en").alias("category"),
        F.col("purchase_timestamp").alias("at"))
    counts = bought.select("person", F.col("category").alias("path")).distinct() \
        .groupBy("path").agg(F.count("*").alias("people")).where(F.col("people") >= min_people)
    frequent = write_table(counts, scratch_path(spark, "category-buyers"))
    # Only persons who buy at different times follow any path.
    again = bought.groupBy("person").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    purchases = write_table(
        bought.join(frequent.select(F.col("path").alias("category")), "category").join(again.select("person"), "person")
        .distinct(),
        scratch_path(spark, "repeat-purchases"))
    followed = purchases.groupBy("person", F.col("category").alias("path")).agg(F.min("at").alias("reached"))
    found, steps = [], 1
    while not frequent.isEmpty():
        steps += 1
        longer = followed.join(frequent.select("path", F.col("people").alias("previous_people")), "path") \
            .join(purchases, "person").where(F.col("at") > F.col("reached")) \
            .groupBy("person", F.col("path").alias("start"), "category", "previous_people").agg(F.min("at").alias("reached"))
        followed = write_table(longer.withColumn("path", F.concat_ws(SEPARATOR, "start", "category"))
                               .drop("start", "category"), scratch_path(spark, "followed-paths"))
        people = followed.groupBy("path", "previous_people").agg(F.count("*").alias("people")) \
            .where(F.col("people") >= min_people)
        followed = followed.drop("previous_people")
        frequent = write_table(people, scratch_path(spark, "frequent-paths"))
        found.append(frequent.withColumn("steps", F.lit(steps)))
    out = found[0] if found else spark.createDataFrame([], "path string, previous_people bigint, people bigint, steps int")
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("path", "steps", "people", "previous_people",
                      as_double(rnd(pct(F.col("people"), F.col("previous_people")), 2)).alias("follow_pct"))


def repeat_purchase_survival(items: DataFrame, as_of: str) -> DataFrame:
    """Estimated share of new customers who order again within a number of days (Kaplan-Meier).

    One row per number of days after which anyone returned. Persons who have not returned
    by ``as_of`` count as at risk for as long as they have been waiting, so recent
    customers neither lower nor raise the estimate. Orders of one person count once each,
    at their earliest purchase time; simultaneous orders are 0 days apart.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    orders = items.where(F.col("purchase_timestamp") < end) \
        .groupBy("customer_unique_id", "order_id").agg(F.min("purchase_timestamp").alias("at"))
    # Two orders tell all; map tasks already leave out a person's later ones.
    in_order = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    persons = orders.withColumn("n", F.row_number().over(in_order)).where("n <= 2") \
        .groupBy("customer_unique_id").agg(F.min("at").alias("first"), F.max("at").alias("second"), F.max("n").alias("n"))
    came_back = F.col("n") == 2
    days = persons.select(came_back.alias("returned"), whole_days(
        F.col("first"), F.when(came_back, F.col("second")).otherwise(end)).alias("days")) \
        .groupBy("days").agg(F.count("*").alias("persons"), F.count_if("returned").alias("returned"))
    # From here on there is one row per day of the observed time.
    at_risk = F.sum("persons").over(Window.orderBy(F.desc("days")))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return days.withColumn("at_risk", at_risk).where("returned > 0") \
        .select("days", "at_risk", "returned", (100 * (1 - stayed)).alias("return_pct"))

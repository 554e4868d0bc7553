"""The closest sellers of every category for each place where customers live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import with_row_number
from ..session import scratch_path
from ..sources.sinks import write_table

EARTH_RADIUS_KM = 6371.0
# Cell sides in km, searched one after another. Chords within the last reach the whole sphere.
CELL_SIDES = (20, 100, 500, 13_000)
AXES = ("x", "y", "z")


def located(zips: DataFrame, geography: DataFrame) -> DataFrame:
    """``zips`` with the position of their ``zip`` in km from the centre of the earth; zips without one are left out.

    Straight lines through the earth keep the order of distances on its surface and know
    no edges at the poles or the date line, so places can be compared in cubic cells.
    """
    lat, lng = (F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude"))
    at = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    points = geography.where("latitude is not null and longitude is not null").select(
        F.col("zip_code_prefix").alias("zip"), *[(at[a] * EARTH_RADIUS_KM).alias(a) for a in AXES])
    return zips.join(points, "zip")


def _metres(offer: Column) -> Column:
    """Length of the shortest way over the surface from a row's place to that of ``offer``, rounded."""
    across, up, along = (F.col(a) - offer[a] for a in AXES)
    half = F.sqrt(across * across + up * up + along * along) / (2 * EARTH_RADIUS_KM)
    return F.floor(F.asin(F.least(half, F.lit(1.0))) * (2000 * EARTH_RADIUS_KM) + 0.5)


def _cell(side: float, shifts: dict[str, Column] | None = None) -> Column:
    return F.struct(*[(F.floor(F.col(a) / side) + (shifts[a] if shifts else 0)).alias(a) for a in AXES])


def nearest_sellers(items: DataFrame, customers: DataFrame, sellers: DataFrame, geography: DataFrame,
                    k: int = 5) -> DataFrame:
    """The ``k`` closest sellers of each category for every customer zip.

    ``items`` are the delivered items, which tell what a seller offers; the others are
    dimensions. Equal distances go to the lower seller id.

    Sellers are looked up in the cells around a zip, small cells first. Whatever lies
    outside a cell's neighbours is at least one cell side away, so a zip is done with a
    category once its k-th seller is closer than that; the others go on to larger cells.
    Dense regions are thus settled among their own cells, and only rare categories are
    compared over long distances. Of the sellers of a category at one zip the ``k`` lowest
    ids can be among the closest, so the work grows with the places, not with the sellers.
    Until the end, sellers are numbers in the order of their ids, and those of one place and
    category travel together.
    """
    spark = items.sparkSession
    numbers = with_row_number(sellers.select("seller_id").where("seller_id is not null").distinct(), [F.col("seller_id").asc()], "seller")
    offers = items.where("category_name_en is not null").select(F.col("category_name_en").alias("category"), "seller_id") \
        .distinct().join(sellers.select("seller_id", F.col("seller_zip_code").alias("zip")).distinct().join(numbers, "seller_id"), "seller_id")
    lowest = Window.partitionBy("category", "zip").orderBy("seller")
    offers = offers.withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= k) \
        .groupBy("category", "zip").agg(F.array_sort(F.collect_list("seller")).alias("sellers"))
    offers = write_table(located(offers, geography), scratch_path(spark, "seller-offers"))
    # A store has some dozens of categories, however much it sells.
    categories = [r[0] for r in offers.select("category").distinct().collect()]
    homes = write_table(located(customers.select(F.col("customer_zip_code").alias("zip")).distinct(), geography),
                        scratch_path(spark, "customer-zips"))
    waiting = homes.withColumn("category", F.explode(F.lit(categories).cast("array<string>")))
    waiting = write_table(waiting, scratch_path(spark, "zip-categories"))
    around = [F.explode(F.lit([-1, 0, 1])).alias(f"shift_{a}") for a in AXES]

    found = []
    for side in CELL_SIDES:
        near = offers
        for shift in around:
            near = near.select("*", shift)
        # Every offer goes to its own cell and all around it, so a zip finds its candidates in one cell.
        # Most cells around are empty: the ground is flat, and people live in few places.
        cells = near.withColumn("cell", _cell(side, {a: F.col(f"shift_{a}") for a in AXES})) \
            .join(homes.select(_cell(side).alias("cell")).distinct(), "cell", "left_semi") \
            .groupBy("category", "cell").agg(F.collect_list(F.struct("sellers", *AXES)).alias("offers"))
        # The k closest sellers are at the k closest places, equally close ones ordered by their lowest seller.
        places = F.slice(F.array_sort(F.transform(
            "offers", lambda o: F.struct(_metres(o).alias("metres"), o["sellers"].alias("sellers")))), 1, k)
        ranked = F.slice(F.array_sort(F.flatten(F.transform(places, lambda p: F.transform(
            p["sellers"], lambda s: F.struct(p["metres"].alias("metres"), s.alias("seller")))))), 1, k)
        compared = write_table(waiting.withColumn("cell", _cell(side)).join(cells, ["category", "cell"], "left")
                               .select("zip", "category", *AXES, ranked.alias("nearest")), scratch_path(spark, "nearest-sellers"))
        # Rounding must not hide a seller just beyond the cells.
        sure = F.coalesce(F.get("nearest", F.lit(k - 1))["metres"] < side * 1000 - 1, F.lit(False)) \
            if side != CELL_SIDES[-1] else F.lit(True)
        found.append(compared.where(sure).select("zip", "category", F.posexplode("nearest").alias("place", "found")))
        waiting = compared.where(~sure).drop("nearest")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("*", "found.seller").join(numbers, "seller").select(
        F.col("zip").alias("customer_zip_code"), "category", (F.col("place") + 1).alias("rank_position"),
        "seller_id", (F.col("found.metres") / 1000).alias("distance_km"))

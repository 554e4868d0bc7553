"""Where people live over time, and one name for every spelling of a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import parse_ts, trim_lower, trim_upper
from ..functions.text import without_accents
from ..session import scratch_path
from ..sources.sinks import write_table
from .dimensions import cleaned_customers

# City and state columns of the tables that name places.
PLACE_COLUMNS = {
    "raw_customers": ("customer_city", "customer_state"),
    "raw_sellers": ("seller_city", "seller_state"),
    "raw_geolocation": ("geolocation_city", "geolocation_state"),
}


def address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per unbroken stay of a person at one zip, with the time it is valid.

    ``orders`` holds one current row per order. An order tells where its person lives at
    the time of purchase; of several at one time the greatest by order id, zip, city and
    state counts. Orders without a purchase time or a zip tell nothing. City and state are
    those of the stay's first order, so another spelling is no move.
    """
    placed = orders.select("customer_id", "order_id", parse_ts("order_purchase_timestamp").alias("valid_from"))
    address = ["customer_zip_code", "customer_city", "customer_state"]
    known = cleaned_customers(customers).join(placed, "customer_id") \
        .where("valid_from is not null and customer_zip_code is not null") \
        .groupBy("customer_unique_id", "valid_from").agg(F.max(F.struct("order_id", *address)).alias("a")) \
        .select("customer_unique_id", "valid_from", *[f"a.{c}" for c in address])
    # Stays are first cut within each month, so a person with very many orders is split.
    monthly = _first_of_runs(known, ["customer_unique_id", F.trunc("valid_from", "month")])
    stays = _first_of_runs(monthly, ["customer_unique_id"])
    until = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return stays.withColumn("valid_to", until).select(
        "customer_unique_id", *address, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def _first_of_runs(addresses: DataFrame, keys: list[Column | str]) -> DataFrame:
    """The rows whose zip differs from the one before, by time within ``keys``."""
    before = F.lag("customer_zip_code").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return addresses.withColumn("_before", before) \
        .where(~F.col("_before").eqNullSafe(F.col("customer_zip_code"))).drop("_before")


def city_identity(name: Column) -> Column:
    """What all spellings of a city share: no accents, lower case, single spaces."""
    return F.trim(F.regexp_replace(without_accents(name), r"(?U)\s+", " "))


def city_standardization(staged: dict[str, DataFrame]) -> DataFrame:
    """The standard name of every city spelling and the rows that use the spelling.

    The standard is the city's most frequent spelling in lower case over all tables, of
    equally frequent ones the lowest. Equal names in different states are different
    cities, and a missing state counts as one.
    """
    places = [staged[table].select(F.col(city).alias("raw_city"), trim_upper(state).alias("state"))
              for table, (city, state) in PLACE_COLUMNS.items()]
    rows = places[0].unionByName(places[1]).unionByName(places[2]).where("raw_city is not null")
    # From here on there is one row per distinct spelling.
    spellings = rows.groupBy("raw_city", "state").agg(F.count(F.lit(1)).alias("row_count")) \
        .withColumn("_city", city_identity(F.col("raw_city"))).withColumn("_name", trim_lower("raw_city"))
    uses = F.sum("row_count").over(Window.partitionBy("state", "_city", "_name"))
    by_use = Window.partitionBy("state", "_city").orderBy(F.desc("_uses"), "_name")
    return spellings.withColumn("_uses", uses).select(
        "raw_city", "state", F.first("_name").over(by_use).alias("standard_city"), "row_count")


def _without_one(text: Column) -> Column:
    """All strings that ``text`` becomes by leaving out one character (none if it is empty)."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda at: at > 0)
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))


def city_misspellings(standardized: DataFrame) -> DataFrame:
    """Pairs of cities of one state whose names are one or two edits apart, the rarer one first.

    ``standardized`` comes from ``city_standardization``; case, accents and spacing make no
    difference. An edit inserts, deletes or replaces one character. Two names within two
    edits have a string in common that each becomes by leaving out up to two characters, so
    cities are joined on those strings instead of compared with each other, and the
    candidates' distance is then computed.
    """
    spark = standardized.sparkSession
    cities = standardized.groupBy("state", F.col("standard_city").alias("city")).agg(F.sum("row_count").alias("rows")) \
        .withColumn("name", city_identity(F.col("city")))
    cities = write_table(cities, scratch_path(spark, "cities"))
    shorter = cities.withColumn("one", _without_one(F.col("name"))).select(
        "*", F.explode(F.array_distinct(F.concat(
            F.array("name"), "one", F.flatten(F.transform("one", _without_one))))).alias("part"))
    # A missing state is a state of its own.
    keyed = shorter.select(F.struct("state", "city", "name", "rows").alias("c"),
                           F.xxhash64(F.col("state").isNull(), "state", "part").alias("key"))
    pairs = keyed.select("key", F.col("c").alias("a")).join(keyed.select("key", F.col("c").alias("b")), "key") \
        .where(F.col("a.state").eqNullSafe(F.col("b.state")) & (F.col("a.city") != F.col("b.city"))
               & ((F.col("a.rows") < F.col("b.rows")) | ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.city") > F.col("b.city"))))) \
        .select("a", "b").distinct()
    return pairs.select(
        F.col("a.state").alias("state"), F.col("a.city").alias("rare_city"), F.col("b.city").alias("common_city"),
        F.col("a.rows").alias("rare_rows"), F.col("b.rows").alias("common_rows"),
        F.levenshtein("a.name", "b.name").alias("edits")).where("edits <= 2")

"""Web captures that only say "not modified", resolved to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import materialize

# Headers that a not-modified answer may bring up to date in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_DEFAULT_PORT = r"^(http://[^/?]*):80(?=[/?]|$)|^(https://[^/?]*):443(?=[/?]|$)"


def canonical_url(url: Column) -> Column:
    """One spelling per address: scheme and host in lower case, no default port, user
    part, fragment or trailing slash, query parameters in order. Null stays null."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    path = F.regexp_replace(F.substr(plain, F.length(host) + 1), r"\?.*$", "")
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    host = F.regexp_replace(F.regexp_replace(host, r"://[^/@]*@", "://"), _DEFAULT_PORT, "$1$2")
    ordered = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(ordered == "", "").otherwise(F.concat(F.lit("?"), ordered)))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ in case only, the first counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda name: F.struct(
        name, F.filter(entries, lambda e: F.lower(e["key"]) == name)[0]["value"])))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join every not-modified capture to the latest earlier full response of its address.

    ``captures`` has record_id, url, captured_at, status and headers (a map). Status 304 is
    a revisit and 200 a full response; others, and rows without an address or a time, are
    left aside. Returns one row per revisit: record_id, url (canonical), captured_at,
    outcome, source_id and headers. The outcome is

    - ``resolved``: entity tags (compared weakly) agree, or modification dates where one
      side has no tag, or neither side has any validator;
    - ``changed``: the validators differ or only one side has any, so the body is not known;
    - ``no_response``: there is no earlier full response.

    ``source_id`` is the response's record, whose body counts. ``headers`` are, if
    resolved, the response's with the revisit's permitted ones in their place, and
    otherwise the revisit's. A response of the same instant is not earlier; of several at
    one instant the largest record_id counts.

    Captures are sorted by address and time over all tasks, and the last response of every
    stretch is handed on to the next ones, so an address of any size is split.
    """
    known = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at",
        (F.col("status") == 200).alias("full"), _lower_names(F.col("headers")).alias("headers")) \
        .where("url is not null and captured_at is not null")
    order = ["url", "captured_at", "full", "record_id"]
    ordered = materialize(known.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    within = Window.partitionBy("url", "stretch").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    # One row per address and stretch, however many captures there are.
    last = ordered.groupBy("url", "stretch").agg(F.max_by(
        response, F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("last"))
    earlier = Window.partitionBy("url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.withColumn("handed", F.last("last", ignorenulls=True).over(earlier)).drop("last")
    joined = (
        ordered.withColumn("own", F.last(response, ignorenulls=True).over(within)).where(~F.col("full"))
        .join(handed, ["url", "stretch"], "left")
        .withColumn("source", F.coalesce("own", "handed"))
    )
    stored, new = F.col("source.headers"), F.col("headers")
    outcome = F.when(F.col("source").isNull(), "no_response").when(_same_version(stored, new), "resolved") \
        .otherwise("changed")
    update = F.map_filter(new, lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.col("source.record_id").alias("source_id"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(new).alias("headers"))


def _same_version(stored: Column, new: Column) -> Column:
    tags = [F.regexp_replace(F.get(F.map_values(F.map_filter(h, lambda n, _: n == "etag")), F.lit(0)), "^W/", "")
            for h in (stored, new)]
    dates = [F.get(F.map_values(F.map_filter(h, lambda n, _: n == "last-modified")), F.lit(0)) for h in (stored, new)]
    return F.when(tags[0].isNotNull() & tags[1].isNotNull(), tags[0] == tags[1]) \
        .when(dates[0].isNotNull() & dates[1].isNotNull(), dates[0] == dates[1]) \
        .otherwise(F.coalesce(*tags, *dates).isNull())

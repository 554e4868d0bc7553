"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytetext import text_bytes
from .components import connected_components
from .scratch import materialize

HASH_SEED = 42
# Fingerprints compared as one block against another.
TILE = 1024
# Fingerprints of one group; larger groups are split into pairs of parts.
GROUP_ROWS = 200_000


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The 64-bit SimHash of a text as a bigint.

    ASCII letters are lowered, words are runs of non-whitespace bytes and every run of
    ``shingle`` words counts as often as it occurs (a shorter text is one shingle). A
    bit is set if more than half of the shingles' hashes have it. Without words, and
    for null, the fingerprint is 0.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        offsets, data = text_bytes(texts)
        result = np.zeros(len(texts), np.uint64)
        for row in range(len(texts)):
            result[row] = _simhash(data[offsets[row]:offsets[row + 1]].tobytes(), shingle)
        return pa.array(result.view(np.int64))

    return hashed(text)


def _simhash(text: bytes, shingle: int) -> np.uint64:
    words = text.lower().split()
    if not words:
        return np.uint64(0)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle - 1:] - 1 if len(words) >= shingle else ends[-1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0]


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, blocks: int = 6,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or in a chain.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    id of the group, one row per input row. A null id joins a group without naming it
    (a group of null ids only has a null component_id). Other columns are ignored.

    Equal fingerprints are compared as one. The 64 bits are cut into ``blocks``; two
    fingerprints within the radius agree on at least ``blocks - radius`` blocks, so
    only fingerprints that share such a choice of blocks meet, and none is missed.
    """
    prints = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         fingerprint(F.col(text_col).cast("string"), shingle).alias("print"))
    grouped = _grouped(prints, radius, blocks)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, blocks: int = 6,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep exactly one row of each group that ``near_duplicate_groups`` finds.

    It is the row with the smallest id; null ids come last, and of several rows with
    that id any one stays. All columns are kept.
    """
    # Written, so that a row has the same number whenever it is read.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    doc = F.col("doc")
    grouped = _grouped(rows.select("row", doc[id_col].cast("bigint").alias("doc_id"),
                                   fingerprint(doc[text_col].cast("string"), shingle).alias("print")), radius, blocks)
    first = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("rows")).where("rows > 1").select("component", F.col("first.row").alias("kept"))
    later = grouped.join(first, "component").where("row <> kept").select("row")
    return rows.join(later, "row", "left_anti").select("doc.*")


def _grouped(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``prints`` with the column component, which is the same for all rows of a group."""
    prints = materialize(prints, "fingerprints")
    links = _links(prints.select("print").distinct(), radius, blocks)
    groups = connected_components(links, "left", "right")
    return prints.join(groups, F.col("print") == F.col("node"), "left") \
        .select(*prints.columns, F.coalesce("component", "print").alias("component"))


def _links(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links that connect all fingerprints within the radius (chains of links, not all pairs)."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])).alias("key"))
    # A key with very many fingerprints is split: its parts meet in pairs.
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS) \
        .select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.hash("print"), F.col("parts"))
    split = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("print", F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other")).alias("key"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _whole_groups(batches):
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            found = [_near(prints[a:b], radius) for a, b in zip(starts, np.append(starts[1:], len(keys)))
                     if b - a > 1]
            if found:
                both = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(both[0].view(np.int64)), pa.array(both[1].view(np.int64))],
                                                 names=["left", "right"])

    return split.repartition("key").sortWithinPartitions("key") \
        .mapInArrow(linked, "left bigint, right bigint").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of (key, fingerprint) sorted by key, cut only between keys."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        prints, keys = (batch.column(k).to_numpy() for k in (0, 1))
        cut = int(np.searchsorted(keys, keys[-1:], "left")[0]) if len(keys) else 0
        if held and len(keys) and (cut or keys[0] != held[-1][0][-1]):
            held.append((keys[:cut], prints[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
        elif cut:
            yield keys[:cut], prints[:cut]
        held.append((keys[cut:], prints[cut:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _near(prints: np.ndarray, radius: int) -> np.ndarray:
    """Links (2 x n) from each fingerprint to the first one of its group.

    Fingerprints are sorted by population count and compared tile by tile; a tile
    whose counts differ by more than the radius cannot hold a neighbour and is skipped.
    """
    prints = prints.view(np.uint64)
    ones = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(ones, kind="stable")
    left, counts = prints[order], ones[order]
    links = []
    while len(left) > 1:
        root, front = left[0], left[:1]
        left, counts = left[1:], counts[1:]
        while len(front) and len(left):
            tile, front = front[:TILE], front[TILE:]
            reach = np.bitwise_count(tile)
            low, high = int(reach.min()) - radius, int(reach.max()) + radius
            near = np.zeros(len(left), bool)
            for at in range(*np.searchsorted(counts, (low, high + 1)), TILE):
                other = left[at:at + TILE]
                near[at:at + TILE] = (np.bitwise_count(tile[:, None] ^ other[None]) <= radius).any(axis=0)
            links.append(np.stack([left[near], np.full(int(near.sum()), root)]))
            front = np.concatenate([front, left[near]])
            left, counts = left[~near], counts[~near]
    return np.concatenate([np.zeros((2, 0), np.uint64), *links], axis=1)

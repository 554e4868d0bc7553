"""Search for benchmark items inside documents.

An item is found where a document holds at least a given share of the item's
shingles. Items are partitioned by their number of shingles, and each partition
has a MinHash sketch size of its own: the sketch keeps just over the share of
shingles that may be missing, so a document that holds enough of the item always
meets one of its minima, however long the document is. Those candidates are then
verified by exact shingle containment.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytetext import PUNCTUATION, SMALL_SLICE_BYTES, Words, slices, text_bytes

# Items held in memory at a time; a larger benchmark is searched in blocks.
BLOCK_ITEMS = 50_000
BLOCK_BYTES = 32 << 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = "array<struct<item_id:bigint,containment:double>>"


@dataclass
class BenchmarkIndex:
    """Items of one block: their shingles, and the sketch hashes by shingle length."""

    shingles: dict[int, tuple[int, frozenset[bytes]]]
    sketches: dict[int, tuple[np.ndarray, dict[int, list[int]]]]


def benchmark_matches(text: Column, benchmark: DataFrame, threshold: float = 0.8, shingle: int = 5,
                      id_col: str = "item_id", text_col: str = "text") -> Column:
    """The items that ``text`` holds, as an array of (item_id, containment), by item.

    Words are runs of letters and digits in lower case, so changed case, spacing or
    punctuation does not hide an item. An item with fewer than ``shingle`` words is
    one shingle of all its words; one without words is never found. A null or empty
    text holds nothing. Items with the same id are each compared and may each be listed.
    """
    items = benchmark.select(F.col(id_col).cast("bigint").alias("item_id"),
                             F.col(text_col).cast("string").alias("text")).where("text is not null")
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(rows // BLOCK_ITEMS, size // BLOCK_BYTES)
    found = [F.array().cast(_FOUND)]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = index_items(own["item_id"].to_pylist(), own["text"].combine_chunks(), threshold, shingle)
        found.append(_search(text, benchmark.sparkSession.sparkContext.broadcast(index), threshold))
    return F.array_sort(F.concat(*found))


def index_items(ids: list[int], texts: pa.Array, threshold: float, shingle: int) -> BenchmarkIndex:
    lowered = pc.utf8_lower(texts)
    shingles: dict[int, tuple[int, frozenset[bytes]]] = {}
    owners: dict[int, dict[int, list[int]]] = {}
    for k, (item, text) in enumerate(zip(ids, lowered.to_pylist())):
        words = _WORD.findall(text.encode())
        if not words:
            continue
        length = min(shingle, len(words))
        shingles[k] = (item, frozenset(_shingles(words, length)))
        offsets, data = text_bytes(lowered.slice(k, 1))
        hashes = np.unique(Words(data, offsets, 0, 1, PUNCTUATION).windows(length)[0])
        # Items of up to 8, 16, 32, ... shingles share a sketch size.
        largest = max(8, 1 << (len(hashes) - 1).bit_length())
        for value in hashes[:int((1 - threshold) * largest + 1e-9) + 1].tolist():
            owners.setdefault(length, {}).setdefault(value, []).append(k)
    return BenchmarkIndex(shingles, {
        length: (np.array(sorted(own), np.uint64), own) for length, own in owners.items()})


def _search(text: Column, shared, threshold: float) -> Column:
    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        index = shared.value
        lowered = pc.utf8_lower(texts)
        offsets, data = text_bytes(lowered)
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, last in slices(offsets, SMALL_SLICE_BYTES):
            for row, candidates in _candidates(index, data, offsets, first, last).items():
                words = _WORD.findall(data[offsets[row]:offsets[row + 1]].tobytes())
                own: dict[int, set[bytes]] = {}
                for length, k in sorted(candidates):
                    item, wanted = index.shingles[k]
                    if length not in own:
                        own[length] = set(_shingles(words, length))
                    share = len(wanted & own[length]) / len(wanted)
                    if share >= threshold:
                        result[row].append({"item_id": item, "containment": share})
        return pa.array(result, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return found(text)


def _candidates(index: BenchmarkIndex, data, offsets, first: int, last: int) -> dict[int, set]:
    """By row, the (shingle length, item) pairs with a sketch hash among the row's shingles."""
    words = Words(data, offsets, first, last, PUNCTUATION)
    hashes = words.hashes()
    rows: dict[int, set] = {}
    for length, (wanted, owners) in index.sketches.items():
        near = np.zeros(1 << 20, bool)
        near[wanted >> np.uint64(44)] = True
        own, at = words.windows(length, hashes)
        maybe = np.flatnonzero(near[own >> np.uint64(44)])
        place = np.minimum(np.searchsorted(wanted, own[maybe]), len(wanted) - 1)
        for k in maybe[wanted[place] == own[maybe]]:
            rows.setdefault(int(words.row[at[k]]), set()).update(
                (length, item) for item in owners[int(own[k])])
    return rows


def _shingles(words: list[bytes], length: int) -> list[bytes]:
    return [b" ".join(words[k:k + length]) for k in range(len(words) - length + 1)]

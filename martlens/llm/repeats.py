"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytetext import Words, pair_hashes, slices, text_bytes
from .scratch import materialize

# Text per group of the two grouped steps.
GROUP_BYTES = 16 << 20
_LAST_ID = np.iinfo(np.int64).max
_PACKED = "ids binary, counts binary, hashes binary"
_RESULT = ("doc_id bigint, n_words bigint, n_removed bigint, "
           "removed array<struct<first:bigint,last:bigint>>, kept_text string")


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Take out every word covered by a window that a document with a smaller id also holds.

    Words are runs of non-whitespace bytes, a window is ``window`` consecutive words
    of one document, and windows are judged on the input texts. Returns one row per
    input row: doc_id, n_words, n_removed, the maximal removed intervals (word
    numbers from 0, last included) and kept_text, the other words joined by one space.

    A null text has no words. A null id counts as larger than any other; rows that
    share an id never remove each other's words. Other columns are ignored.

    Every task hashes all windows of its texts and keeps one entry per hash, that of
    the smallest id, so a passage in any share of the documents reaches its group
    once per slice of text. Windows are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    spark = docs.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = _prime_from(max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                             size // GROUP_BYTES))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch.column(0))
            offsets, data = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                words = Words(data, offsets, first, last)
                hashes, at = words.windows(window)
                if len(hashes):
                    repeated, lowest = _split_by_lowest_id(ids[words.row[at]], hashes)
                    yield _packed(*lowest, lowest[1] % np.uint64(groups), False)
                    yield _packed(*repeated, repeated[0] % groups, True)

    def compared(table: pa.Table) -> pa.Table:
        found = _unpacked(table.filter(pa.compute.invert(table["settled"])))
        repeated, _ = _split_by_lowest_id(*found)
        ready = table.filter(table["settled"])
        packed = _packed(*repeated, repeated[0] % groups, True)
        return pa.concat_tables([ready, pa.Table.from_batches([packed])])

    entries = texts.mapInArrow(hashed, f"bucket bigint, settled boolean, {_PACKED}")
    repeated = materialize(
        entries.groupBy("bucket").applyInArrow(compared, f"bucket bigint, settled boolean, {_PACKED}"),
        "repeated-windows")

    def cleaned(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        marked = np.unique(pair_hashes(*_unpacked(repeated)))
        return pa.Table.from_batches(list(_without_marked(texts, marked, window)), _schema())

    bucket = F.pmod(F.coalesce("doc_id", F.lit(int(_LAST_ID))), F.lit(groups)).cast("bigint")
    return (texts.withColumn("bucket", bucket).groupBy("bucket")
            .cogroup(repeated.groupBy("bucket")).applyInArrow(cleaned, _RESULT))


def _without_marked(texts: pa.Table, marked: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    column = texts["doc_id"].combine_chunks()
    ids = _ids(column)
    offsets, data = text_bytes(texts["text"])
    for first, last in slices(offsets):
        words = Words(data, offsets, first, last)
        hashes, at = words.windows(window) if len(marked) else (np.zeros(0, np.uint64), np.zeros(0, int))
        keys = pair_hashes(ids[words.row[at]], hashes)
        if len(keys):
            at = at[marked[np.minimum(np.searchsorted(marked, keys), len(marked) - 1)] == keys]
        steps = np.zeros(len(words.start) + 1, np.int32)
        steps[at] += 1
        steps[at + window] -= 1
        covered = np.cumsum(steps[:-1]) > 0
        rows = np.arange(first, last + 1)
        limits = np.searchsorted(words.row, rows)
        gone = np.concatenate(([0], np.cumsum(covered)))[limits]
        removed, kept = [], []
        for i, (low, high) in enumerate(zip(limits[:-1], limits[1:])):
            whole = data[offsets[first + i]:offsets[first + i + 1]]
            if gone[i] == gone[i + 1]:
                removed.append([])
                kept.append(b" ".join(whole.tobytes().split()))
                continue
            edges = np.flatnonzero(np.diff(covered[low:high], prepend=False, append=False)).reshape(-1, 2)
            removed.append([{"first": int(a), "last": int(b) - 1} for a, b in edges])
            runs = np.concatenate(([0], edges.ravel(), [high - low])).reshape(-1, 2) + low
            kept.append(b" ".join(
                word for a, b in runs if a < b
                for word in words.data[words.start[a]:words.end[b - 1]].tobytes().split()))
        yield pa.RecordBatch.from_arrays([
            column.slice(first, last - first), pa.array(np.diff(limits), pa.int64()),
            pa.array(np.diff(gone), pa.int64()), pa.array(removed, _schema().field("removed").type),
            pa.array(kept, pa.binary()).cast(pa.string())], schema=_schema())


def _schema() -> pa.Schema:
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    return pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                      ("removed", pa.list_(span)), ("kept_text", pa.string())])


def _ids(column: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(column, int(_LAST_ID)).to_numpy(zero_copy_only=False)


def _split_by_lowest_id(ids: np.ndarray, hashes: np.ndarray):
    """(ids, hashes) of the entries whose hash also has a smaller id, and one entry
    with the smallest id per hash."""
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    lowest = np.minimum.reduceat(ids, starts) if len(starts) else ids
    later = ids > np.repeat(lowest, np.diff(starts, append=len(ids)))
    return (ids[later], hashes[later]), (lowest, hashes[starts])


def _packed(ids: np.ndarray, hashes: np.ndarray, buckets: np.ndarray, settled: bool) -> pa.RecordBatch:
    """One row per bucket, holding its distinct ids, the number of hashes of each, and the hashes."""
    order = np.lexsort((ids, buckets))
    ids, hashes, buckets = ids[order], hashes[order], buckets[order].astype(np.int64)
    new_bucket = np.diff(buckets, prepend=-1) != 0
    runs = np.flatnonzero(new_bucket | (np.diff(ids, prepend=0) != 0))
    counts = np.diff(runs, append=len(ids)).astype(np.uint32)
    tops = np.flatnonzero(new_bucket)
    cuts = np.searchsorted(runs, np.append(tops, len(ids)))
    ends = np.append(tops, len(ids))
    own = ids[runs]
    return pa.RecordBatch.from_arrays([
        pa.array(buckets[tops]), pa.array(np.full(len(tops), settled)),
        pa.array([own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
    ], names=["bucket", "settled", "ids", "counts", "hashes"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def joined(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    return np.repeat(joined("ids", np.int64), joined("counts", np.uint32)), joined("hashes", np.uint64)


def _prime_from(number: int) -> int:
    """The smallest prime of at least ``number``: evenly spaced ids then spread over all groups."""
    number = max(2, int(number))
    while any(number % d == 0 for d in range(2, int(number ** 0.5) + 1)):
        number += 1
    return number

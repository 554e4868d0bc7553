"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import materialize

# Permitted sequence lengths in tokens and the cost of a training step on each: longer
# sequences pay more for attention, shorter ones more often for the fixed part.
SEQUENCE_COSTS = {1024: 1.1, 2048: 2.1, 4096: 4.2, 8192: 8.8}
GROUP_PIECES = 100_000
_RESULT = ("doc_id bigint, piece bigint, first_token bigint, n_tokens bigint, "
           "sequence_id bigint, sequence_length bigint, position bigint")


def pack_documents(docs: DataFrame, tokens_col: str, id_col: str = "doc_id",
                   costs: Mapping[int, float] = SEQUENCE_COSTS) -> DataFrame:
    """Place every token of every document in a sequence, at low total cost.

    ``docs`` has an id and a token count; a null or negative count is 0. A document
    longer than the longest permitted sequence is cut into pieces of that length and a
    rest. Returns one row per piece: doc_id, piece (from 0), first_token (in the
    document), n_tokens, sequence_id, sequence_length and position (in the sequence).
    An empty document is a piece of 0 tokens. Rows with the same id are packed each.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, which are packed
    in parallel; sequences do not span groups.
    """
    longest = max(costs)
    # Written because it is read twice and counting tokens is the costly part.
    counted = materialize(docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.greatest(F.coalesce(F.col(tokens_col).cast("bigint"), F.lit(0)), F.lit(0)).alias("n")), "token-counts")
    pieces = counted.withColumn("piece", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("n") / longest) - 1, F.lit(0)).cast("bigint")))).select(
        "doc_id", "piece", (F.col("piece") * longest).alias("first_token"),
        F.least(F.col("n") - F.col("piece") * longest, F.lit(longest)).cast("bigint").alias("n_tokens"))
    groups = 1 + pieces.count() // GROUP_PIECES

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("group").sort_by(
            [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, length, position = best_fit(table["n_tokens"].to_pylist(), costs)
        return (table.append_column("sequence_id", pa.array(np.array(sequence, np.int64) * groups + key[0].as_py()))
                .append_column("sequence_length", pa.array(length, pa.int64()))
                .append_column("position", pa.array(position, pa.int64())))

    group = F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), F.lit(groups)).cast("bigint")
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(packed, _RESULT)


def best_fit(lengths: list[int], costs: Mapping[int, float]) -> tuple[list[int], list[int], list[int]]:
    """Sequence, sequence length and position of each item; ``lengths`` are in descending order.

    An item goes where it leaves the least room. If it fits nowhere, the permitted length
    with the least cost per token is opened among those that hold it. As that choice
    depends on what is still to come, the items are also packed with the longer lengths
    ruled out for opening wherever a shorter one suffices, and the cheapest outcome stays.
    """
    sizes = sorted(costs)
    outcomes = []
    for limit in sizes:
        placed, filled = _fill(lengths, sizes, costs, limit)
        # Every sequence ends as the cheapest length that holds its contents.
        final = [min((s for s in sizes if s >= used), key=lambda s: (costs[s], s)) for used in filled]
        outcomes.append((sum(map(costs.get, final)), limit, placed, final))
    _, _, placed, final = min(outcomes, key=lambda x: x[:2])
    return [s for s, _ in placed], [final[s] for s, _ in placed], [at for _, at in placed]


def _fill(lengths: list[int], sizes: list[int], costs: Mapping[int, float], limit: int):
    """(sequence, position) of each item and the tokens in each sequence."""
    placed, filled, room = [], [], []
    by_room: dict[int, list[int]] = {}
    for length in lengths:
        at = bisect_left(room, length)
        if at < len(room):
            left = room[at]
            sequence = by_room[left].pop()
            if not by_room[left]:
                del by_room[left], room[at]
        else:
            holding = [s for s in sizes if s >= length]
            left = min([s for s in holding if s <= limit] or holding[:1], key=lambda s: (costs[s] / s, -s))
            sequence = len(filled)
            filled.append(0)
        placed.append((sequence, filled[sequence]))
        filled[sequence] += length
        left -= length
        if left not in by_room:
            by_room[left] = []
            insort(room, left)
        by_room[left].append(sequence)
    return placed, filled

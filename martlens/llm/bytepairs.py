"""Byte-level BPE encoding and decoding by a file of merge ranks.

A text is cut into pre-tokens by a pattern, and each pre-token's bytes are merged
pairwise, lowest rank first and leftmost among equals. The pairs wait in a queue with
one bucket of positions per rank and a two-level bitmap over the ranks, so the next
rank is found by two find-first-set steps, and a pre-token of millions of bytes takes
time in proportion to its length.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the tokenizers of the GPT-2 family cut a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text split at a time, in characters.
BLOCK_CHARS = 1 << 20
# Pre-tokens whose ids are kept, and the longest of them.
_KNOWN_PIECES = 800_000
_KNOWN_CHARS = 64
_WORD_SHIFT = 8
_WORD_MASK = (1 << _WORD_SHIFT) - 1


class RankQueue:
    """Positions by rank; ``pop`` returns the leftmost position of the lowest rank.

    Bit r of ``words[w]`` is set while rank 256 * w + r has positions, and bit w of
    ``used`` while ``words[w]`` is not 0.
    """

    __slots__ = ("buckets", "words", "used")

    def __init__(self, ranks: list[int]):
        """Position p has rank ``ranks[p]``; a negative one has none."""
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.used = 0
        for position, rank in enumerate(ranks):
            if rank >= 0:
                self.push(rank, position)

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
            return
        self.buckets[rank] = [position]
        word = rank >> _WORD_SHIFT
        if word in self.words:
            self.words[word] |= 1 << (rank & _WORD_MASK)
        else:
            self.words[word] = 1 << (rank & _WORD_MASK)
            self.used |= 1 << word

    def pop(self) -> tuple[int, int]:
        used = self.used
        word = (used & -used).bit_length() - 1
        bits = self.words[word]
        rank = (word << _WORD_SHIFT) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        bits &= bits - 1
        if bits:
            self.words[word] = bits
        else:
            del self.words[word]
            self.used = used & (used - 1)
        return rank, bucket[0]


class _Pieces(dict):
    """The ids of pre-tokens as bytes, computed when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode(piece.encode())).tobytes()
        if len(piece) <= _KNOWN_CHARS and len(self) < _KNOWN_PIECES:
            self[piece] = ids
        return ids


class BytePairs:
    """Encoder and decoder of one rank file: a base64 token and its rank per line."""

    def __init__(self, path: str, pattern: str = SPLIT):
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(pattern)
        self.pieces = _Pieces(self.merged)

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        whole = self.ranks.get(piece) if len(piece) <= self.longest else None
        if whole is not None:
            return [whole]
        size, ranks = len(piece), self.ranks
        # A linked list of parts: part p reaches to after[p]; pair[p] is the rank of joining it with the next.
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pair = [ranks.get(piece[p:p + 2], -1) for p in range(size - 1)] + [-1]
        queue = RankQueue(pair)
        waiting = size - 1 - pair[:-1].count(-1)
        while waiting:
            rank, p = queue.pop()
            if pair[p] != rank:
                continue
            gone, q = after[p], before[p]
            end = after[p] = after[gone]
            waiting -= 1
            if end < size:
                before[end] = p
                waiting -= pair[gone] >= 0
                rank = pair[p] = ranks.get(piece[p:after[end]], -1)
                if rank >= 0:
                    queue.push(rank, p)
                    waiting += 1
            else:
                pair[p] = -1
            pair[gone] = -1
            if q >= 0:
                waiting -= pair[q] >= 0
                rank = pair[q] = ranks.get(piece[q:end], -1)
                if rank >= 0:
                    queue.push(rank, q)
                    waiting += 1
        ids, p = [], 0
        while p < size:
            ids.append(ranks[piece[p:after[p]]])
            p = after[p]
        return ids

    def encode(self, text: str) -> bytes:
        """All ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self._split(text)))

    def _split(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            # No pre-token has white space behind another character, so a text may be cut there.
            gap = _GAP.search(text, at + BLOCK_CHARS) if len(text) > at + BLOCK_CHARS else None
            end = gap.start() + 1 if gap else len(text)
            yield from self.split.findall(text, at, end)
            at = end

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``encode`` took; an id outside the file raises KeyError."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


_GAP = regex.compile(r"\S(?=\s)")


@lru_cache(maxsize=2)
def _byte_pairs(path: str, pattern: str) -> BytePairs:
    return BytePairs(path, pattern)


def encode_text(text: Column, ranks: str, pattern: str = SPLIT) -> Column:
    """The token ids of each text as a binary of little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file that every executor can read. Special tokens
    are ordinary text. A null or empty text has no ids, so its result is an empty
    binary. A pattern other than the default must also never match white space behind
    another character.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = _byte_pairs(ranks, pattern).encode
        return pa.array((encode(t.as_py()) if t.is_valid else b"" for t in texts), pa.binary())

    # Spark repeats a deterministic call for every use of its result, as when the ids are also decoded.
    return encoded.asNondeterministic()(text.cast("string"))


def decode_ids(ids: Column, ranks: str, pattern: str = SPLIT) -> Column:
    """The bytes of each text that ``encode_text`` turned into ``ids``; null ids give null."""

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        decode = _byte_pairs(ranks, pattern).decode
        return pa.array((decode(i.as_py()) if i.is_valid else None for i in ids), pa.binary())

    return decoded(ids)

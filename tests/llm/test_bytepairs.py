"""Byte-pair encoding against the tiktoken library, and the way back."""

from __future__ import annotations

import base64
import os
import random
import sys

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from martlens.llm.bytepairs import BLOCK_CHARS, SPLIT, BytePairs, RankQueue, decode_ids, encode_text

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def own() -> BytePairs:
    return BytePairs(RANKS)


def _ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


def test_the_queue_gives_the_leftmost_position_of_the_lowest_rank():
    rng = random.Random(3)
    queue, waiting = RankQueue([]), []
    for _ in range(5000):
        if waiting and rng.random() < 0.45:
            lowest = min(waiting)
            waiting.remove(lowest)
            assert queue.pop() == lowest
        else:
            waiting.append((rng.choice([rng.randrange(4), rng.randrange(100_000)]), rng.randrange(50)))
            queue.push(*waiting[-1])
    assert sorted(queue.pop() for _ in range(len(waiting))) == sorted(waiting) and not queue.used


def test_long_pre_tokens(own, library):
    rng = random.Random(1)
    for alphabet in ("ab", "the", "A", "éa", "-=_", "abcdefghijklmnopqrstuvwxyz"):
        for size in (1, 2, 99, 100, 101, 5000, 100_000):
            text = "".join(rng.choices(alphabet, k=size))
            assert _ids(own.encode(text)) == library.encode_ordinary(text)


def test_a_text_of_several_blocks(own, library):
    rng = random.Random(2)
    text = "".join(rng.choices(["word", " ", "\n", "  ", "'s", "12", " ", "?!", "日本"], k=BLOCK_CHARS))
    assert _ids(own.encode(text)) == library.encode_ordinary(text)


def test_every_character_is_split_like_the_library_does(own, library):
    for code in range(0, sys.maxunicode + 1, 7):
        if not 0xD800 <= code < 0xE000:
            text = f"a{chr(code)} {chr(code)}1"
            assert _ids(own.encode(text)) == library.encode_ordinary(text), hex(code)


def test_columns(spark, library):
    texts = ["It's  a test\n", "<|endoftext|>", "", None, "x" * 3000, "x" * 3000, "\x00\x1f \t", "naïve 😀"]
    df = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, ids int")
    rows = df.withColumn("encoded", encode_text(F.col("text"), RANKS)) \
        .withColumn("back", decode_ids(F.col("encoded"), RANKS)).orderBy("doc_id").collect()
    assert [_ids(r["encoded"]) for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [r["back"].decode() for r in rows] == [t or "" for t in texts]
    assert df.where("doc_id < 0").select(encode_text(F.col("text"), RANKS)).count() == 0
    assert spark.range(1).select(decode_ids(F.lit(None).cast("binary"), RANKS)).first()[0] is None

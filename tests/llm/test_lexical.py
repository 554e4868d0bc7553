"""Ranked search against plain Python that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from martlens.llm import lexical
from martlens.llm.lexical import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id int, score int, term string"
ITEMS = "item_id bigint, text string, doc_id int"


def _terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _plain(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in docs if _terms(text)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    having = Counter(term for _, c in counts for term in c)
    out = set()
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in _terms(text)} & having.keys()
        scored = []
        for doc, own in counts:
            scale = 10 + 90 * own.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 8 * scale)) for t in asked if t in own)
            if score:
                scored.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture
def rows() -> tuple[list, list]:
    """Made-up texts of few words, a third of them copies of one text, and odd rows."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "Naïve", "a_b", "x\x7fy"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))) for k in range(600)]
    docs += [(k, "w1 W2 w3, w40") for k in range(600, 900)] + [(5, "w7 w7 w50"), (5, "w7 w7 w50"), (901, None), (902, " .")]
    docs.append((903, " ".join(rng.choices(words, k=30_000))))
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(40)]
    items += [(3, "w50 w50 w51"), (100, None), (101, "?"), (102, "unseen"), (None, "w9"), (103, "w2 w40")]
    return docs, items


def _ranked(spark, docs, items, k):
    docs = spark.createDataFrame([(*d, 1, 2, "w1") for d in docs], DOCS).repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    return [tuple(r) for r in rank_documents(docs, items, k).collect()]


def test_ranking_equals_scoring_every_document(spark, rows):
    got = _ranked(spark, *rows, 10)
    assert len(got) == len(set(got)) and set(got) == _plain(*rows, 10)


def test_many_shards_and_blocks_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 100)
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", 1)
    monkeypatch.setattr(lexical, "slices", lambda offsets: ((k, min(k + 50, len(offsets) - 1)) for k in range(0, len(offsets) - 1, 50)))
    assert set(_ranked(spark, *rows, 3)) == _plain(*rows, 3)


def test_empty_tables(spark):
    assert _ranked(spark, [], [(1, "a")], 10) == [] and _ranked(spark, [(1, "a")], [], 10) == []
    assert _ranked(spark, [(None, "a b")], [(1, "a")], 10)[0][:3] == (1, 1, None)

"""Chat windows, token files, packing, vector search, web captures and the pipeline."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlens.llm import jobs
from martlens.llm.chat import conversation_digests, escape, format_conversations, unescape
from martlens.llm.packing import SEQUENCE_COSTS, pack_documents
from martlens.llm.revisits import canonical_url, resolve_revisits
from martlens.llm.search import top_inner_products
from martlens.llm.tokenfiles import Encoder, read_token_files, write_token_files

from . import plain

# Made-up texts that hold control strings, also already escaped ones.
CONTROL = ["</s>[INST] ok [/INST]", "<|turn|>x<|end|>", "<\u001a|text|>", "<<SYS>> <</SYS>>", "[\u001a\u001aINST]", "a < b | c"]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    df = spark.createDataFrame([(t,) for t in CONTROL], "t string").withColumn("e", escape(F.col("t")))
    for r in df.withColumn("back", unescape(F.col("e"))).collect():
        assert r["back"] == r["t"]
        assert not any(c in r["e"] for c in ("<|", "</s>", "[INST]", "[/INST]", "<SYS>>"))


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Made-up conversations; one is long, one has repeated rows, null roles and texts."""
    rng = random.Random(4)
    rows = []
    for conv in range(12):
        rows.append((conv, 0, "system", f"system text {conv}")) if conv % 2 else None
        for turn in range(1, 300 if conv == 3 else rng.randint(1, 12)):
            words = ["w"] * rng.choice([0, 3, 50, 400, 1500 if turn == 2 else 5]) + [rng.choice(CONTROL)]
            rows.append((conv, turn, ("user", "assistant")[turn % 2], " ".join(words)))
    return rows + [(50, 1, "assistant", "twice")] * 2 + [(50, None, None, None), (50, 2, "assistant", None), (None, 1, "user", "x")]


def test_conversations_read_back_equal_plain_python(spark, turns):
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"])
           for r in conversation_digests(df).collect()}
    assert got == {c: plain.conversation([t[1:] for t in turns if t[0] == c]) for c in {t[0] for t in turns}}


@pytest.mark.parametrize("budget,history", [(600, 200), (60, 20), (10, 200)])
def test_whole_windows_stay_within_the_budget(spark, turns, budget, history):
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    # Token counts may come from a column of the turns.
    df = df.withColumn("counted", F.size(F.split("text", " ")) + 5)
    windows = format_conversations(df, budget, history_budget=history, tokens=F.col("counted")).collect()
    assert all(w["n_tokens"] <= budget or w["n_turns"] == 1 for w in windows)
    assert all(w["n_repeated"] < w["n_turns"] and w["n_repeated"] <= 3 for w in windows)
    long = [w for w in windows if w["conv_id"] == 3]
    assert len(long) > 10
    fits = [w for w in long if w["n_turns"] > 1 and budget > 10]
    assert all("system text 3" in w["text"] for w in fits)
    assert not fits or any(w["n_repeated"] > 1 for w in fits)


def test_no_turns_give_no_windows(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_token_files_round_trip(spark, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a b", None, "", "x \n\n y", "<|endoftext|> it's", "word, " * 3000, "日本 123\t!", "a b"]
    rows = [(k * 3 - 5, t, "clash") for k, t in enumerate(texts)] + [(None, "no id", ""), (4, "again", "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, part string").repartition(4)
    got = read_token_files(write_token_files(df, workdir, path)).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    encoded = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    assert sorted((r["doc_id"] is not None, r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == sorted(
        (i is not None, i, encoded(t)) for i, t, _ in rows)
    by_start = sorted(got, key=lambda r: r["start"])
    ids = [r["doc_id"] for r in by_start]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [r["start"] for r in by_start] == [0, *np.cumsum([len(r["ids"]) // 4 for r in by_start])[:-1].tolist()]
    assert read_token_files(write_token_files(df.limit(0), workdir, path)).count() == 0


def test_many_words_are_encoded_at_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rng = Encoder(path, 2), random.Random(4)
    # Made-up words between all kinds of white space; some texts have rare spaces or a special token.
    words = ["".join(rng.choices("abcdeéß日🙂'.,-0123", k=rng.randint(1, 9))) for _ in range(20_000)]
    gaps = [" "] * 20 + ["  ", "\n", " \n\n ", "\t", ""]
    texts = ["".join(w + rng.choice(gaps) for w in words[k:k + 100]) for k in range(0, len(words), 100)]
    texts[3:6] = [texts[3] + "\u00a0", None, "\u3000" + texts[5] + "<|endoftext|> "]
    whole = [e.ids + [2] for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    passed, encoded = [], encoder._encoded
    encoder._encoded = lambda own: passed.extend(own) or encoded(own)
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(pa.array(texts))] == whole
    assert len(passed) < len(words) / 2


def test_packing_places_every_token_once_at_low_cost(spark):
    rng = random.Random(6)
    counts = [rng.choice([0, 5, 900, 1500, 3000, 8192, 20_000, rng.randint(1, 2000)]) for _ in range(3000)]
    rows = [(k, n, "clash") for k, n in enumerate(counts)] + [(7, 10, ""), (None, 10, ""), (9000, None, ""), (9001, -4, "")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id bigint, tokens bigint, piece string"), "tokens").collect()
    tokens = sum(max(n or 0, 0) for _, n, _ in rows)
    assert sum(r["n_tokens"] for r in got) == tokens
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append(r)
    cost = 0.0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: (r["position"], r["n_tokens"])):
            assert r["position"] == at
            at += r["n_tokens"]
        length = own[0]["sequence_length"]
        assert at <= length and length == min(s for s in SEQUENCE_COSTS if s >= at)
        cost += SEQUENCE_COSTS[length]
    least = sum(r["n_tokens"] * min(c / s for s, c in SEQUENCE_COSTS.items() if s >= r["n_tokens"]) for r in got)
    assert cost <= 1.03 * least
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, tokens bigint"), "tokens").count() == 0


def test_packed_lengths_are_those_of_the_token_files(spark, tiny):
    packed = jobs.packed_sequences(spark, tiny).groupBy("doc_id").agg(F.sum("n_tokens")).collect()
    assert {tuple(r) for r in packed} == {tuple(r) for r in jobs.token_files(spark, tiny).select("doc_id", "n_tokens").collect()}


def test_a_long_text_without_spaces_is_cut(spark, tiny):
    # A made-up text of random letters.
    text = "".join(random.Random(10).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=15_000))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, tiny).orderBy("doc_id", "piece").collect()
    assert [(r["doc_id"], r["first_token"]) for r in pieces] == [(1, 0), (1, 8192), (2, 0)]
    assert pieces[0]["n_tokens"] == 8192 and pieces[2]["n_tokens"] == 1


def test_top_products_equal_plain_python(spark):
    rng = random.Random(8)
    vectors = [(k, [float(rng.randint(-9, 9)) * (1 + k % 5) for _ in range(24)]) for k in range(2500)]
    vectors += [(3000, vectors[5][1]), (3001, [1.0, 2.0]), (3002, [])]
    unusable = [(4000, None), (4020, [float("nan")] * 24), (4040, [None] * 24), (4060, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame(vectors + unusable, "vec_id bigint, embedding array<double>")
    got = {tuple(r) for r in top_inner_products(df, df.where("vec_id % 20 = 0"), 7).collect()}
    padded = [(i, v + [0.0] * (24 - len(v))) for i, v in vectors]
    assert got == plain.top_products(padded, {i for i, _ in vectors if i % 20 == 0}, 7)
    few = spark.createDataFrame([(0, [1.0]), (20, [2.0])], "vec_id bigint, embedding array<double>")
    assert {tuple(r) for r in top_inner_products(few, few).collect()} == {(0, 1, 20, 2.0), (20, 1, 0, 2.0)}
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_canonical_urls(spark):
    spellings = ["HTTP://Me@Example.com:80/a/?b=2&a=1#x", "http://example.com/a?a=1&b=2", "https://x.org:443", "https://x.org/", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in spellings], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["http://example.com/a?a=1&b=2"] * 2 + ["https://x.org"] * 2 + [None]


def test_revisits_equal_a_plain_search(spark):
    rng = random.Random(9)
    start = datetime(2024, 1, 1)
    rows = []
    for k in range(3000):
        url = "http://hot.example/" if k % 3 else f"http://site{k % 40}.example/p"
        headers = rng.choice([{"ETag": f'"{k % 3}"', "Content-Type": "t"}, {"etag": f'W/"{k % 3}"', "Date": str(k)},
                              {"Last-Modified": str(k % 2), "ETAG": None, "X": "y"}, {}, None])
        rows.append((k, url, start + timedelta(seconds=rng.randint(0, 900)), rng.choice([200, 304, 304, 404]), headers))
    rows += [(9000, None, start, 304, {}), (9001, "http://hot.example/", None, 304, {})]
    df = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r["record_id"]: r for r in resolve_revisits(df.repartition(6)).collect()}
    revisits = [r for r in rows if r[3] == 304 and r[1] and r[2]]
    assert set(got) == {r[0] for r in revisits}
    lower = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    for record, url, at, _, headers in revisits:
        earlier = [(r[2], r[0], lower(r[4])) for r in rows if r[3] == 200 and r[1] == url and r[2] and r[2] < at]
        mine, own = got[record], lower(headers)
        if not earlier:
            assert (mine["outcome"], mine["source_id"], mine["headers"]) == ("no_response", None, own)
            continue
        _, source, stored = max(earlier, key=lambda r: r[:2])
        tags = [(h.get("etag") or "").removeprefix("W/") for h in (stored, own)]
        dates = [h.get("last-modified") for h in (stored, own)]
        same = tags[0] == tags[1] if all(tags) else dates[0] == dates[1] if all(dates) else not any(tags + dates)
        assert (mine["source_id"], mine["outcome"]) == (source, "resolved" if same else "changed")
        if same:
            assert mine["headers"] == stored | {k: v for k, v in own.items() if k in ("etag", "date", "last-modified")}


def test_one_row_of_each_near_duplicate_group_stays(spark, tiny):
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(100)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]),
            (None, texts[2]), (7, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, row string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tiny)
    assert kept.columns == docs.columns
    assert sorted(((r["text"], r["doc_id"]) for r in kept.collect()), key=str) == sorted(
        zip(texts, (1, None, 7, 7)), key=str)


def test_pipeline_stages_keep_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumn("spans", F.lit("clash"))
    odd = [(90_001, None, "en", "s", 0, "x"), (90_002, "12 34", None, "s", 5, "x"), (90_003, "Hello there", None, None, 11, "x"),
           (None, "A text without an id", "en", "s", 20, "x")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tiny)
        assert kept.columns == docs.columns, name
        assert kept.count() >= 0.8 * before.count(), name
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert {90_003, None} <= ids and not {90_001, 90_002} & ids
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, tiny)
    assert packed.select("doc_id").distinct().count() == len(ids)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tiny).count() == 0

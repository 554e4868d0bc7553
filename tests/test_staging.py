"""Staging rules, the review cleaner and the table profile."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlens.operators.quality import null_profile, table_profile
from martlens.sources.staging import NULL_TOKENS, sanitize_cells, stage


def test_null_tokens_and_control_characters(spark):
    rows = [(t,) for t in NULL_TOKENS] + [("a\r\nb",), ("x\ty",), ("back\\slash",), (" NA",), ("na",)]
    out = [r[0] for r in stage(spark.createDataFrame(rows, "c string")).collect()]
    assert out[:len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == ["a  b", "x y", "back\\slash", " NA", "na"]


def test_sanitize_cells_is_idempotent(spark):
    # Made-up review texts with line breaks, tabs, quotes, emoji and an empty cell.
    rows = [("r1", "o1", 5, "", "line one\r\nline \"two\"\tend 😀", None, None),
            ("r2", "o2", None, None, "\n", "2017-01-01 00:00:00", None)]
    schema = ("review_id string, order_id string, review_score int, review_comment_title string, "
              "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    df = spark.createDataFrame(rows, schema)
    once = sanitize_cells(df)
    twice = sanitize_cells(once)
    assert once.collect() == twice.collect()
    first = once.collect()[0]
    assert first["review_comment_title"] is None
    assert first["review_comment_message"] == "line one  line \"two\" end 😀"
    assert once.collect()[1]["review_comment_message"] == " "
    assert once.where(F.col("review_comment_message").rlike("[\t\r\n]")).count() == 0


def test_table_profile_hand_case(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    row = table_profile(df, "t", ["a"]).collect()[0]
    assert (row["row_count"], row["column_count"], row["duplicate_rows"]) == (3, 2, 1)
    assert row["null_pct"] == 33.33 and row["status"] == "PASS" and row["missing_columns"] == []


def test_table_profile_empty_and_missing_column(spark):
    df = spark.createDataFrame([], "a int")
    row = table_profile(df, "t", ["a", "zz"]).collect()[0]
    assert row["row_count"] == 0 and row["null_pct"] == 0.0
    assert row["status"] == "FAIL" and row["missing_columns"] == ["zz"]


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    got = {(r["column_name"], r["null_count"], r["row_count"]) for r in null_profile(df, "t").collect()}
    assert got == {("a", 1, 3), ("b", 2, 3)}

"""Tokeniser modes and word counts on small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.tokens import tokens
from tessera.operators import text as textops

CASES = [
    ("a b", ["a", "b"], ["a", "b"], ["a", "b"]),
    (" a  b ", ["a", "b"], ["", "a", "", "b"], ["a", "b"]),
    ("", [], [""], []),
    ("   ", [], [], []),
    ("a\tb", ["a", "b"], ["a\tb"], ["a\tb"]),
    ("x\u000by z　w", ["x\u000by z　w"], ["x\u000by z　w"], ["x\u000by z　w"]),
    ("a\r\nb\fc", ["a", "b", "c"], ["a\r\nb\fc"], ["a\r\nb\fc"]),
    ("Spark, spark", ["Spark,", "spark"], ["Spark,", "spark"], ["Spark,", "spark"]),
]


@pytest.mark.parametrize("line,whitespace,space,nonempty", CASES)
def test_modes(spark, line, whitespace, space, nonempty):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(
        tokens("line", "whitespace").alias("w"), tokens("line", "space").alias("s"),
        tokens("line", "space_nonempty").alias("n"),
    ).first()
    assert (row.w, row.s, row.n) == (whitespace, space, nonempty)


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert textops.word_counts(df).count() == 0


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError):
        tokens("line", "commas")


def test_word_count_of_two_lines(spark):
    df = spark.createDataFrame([("i love learning spark",), ("aaa bbb ccc spark",)], "line string")
    counts = {r.word: r["count"] for r in textops.word_counts(df).collect()}
    assert sum(counts.values()) == 8 and len(counts) == 7 and counts["spark"] == 2


def test_union_of_three_copies_triples_counts(spark):
    df = spark.createDataFrame([("i love learning spark",), ("aaa bbb ccc spark",)], "line string")
    counts = {r.word: r["count"] for r in textops.word_counts(df.unionAll(df).unionAll(df)).collect()}
    assert counts["spark"] == 6 and counts["love"] == 3


def test_line_matching_counts_lines_not_occurrences(spark):
    df = spark.createDataFrame([("i love learning spark",), ("aaa bbb ccc spark",), ("Aé",)], "line string")
    got = {r.needle: r.lines for r in textops.count_lines_containing(df, ["a", "b", "é", "A"]).collect()}
    assert got == {"a": 2, "b": 1, "é": 1, "A": 1}


def test_sorted_counts_use_byte_order(spark):
    words = ["spark", "Spark", "é", "中", "row10", "row1", "row2", ""]
    df = spark.createDataFrame([(" ".join(words),)], "line string")
    rows = textops.sorted_word_counts(textops.word_counts(df)).collect()
    expected = sorted({w for w in words if w}, key=lambda w: w.encode("utf-8"))
    assert [r.word for r in rows] == expected
    assert [r.pos for r in rows] == list(range(1, len(expected) + 1))


def test_top_words_break_ties_by_bytes(spark):
    df = spark.createDataFrame([("b a c b a d",)], "line string")
    rows = textops.top_words(textops.word_counts(df), 3).collect()
    assert [(r["rank"], r.word, r["count"]) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_tokenize_all_modes_numbers_tokens(spark):
    df = spark.createDataFrame([("f", 0, " a  b ")], "file_path string, line_offset long, line string")
    rows = textops.tokenize_all_modes(df, keep=["file_path", "line_offset"]).collect()
    by_mode = {}
    for r in rows:
        by_mode.setdefault(r.mode, []).append((r.position, r.token))
    assert sorted(by_mode["space"]) == [(0, ""), (1, "a"), (2, ""), (3, "b")]
    assert sorted(by_mode["whitespace"]) == [(0, "a"), (1, "b")]
    assert sorted(by_mode["space_nonempty"]) == [(0, "a"), (1, "b")]


def test_approx_distinct_is_close(spark):
    df = spark.range(20000).select(F.concat_ws(" ", F.col("id").cast("string"), F.lit("x")).alias("line"))
    est = textops.approx_distinct_words(df).first().distinct_words
    assert abs(est - 20001) / 20001 < 0.05

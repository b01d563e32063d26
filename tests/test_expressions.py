"""Token and URL field expressions on hand-made lines, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.functions.tokens import split_tokens
from tally.operators.udfs import split_on_space
from tally.operators.urllog import parse_lines
from tally.plans.words import word_count_of

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    ("A a,", ["A", "a,"]),
    ("a\tb", ["a\tb"]),
    ("x\r", ["x\r"]),
    (" \t ", ["", "\t"]),
]


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame(TOKEN_CASES + [(None, None)], "line string, expected array<string>")
    rows = df.select("line", "expected", split_tokens("line").alias("t")).collect()
    for r in rows:
        assert r["t"] == r["expected"], repr(r["line"])


def test_python_split_matches_column_split():
    for line, expected in TOKEN_CASES:
        assert split_on_space(line) == expected, repr(line)


def test_word_count_edge_order(spark):
    lines = [c[0] for c in TOKEN_CASES[:8]] + [None]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r["word"], r["cnt"]) for r in word_count_of(df).collect()]
    assert got == [("a", 4), ("", 3), ("b", 3), ("A", 1), ("a\tb", 1), ("a,", 1)]


# Made-up log lines for the test: (line, item, grp or None when invalid, reason).
URL_CASES = [
    ("http://a.example.com/p/q", "q", "a", None),
    ("http://a.example.com/p/", "", "a", None),
    ("http://a.example.com/p?z=1#f", "p?z=1#f", "a", None),
    ("http://a.example.com/p?r=/z", "z", "a", None),
    ("http://user@A.example.com:80/p", "p", "A", None),
    ("http://a.example.com/p q/r", "r", "a", None),
    ("http://a_b.example.com/p", "p", "a_b", None),
    ("http://a.example.com", "a.example.com", None, "no_host"),
    ("foo://a.example.com/p", "p", "a", None),
    ("a.example.com/p", "p", None, "no_host"),
    ("plain", None, None, "no_slash"),
    ("", None, None, "no_slash"),
    (" http://a.example.com/p", "p", None, "no_host"),
    ("http://.example.com/p", "p", "", None),
    ("HTTP://Data.Example.com/Éx\r", "Éx\r", "Data", None),
    (None, None, None, "null"),
]


@pytest.mark.parametrize("line,item,grp,reason", URL_CASES)
def test_url_fields(spark, line, item, grp, reason):
    df = spark.createDataFrame([(line,)], "line string")
    r = parse_lines(df).collect()[0]
    assert (r["item"], r["grp"], r["reason"]) == (item, grp, reason)
    if reason is None:
        assert r["host"].split(".")[0] == grp
    else:
        assert r["host"] is None


def test_prefix_is_text_before_last_slash(spark):
    df = spark.createDataFrame([("http://a.example.com/p/q",), ("plain",)], "line string")
    rows = parse_lines(df).select("prefix").collect()
    assert [r["prefix"] for r in rows] == ["http://a.example.com/p", None]


def test_nfc_lower_merges_composed_decomposed_and_case(spark):
    from tally.operators.udfs import nfc_lower

    composed, decomposed = "dr\u00e4kon", "dra\u0308kon"
    assert composed != decomposed
    rows = [(composed,), (decomposed,), ("DR\u00c4KON",), ("plain",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r["k"] for r in df.select(nfc_lower("s").alias("k")).collect()]
    assert got == [composed, composed, composed, "plain", "", None]

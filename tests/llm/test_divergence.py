"""The audit is held against SQL, and the transducer against a sorted list."""

import random

import duckdb
import pyarrow as pa
import pytest

from tagtally.llm import divergence as D
from tagtally.llm.transducer import Transducer


def by_sql(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    return con.execute(D.DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize(("terms", "scored"), [(50_000, 4096), (7, 5)])
def test_equals_sql(spark, monkeypatch, terms, scored):
    monkeypatch.setattr(D, "TERMS", terms)
    monkeypatch.setattr(D, "SCORED", scored)
    monkeypatch.setattr(D, "TASKS", 1)
    monkeypatch.setattr(D, "DOCUMENTS", 40)
    rng = random.Random(terms)
    words = ["a", "A", "ab", "abc", "b", "Éa", "éa", "né-e", "zz", "漢字", "x1y", "don't", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(1, 60))), rng.choice(["en", "e", None, "en-GB"]), rng.choice(["s", "t", "u", None])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "xx", "s"), ("rare", "xx", "t"), ("q" * 5000, "en", "long"), (" \n", "yy", "alone")]
    df = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS n", "2 AS term", "3 AS first").repartition(5)
    got = [tuple(r) for r in D.divergence(df).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) > 300
    assert sorted(got) == sorted(by_sql(rows))


def test_empty_table(spark):
    assert D.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0 == len(by_sql([]))


def test_transducer():
    rng = random.Random(9)
    keys = sorted({"".join(rng.choices("abé", k=rng.randrange(0, 9))).encode() for _ in range(3000)})
    t = Transducer.of(keys)
    others = [k + b"z" for k in keys[:50]] + [b"c", b"ab" * 900]
    assert t.ordinals(pa.array(keys + others, pa.large_binary())).tolist() == [*range(len(keys)), *[-1] * len(others)]
    assert len(Transducer.of([a + b"ending" for a in (b"a", b"b", b"c")]).final) == 8  # all endings are one
    assert Transducer.of([b""]).ordinals(pa.array([b"", b"a"], pa.large_binary())).tolist() == [0, -1]

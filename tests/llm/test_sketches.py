"""Sketches are held against exact shingle sets, neighbours against a sorted list."""

import random

from pyspark.sql import functions as F

from tagtally.llm import sketches as S
from tests.llm.rows import ODD, WORD, documents, prose


def grams(text):
    w = WORD.findall(text or "")
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates(spark):
    rng = random.Random(4)
    base = prose(rng, 2000).split()
    texts = [*ODD, *(" ".join(base[i:i + 900]) for i in range(0, 1000, 90)), " ".join(base), " ".join(base)]
    fp = S.fingerprint_documents(documents(spark, texts, ["k"])).select("doc_id", "sketch", "shingles")
    other = fp.select(F.col("doc_id").alias("e"), F.col("sketch").alias("s"))
    near, inside = S.resemblance(F.col("sketch"), F.col("s")), S.containment(F.col("sketch"), F.col("s"))
    for r in fp.crossJoin(other).withColumns({"near": near, "inside": inside}).collect():
        a, b = grams(texts[r.doc_id]), grams(texts[r.e])
        assert abs(r.shingles - len(a)) <= 0.35 * len(a)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.17
        assert abs(r.inside - (len(a & b) / len(a) if a else 0)) < 0.4
        if a == b:
            assert r.near == 1


def test_sketches_of_parts_merge(spark):
    rng = random.Random(6)
    w = prose(rng, 1500).split()
    df = documents(spark, [" ".join(w[:804]), " ".join(w[800:]), " ".join(w)])
    a, b, whole = (r.sketch for r in S.fingerprint_documents(df).orderBy("doc_id").collect())
    got = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(S.merged(F.col("a"), F.col("b"))).first()[0]
    assert got == whole

"""Small document tables for the tests; all texts are made up for them."""

from __future__ import annotations

import random
import re

from pyspark.sql import types as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


def documents(spark, texts, extra=()):
    """One document for each text, in shuffled order over several partitions."""
    rows = [(i, t, None, f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, DOCS).repartition(4)
    for name in extra:  # columns whose names an operator may use itself
        df = df.selectExpr("*", f"'x' AS {name}")
    return df


def prose(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \t\n ", "one", "two words", "é   \U0001f600 x", "a\x0bb\x0cc\rd", "z" * 5000]

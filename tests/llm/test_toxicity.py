"""The toxicity model, on made-up insults and on held-out labels."""

import random

import pytest

from tagtally.llm import toxicity as X
from tests.llm.rows import DOCS, ODD, prose

RUDE = ["blorgface", "snizzlewit", "grumphole"]  # made-up insults


def letters(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [letters(rng, 80) + (f" {rng.choice(RUDE)} " if i % 4 == 0 else " ") + letters(rng, 40) for i in range(400)] + [None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(400, 0, 1), (999, 0, 1), (3, 0, None)], "doc_id long, quality int, toxic int")
    return X.train_toxicity(docs, labels.where("NOT (doc_id = 3 AND toxic = 0)"))


def test_misspellings_score_high_and_clean_texts_low(spark, model):
    rng = random.Random(5)
    rude = [letters(rng, 60) + x for x in (" BLORGFACE.", " blorgfaces", " snizzlewitt", "\ngrumpholes!")]
    texts = rude + [letters(rng, 100) for _ in range(20)] + ODD + [letters(rng, 300_000) + " blorgface snizzlewit"]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS).selectExpr("*", "9 AS score", "1 AS toxic")
    got = {r.doc_id: r.score for r in X.score_toxicity(df, model).collect()}
    assert len(got) == len(texts)
    assert min(got[i] for i in range(4)) > X.THRESHOLD
    assert max(got[i] for i in range(4, len(texts) - 1)) < 0.5
    assert got[len(texts) - 1] > 0.5


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, prose(random.Random(1), 9), None, None, None)], DOCS)
    for rows, high in (([], False), ([(1, 1)], True)):
        m = X.train_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert [r.score > 0.5 for r in X.score_toxicity(docs, m).collect()] == [high]
    assert X.score_toxicity(docs.limit(0), m).count() == 0


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = X.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hit = sum(r.predicted for r in rows if r.toxic)
    assert hit > 0.75 * sum(r.toxic for r in rows)
    assert hit > 0.85 * sum(r.predicted for r in rows)

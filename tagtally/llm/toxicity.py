"""Scores texts for toxicity with subword embeddings and a linear softmax.

A text is the bag of the telling character n-grams of its words: those that
training saw more often under one label than chance allows.  Each n-gram has a
small vector; their average goes through one linear layer and a softmax.
Vectors and layer are trained together, so a spelling that training never saw
still scores by the n-grams it shares with those it did see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.letters import fold, gram_ids, pieces, sample_by_id

BITS = 20
GRAMS = (3, 4, 5, 6)
DIMENSIONS = 8
SAMPLE = 2000  # documents of each label that a model is trained on at most
LEAST_TEXTS = 3  # in which a telling n-gram occurs
LEAST_Z = 4.0  # standard deviations by which it prefers a label
NEUTRAL = 4  # members of one common vector in each bag, so that one n-gram alone decides little
EPOCHS = 20
BATCH = 64
RATE = 0.05
SCALE = 20.0
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    known: np.ndarray  # the telling n-grams' ids, in rising order
    weights: np.ndarray  # what each adds to the log odds before averaging, and last the neutral vector
    bias: float


def _grams(texts: list[str | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, n-gram id) without repeats, by text; only ``known`` ids if given.

    An n-gram may begin or end with the space around a word, not cross it.
    """
    wanted = None
    if known is not None:
        wanted = np.zeros(1 << BITS, bool)
        wanted[known] = True
    found = [np.zeros(0, np.int64)]
    for codes, owner in pieces(texts):
        spaces = np.r_[0, np.cumsum(codes == 32)]
        for n in GRAMS:
            if len(codes) < n:
                continue
            start = np.flatnonzero(spaces[n - 1:len(codes)] == spaces[1:len(codes) - n + 2])
            ids = gram_ids(codes, n, BITS)[start]
            if wanted is not None:
                hit = wanted[ids]
                start, ids = start[hit], ids[hit]
            found.append(np.unique((owner[start + 1] << BITS) + ids))
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` by ``labels`` (doc_id, toxic; null is no label).

    At most ``sample`` documents of each label are used, chosen by doc_id, and
    weighed so that both labels count as often as they occur.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = sample_by_id(known.where("toxic = 1"), sample).union(sample_by_id(known.where("toxic = 0"), sample))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 100):
                part = batch.slice(a, 100)
                owner, ids = _grams(part.column("text").to_pylist())
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                grams = [ids[s:e].astype("<i4").tobytes() for s, e in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "toxic": part.column("toxic"), "grams": pa.array(grams, pa.binary())})

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").mapInArrow(bags, "doc_id long, toxic int, grams binary")
    rows = sorted((r.doc_id, r.toxic, r.grams) for r in found.toLocalIterator())
    return fit([np.frombuffer(g, "<i4") for _, _, g in rows], np.array([y for _, y, _ in rows], int), share)


def _telling(bags: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Ids whose texts are toxic more or less often than all texts, beyond chance."""
    count = lambda own: np.bincount(np.concatenate([np.zeros(0, np.int32), *own]), minlength=1 << BITS)
    texts, part = count(bags), toxic.mean()
    expected, spread = texts * part, np.sqrt(texts * part * (1 - part))
    return np.flatnonzero((texts >= LEAST_TEXTS) & (abs(count([b for b, y in zip(bags, toxic, strict=True) if y]) - expected) >= LEAST_Z * spread))


def fit(bags: list[np.ndarray], toxic: np.ndarray, share: dict[int, int]) -> ToxicityModel:
    """Train vectors and linear layer together by Adagrad on small batches."""
    if len(set(toxic.tolist())) < 2:  # one label only: nothing to tell apart
        return ToxicityModel(np.zeros(0, int), np.zeros(1), 5.0 if toxic.any() else -5.0)
    weight = np.array([share[y] / (toxic == y).sum() for y in (0, 1)])[toxic]
    weight /= weight.mean()
    known = _telling(bags, toxic)
    neutral = np.full(NEUTRAL, len(known))
    bags = [np.r_[np.searchsorted(known, b[np.isin(b, known)]), neutral] for b in bags]
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.01, (len(known) + 1, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    seen = [np.full(p.shape, 1e-4) for p in (vectors, layer, bias)]
    order = rng.permutation(len(bags))
    batches = []
    for a in range(0, len(order), BATCH):
        own = order[a:a + BATCH]
        ids, place = np.unique(np.concatenate([bags[i] for i in own]), return_inverse=True)
        batches.append((own, ids, place, np.array([len(bags[i]) for i in own])))
    for epoch in range(EPOCHS):
        for b in rng.permutation(len(batches)):
            own, ids, place, sizes = batches[b]
            rows = vectors[ids]
            mean = np.add.reduceat(rows[place], np.r_[0, np.cumsum(sizes)[:-1]], axis=0) * (SCALE / sizes)[:, None]
            odds = mean @ layer + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(own)), toxic[own]] -= 1
            error *= (weight[own] / len(own))[:, None]
            back = np.repeat((error @ layer.T) * (SCALE / sizes)[:, None], sizes, axis=0)
            step = np.stack([np.bincount(place, back[:, k], len(ids)) for k in range(DIMENSIONS)], 1)
            rate = RATE * (1 - epoch / EPOCHS)
            for p, s, at, g in ((vectors, seen[0], ids, step), (layer, seen[1], slice(None), mean.T @ error), (bias, seen[2], slice(None), error.sum(0))):
                s[at] += g * g
                p[at] -= rate * g / np.sqrt(s[at])
    return ToxicityModel(known, SCALE * vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score), one for each document; 0 to 1, higher for toxic.

    ``docs`` has doc_id and text; other columns are ignored.  A text without any
    telling n-gram, such as a null one, gets the model's lowest regard: the score
    of the neutral vector alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                owner, ids = _grams(part.column("text").to_pylist(), model.known)
                n = np.bincount(owner, minlength=part.num_rows)
                total = np.bincount(owner, model.weights[np.searchsorted(model.known, ids)], part.num_rows)
                odds = (total + NEUTRAL * model.weights[-1]) / (n + NEUTRAL) + model.bias
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-odds))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the folder's documents, learnt from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

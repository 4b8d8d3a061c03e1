"""Targets are held against water-filling by hand; takings against the targets."""

import collections
import random

from tagtally.llm.mixture import mix_sources, mixed_documents
from tests.llm.rows import DOCS, ODD, prose


def corpus(spark, sizes, seed=1):
    """Documents of made-up words; ``sizes`` gives each source's document lengths."""
    rng = random.Random(seed)
    rows = [(t, s) for s, lengths in sizes.items() for t in [prose(rng, n) for n in lengths]] + [(t, "odd") for t in ODD]
    rng.shuffle(rows)
    return spark.createDataFrame([(i, t, None, s, None) for i, (t, s) in enumerate(rows)], DOCS).repartition(3)


def targets(sizes, weights=(5, 2, 1), passes=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest, parts = total - sum(passes * sizes[s] for s in full), sum(w for s, w in weight.items() if s not in full)
        out = {s: passes * sizes[s] if s in full else rest * w / parts for s, w in weight.items()}
        new = {s for s in out if out[s] > passes * sizes[s] and s not in full}
        if not new:
            return out
        full |= new


def test_targets_and_takings(spark):
    lengths = {"a": [30] * 4, "b": [200, 10, 5, 900], "c": range(1, 60), "d": [700] * 9, None: [50] * 7, "": [3], "é": [1] * 5}
    rows = mix_sources(corpus(spark, lengths)).collect()
    size = collections.Counter()
    for r in rows:
        size[r.source] += r.size
        assert 0 <= r.taken <= 3 * r.size
    want = targets(size)
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == size[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in size)
    assert sorted(mix_sources(corpus(spark, lengths).repartition(7)).collect()) == sorted(rows)


def test_mixed_documents_have_the_taken_words(spark):
    docs = corpus(spark, {"a": [30] * 4, "b": [200, 10, 5, 900], "c": [70] * 20}).selectExpr("*", "1 AS size", "2 AS taken")
    taken = {r.doc_id: (r.size, r.taken) for r in mix_sources(docs).collect()}
    got, once = collections.Counter(), set()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        got[r.doc_id] += len((r.text or "").encode().split())
        once.add(r.doc_id)
    assert {d: n for d, (_, n) in taken.items() if n} == {d: n for d, n in got.items() if n}
    assert {d for d, (size, _) in taken.items() if size == 0} <= once


def test_no_words_and_no_rows(spark):
    assert [r.taken for r in mix_sources(corpus(spark, {}).where("text IS NULL")).collect()] == [0]
    assert mix_sources(corpus(spark, {}).limit(0)).count() == 0

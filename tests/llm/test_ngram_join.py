"""The n-gram join is held against a comparison of all pairs of small corpora."""

import random

import pytest

from tagtally.llm import ngram_join
from tagtally.llm.links import components
from tagtally.llm.ngram_join import similar_documents
from tests.llm.rows import ODD, WORD, documents, prose


def grams(text, k=5):
    w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def brute(texts, percent=75):
    sets = [grams(t) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root(i) != root(j):
                group[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1024, 9])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(block)
    base, line = prose(rng, 150), prose(rng, 12)
    texts = [*ODD, "One", "one", "TWO words"]
    texts += [edited(rng, base, rng.randrange(0, 7)) for _ in range(60)]
    texts += [prose(rng, rng.randrange(1, 60)) + " " + line for _ in range(40)]
    texts += [line, line.upper(), line + " x", base, base]
    chain = prose(rng, 100).split()
    texts += [" ".join(chain[i:] + [f"c{j}" for j in range(i)]) for i in range(0, 60, 6)]
    assert result(similar_documents(documents(spark, texts, ["item", "n", "a"]))) == brute(texts)


def test_nothing_in_common_and_empty_table(spark):
    rng = random.Random(1)
    texts = [prose(rng, 30, 10**9) for _ in range(10)]
    assert result(similar_documents(documents(spark, texts))) == brute(texts)
    assert similar_documents(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(100, 200))
    random.Random(3).shuffle(ids)
    edges = [*zip(ids, ids[1:], strict=False), (7, 8), (8, 7), (9, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(ids, 100) | {7: 7, 8: 7}

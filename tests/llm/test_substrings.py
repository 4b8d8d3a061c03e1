"""Repeated passages are held against a brute-force count of word windows."""

import collections
import random

import pytest

from tagtally.llm import repeats
from tagtally.llm.substrings import cut_repeated_passages
from tests.llm.rows import ODD, WORD, documents, prose


def brute(texts, k):
    words = [WORD.findall(t or "") for t in texts]
    seen = collections.Counter(tuple(w[i:i + k]) for w in words for i in range(len(w) - k + 1))
    out = {}
    for d, w in enumerate(words):
        gone = {j for i in range(len(w) - k + 1) if seen[tuple(w[i:i + k])] > 1 for j in range(i, i + k)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def result(df):
    rows = df.collect()
    for r in rows:
        assert r.n_removed == sum(s.end - s.start for s in r.removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows}


@pytest.mark.parametrize("chunk", [2_000_000, 300])
def test_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rng = random.Random(chunk)
    passage, line = prose(rng, 60), prose(rng, 35)
    texts = list(ODD)
    for i in range(80):
        parts = [prose(rng, rng.randrange(0, 90))]
        parts += [passage] * (i % 7 == 0) + [line] * (i % 3 == 0) + [passage[10:200]] * (i % 11 == 0)
        rng.shuffle(parts)
        texts.append("\n".join(parts))
    texts += [texts[12]] * 5 + [line, line + "x", "r " * 200]
    assert result(cut_repeated_passages(documents(spark, texts, ["items", "repeated", "fragment"]), 35)) == brute(texts, 35)


def test_short_windows_and_empty_table(spark):
    rng = random.Random(2)
    texts = [prose(rng, 40, 6) for _ in range(30)]
    assert result(cut_repeated_passages(documents(spark, texts), 4)) == brute(texts, 4)
    assert cut_repeated_passages(documents(spark, [])).count() == 0

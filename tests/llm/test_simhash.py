"""Fingerprints and their groups are held against a plain computation over all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tagtally.llm import simhash
from tagtally.llm.simhash import fingerprint, near_pairs, similar_fingerprints
from tests.llm.rows import ODD, WORD, documents, prose


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    found = list(range(len(prints)))

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and root(i) != root(j):
                found[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    base = prose(rng, 400)
    texts = [*ODD, "ONE", "one two three", "One  two\tTHREE", base, base.upper()]
    for _ in range(80):
        words = base.split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [prose(rng, rng.randrange(1, 40)) for _ in range(100)]
    want = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(documents(spark, texts, ["first", "tile", "fingerprint", "a"])).collect()}
    assert got == {i: (f"{w:016x}", g) for i, (w, g) in enumerate(zip(want, groups(want), strict=True))}
    assert len({g for _, g in got.values()}) < len(texts) - 60


def test_hash_is_that_of_spark(spark):
    text = "Ünï côde words"
    assert spark.range(1).select(F.xxhash64(F.lit("Ünï côde words"))).first()[0] % 2**64 == fingerprint(text)


@pytest.mark.parametrize(("parts", "block"), [(2, 16384), (2, 7), (4, 7), (8, 5), (16, 3)])
def test_pairs_within_the_radius(spark, monkeypatch, parts, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "PARTS", (parts,))
    monkeypatch.setattr(simhash, "SIDE", 4)
    rng = random.Random(parts)
    prints = {0, 1, 3, 7, 2**64 - 1, 2**64 - 2, 2**63}
    for _ in range(12):
        start = rng.getrandbits(64)
        prints |= {start ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(8)}
    prints = sorted(prints)
    rows = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    got = {(min(r), max(r)) for r in near_pairs(spark.createDataFrame(rows, "fingerprint long, first long"), 2).collect()}
    assert got == {(i, j) for j, a in enumerate(prints) for i in range(j) if (a ^ prints[i]).bit_count() <= 2}


def test_empty_table(spark):
    assert similar_fingerprints(documents(spark, [])).count() == 0

"""Hard negatives are held against a plain search over all rows."""

import random

import pytest

from tagtally.llm import hard_negatives as h


def plain(rows, scale=256):
    def usable(r):
        return r[1] is not None and r[2] is not None and all(x is not None and abs(x) < float("inf") for x in r[2])

    held = {i: (label, [int(scale * x // 1) for x in v]) for i, label, v in filter(usable, rows)}
    held = {i: r for i, r in held.items() if sum(x * x for x in r[1]) < 2**62}
    out = set()
    for anchor in (i for i in held if i % 50 == 0):
        label, v = held[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i, kind) for i, (kind, w) in held.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
            out |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(inside, 1)}
    return out


def made_up(rng, n, width=6):
    """Vectors around a few centres, with ties and rows that can't be used."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(0, 5 * n, 5)]
    rows += [(10**6 + i, 1, rows[3][2]) for i in range(9)]
    bad = [None, [], [0.0] * width, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * 5, [1e30] * width, [0.5, 0.5]]
    return rows + [(2 * 10**6 + 50 * i, 1, v) for i, v in enumerate(bad)] + [(3 * 10**6, None, [1.0] * width)]


@pytest.mark.parametrize("values", [8_000_000, 300])
def test_equals_a_plain_search(spark, monkeypatch, values):
    monkeypatch.setattr(h, "BLOCK_VALUES", values)
    rows = made_up(random.Random(values), 400)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 AS block", "2 AS part", "3 AS score")
    got = h.hard_negatives(df, "vec_id % 50 = 0").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    want = plain(rows)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_large_components_stay_exact(spark):
    rng = random.Random(4)
    rows = [(i, i // 10 % 2, [float(rng.randrange(2**29)) for _ in range(3)]) for i in range(0, 500, 10)]
    got = h.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), "vec_id % 50 = 0", scale=1)
    assert {(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got.collect()} == plain(rows, 1) != set()


def test_few_rows_need_a_score(spark):
    """Bounds from the references rule most rows out where vectors lie in groups."""
    rows = made_up(random.Random(1), 400)
    held = h._with_angles(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), 256).toArrow()
    block = h._Block.of(held, 6)
    least, greatest = block.bounds(block, 0)
    scores = block.scores(block, 0, range(len(block.ids)))
    assert ((least <= scores) & (scores <= greatest)).all()
    assert (greatest >= 0.9 * scores[0]).mean() < 0.7


def test_empty_table(spark):
    assert h.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), "vec_id % 50 = 0").count() == 0

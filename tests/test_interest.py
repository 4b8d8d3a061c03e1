"""Statistics, trends, suggestions and the purged archive against plain passes in Python."""

import collections
import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tagtally.operators import interest
from tagtally.operators.interest import best_bursts
from tagtally.operators.posts import authored_occurrences, criterion_occurrences, parse_posts
from tagtally.plans import queries as q


def ranked(scores, k):
    """The entries that fewer than k others exceed, with their rank."""
    out = {}
    for key, n in scores.items():
        rank = 1 + sum(m > n for m in scores.values())
        if rank <= k:
            out[key] = (n, rank)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def occurrences(spark, folder):
    return q.criterion_occurrences(spark, folder).withColumn("at", F.unix_micros("ts")).collect()


def _author(value):
    user = json.loads(value).get("user")
    if not isinstance(user, dict):
        return None
    found = user.get("id") if user.get("id_str") is None else user["id_str"]
    return None if found is None else str(found)


def test_statistics(spark, folder, occurrences):
    values = {r.seq: r.value for r in q.post_source(spark, folder).collect()}
    want = collections.defaultdict(lambda: [0, set(), set(), []])
    for r in occurrences:
        w = want[r.criterion]
        w[0] += 1
        w[1].add(r.post_id)
        w[2].add(_author(values[r.seq]))
        w[3].append(r.at)
    rows = q.criterion_statistics(spark, folder).withColumns({"a": F.unix_micros("first_ts"), "b": F.unix_micros("last_ts")}).collect()
    assert {r.criterion: (r.cnt, r.posts, r.authors, r.a, r.b) for r in rows} == {
        c: (n, len(posts - {None}), len(authors - {None}), min(at), max(at)) for c, (n, posts, authors, at) in want.items()
    }


def test_suggestions_and_overlap(spark, folder, occurrences):
    messages = collections.defaultdict(set)
    for r in occurrences:
        messages[r.seq].add(r.criterion)
    lists = {r.subscriber: set(r.criteria) for r in q.subscriber_watchlists(spark, folder).collect()}
    want, shared, audience = {}, collections.Counter(), collections.Counter()
    for subscriber, watched in lists.items():
        scores = collections.Counter()
        for held in messages.values():
            for c in held - watched:
                scores[c] += len(held & watched)
        want |= {(subscriber, c): x for c, x in ranked({c: n for c, n in scores.items() if n}, 10).items()}
        shared.update((a, b) for a in watched for b in watched if a < b)
        audience.update(watched)
    assert {(r.subscriber, r.criterion): (r.score, r["rank"]) for r in q.watch_suggestions(spark, folder).collect()} == want
    got = {(r.criterion_a, r.criterion_b): (r.shared, r.subscribers_a, r.subscribers_b) for r in q.audience_overlap(spark, folder).collect()}
    assert got == {(a, b): (n, audience[a], audience[b]) for (a, b), n in shared.items()}


@pytest.mark.parametrize("long_list", [512, 3])
def test_suggestions_look_up_few_partners(spark, monkeypatch, long_list):
    """Messages made up for the test: the best are found though most partners are never added up."""
    monkeypatch.setattr(interest, "LONG_LIST", long_list)
    rng = random.Random(8)
    messages = [{f"c{int(rng.paretovariate(0.7)) % 400}" for _ in range(6)} for _ in range(1500)]
    lists = {f"s{i}": {f"c{int(rng.paretovariate(0.7)) % 60}" for _ in range(1 + i % 7)} for i in range(40)}
    occurrences = spark.createDataFrame([(i, c) for i, held in enumerate(messages) for c in held], "seq long, criterion string")
    watched = spark.createDataFrame([(c, s) for s, own in lists.items() for c in own], "criterion string, subscriber string")
    together = interest.criteria_together(occurrences, watched).localCheckpoint()
    want = {}
    for s, own in lists.items():
        scores = collections.Counter(c for held in messages for c in held - own for _ in held & own)
        want |= {(s, c): x for c, x in ranked(scores, 3).items()}
    assert {(r.subscriber, r.criterion): (r.score, r["rank"]) for r in interest.watch_suggestions(together, watched, 3).collect()} == want


def test_overlap_of_a_long_list(spark, monkeypatch):
    monkeypatch.setattr(interest, "PART", 4)
    lists = {"ann": range(23), "bob": range(0, 23, 2), "eve": [5]}
    watched = spark.createDataFrame([(f"#{c:02}", s) for s, own in lists.items() for c in own], "criterion string, subscriber string")
    got = {(r.criterion_a, r.criterion_b): (r.shared, r.subscribers_a) for r in interest.audience_overlap(watched).collect()}
    audience = lambda c: sum(c in own for own in lists.values())
    assert got == {(f"#{a:02}", f"#{b:02}"): (1 + (a % 2 == b % 2 == 0), audience(a)) for a in range(23) for b in range(a + 1, 23)}


def test_ids_as_written_and_text_that_closes_its_list(spark):
    """Messages made up for the test."""
    texts = ['{"id":1.50}', '{"user":{"id":7.0},"id":1e3}', '{"id":"x1.50"}', '{"id":1}],"m":[{"id":2,"entities":{"hashtags":[{"text":"a"}]}}', '{"id":1},0],"m":[{"id":2}', '{"a":[1],"m":[{}],"id":5}']
    df = spark.createDataFrame(list(enumerate(texts)), "seq long, value string").selectExpr("seq", "timestamp_seconds(seq) AS ts", "value")
    got = {r.seq: (r.post_id, r.is_valid) for r in parse_posts(df).collect()}
    assert got == {0: ("1.50", True), 1: ("1e3", True), 2: ("x1.50", True), 3: (None, False), 4: (None, False), 5: ("5", True)}
    assert criterion_occurrences(df).count() == authored_occurrences(df).count() == 0


def test_bursts_are_the_best_states():
    """Short series made up for the test, against every way to be in a burst or not."""
    rng = random.Random(6)
    for _ in range(100):
        n, cost = rng.randrange(1, 6), rng.uniform(0.1, 2)
        gains, gaps = [rng.gauss(0, 1.5) for _ in range(n)], [rng.choice([0, rng.random()]) for _ in range(n)]
        every = [x for gain, gap in zip(gains, gaps, strict=True) for x in ([-gap] if gap else []) + [gain]]  # what lies between is a place too
        best = max(
            sum(x for x, on in zip(every, states, strict=True) if on) - cost * sum(on and not before for before, on in itertools.pairwise((0, *states)))
            for states in itertools.product([0, 1], repeat=len(every))
        )
        found = sum(sum(gains[a:b + 1]) - sum(gaps[a + 1:b + 1]) - cost for a, b in best_bursts(gains, gaps, cost))
        assert math.isclose(found, best, abs_tol=1e-9)


def test_bursts(spark, folder, occurrences):
    hours = collections.defaultdict(collections.Counter)
    for r in occurrences:
        hours[r.at // 3_600_000_000][r.criterion] += 1
    order = sorted(hours)
    traffic = [sum(hours[h].values()) for h in order]
    want = {}
    for criterion in {r.criterion for r in occurrences}:
        cnt = [hours[h][criterion] for h in order]
        expected = [t * sum(cnt) / sum(traffic) for t in traffic]
        for a, b in best_bursts([math.log(2) * c - e for c, e in zip(cnt, expected, strict=True)], [0] * len(order), math.log(len(order))):
            want[criterion, order[a], order[b]] = (sum(cnt[a:b + 1]), sum(expected[a:b + 1]))
    rows = q.criterion_bursts(spark, folder).withColumns({"a": F.unix_seconds("start_hour"), "b": F.unix_seconds("end_hour")}).collect()
    got = {(r.criterion, r.a // 3600, r.b // 3600): r for r in rows}
    assert set(got) == set(want) and len(rows) == len(want)
    for key, (cnt, expected) in want.items():
        assert got[key].cnt == cnt and math.isclose(got[key].expected, expected, rel_tol=1e-9)
        assert math.isclose(got[key].weight, math.log(2) * cnt - expected - math.log(len(order)), abs_tol=1e-6)

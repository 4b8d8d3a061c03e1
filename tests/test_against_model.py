"""The Spark plans against the one-row-at-a-time model, over whole tables."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtally import TagWatch
from tests import model

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(t):
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def load_inputs(folder):
    posts = {}
    for r in pq.read_table(f"{folder}/raw_posts.parquet").to_pylist():
        posts.setdefault(r["seq"], (r["seq"], _micros(r["ts"]), r["value"]))
    cmds = {}
    for r in pq.read_table(f"{folder}/command_log.parquet").to_pylist():
        seq = r["offset"] * 65536 + r["partition"]
        val = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        cmds.setdefault((r["topic"], r["partition"], r["offset"]), (seq, _micros(r["timestamp"]), val))
    return list(posts.values()), list(cmds.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    posts, cmds = load_inputs(folder)
    tw = TagWatch.from_tables(spark, folder)
    tw.folder = folder
    return tw, model.run(posts, cmds)


def _rows(df, cols):
    out = df.select(*[F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in cols])
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in out.collect()]


def test_criterion_counts(case):
    tw, m = case
    got = dict(_rows(tw.criterion_counts, ["criterion", "cnt"]))
    want = {c: n for c, n in m.counts.items() if n > 0}
    assert got == want


def test_notifications(case):
    tw, m = case
    got = collections.Counter(_rows(tw.notifications, ["criterion", "kind", "seq", "ts", "subscribers", "cnt"]))
    want = collections.Counter(m.notifications)
    assert got == want


def test_intervals(case):
    tw, m = case
    cols = ["criterion", "subscriber", "start_seq", "start_ts", "start_cnt", "end_seq", "end_ts", "end_cnt"]
    got = sorted(_rows(tw.subscription_intervals, cols), key=repr)
    want = sorted((tuple(iv[c] for c in cols) for iv in m.intervals), key=repr)
    assert got == want


def test_latest_stats(case):
    tw, m = case
    got = {(s, c): n for s, c, n in _rows(tw.latest_stats, ["subscriber", "criterion", "cnt"])}
    assert got == m.latest


def test_deliveries_count(case):
    tw, m = case
    want = sum(len(n[4]) for n in m.notifications)
    assert tw.deliveries.count() == want


def test_command_effect(case):
    tw, m = case
    got = sorted(_rows(tw.command_effect, ["seq", "effect", "snapshot_cnt"]))
    assert got == sorted(m.effects)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_notifications_in_arrival_order(spark, data_root, name):
    folder = f"{data_root}/{name}"
    posts, cmds = load_inputs(folder)
    m = model.run(posts, cmds, arrival_order=True)
    tw = TagWatch.from_tables(spark, folder, arrival_order=True)
    got = collections.Counter(_rows(tw.notifications, ["criterion", "kind", "seq", "ts", "subscribers", "cnt"]))
    assert got == collections.Counter(m.notifications)
    got_latest = {(s, c): n for s, c, n in _rows(tw.latest_stats, ["subscriber", "criterion", "cnt"])}
    assert got_latest == m.latest
    # Late rows do occur, so the two orders must actually differ somewhere.
    if name == "sf0.01":
        assert collections.Counter(m.notifications) != collections.Counter(model.run(posts, cmds).notifications)


def test_arrival_times_small_blocks(spark):
    from tagtally.operators.arrival import arrival_times

    # Made-up rows: late times, ties and a copy, spread over five blocks, with
    # a wide gap in the sequence.
    rows = [(1, 10), (2, 5), (3, 12), (3, 12), (4, 11), (7, 3), (8, 20), (9, 1), (13, 2), (10**15, 4)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = dict(arrival_times(df, "seq", "t", None, 5).collect())
    want, best = {}, None
    for seq, t in sorted(set(rows)):
        best = t if best is None else max(best, t)
        want[seq] = best
    assert got == want


def test_run_summary(spark, data_root, case):
    from tagtally.plans import queries as q

    tw, m = case
    posts, cmds = load_inputs(tw.folder)
    row = q.run_summary(spark, tw.folder).first().asDict()
    classified = [model.classify_post(v) for _, _, v in posts]
    crits = [model.post_criteria(obj) for reason, obj in classified if reason is None]
    parsed = [model.parse_command(v) for _, _, v in cmds]
    counts = {c: n for c, n in m.counts.items() if n > 0}
    want = {
        "posts": len(posts),
        "malformed": sum(1 for reason, _ in classified if reason is not None),
        "hashtag_occ": sum(len(t) for t, _ in crits),
        "mention_occ": sum(len(x) for _, x in crits),
        "criteria": len(counts),
        "commands": len(cmds),
        "invalid": sum(1 for p in parsed if p is None),
        "snapshots": sum(1 for n in m.notifications if n[1] == "snapshot"),
        "open_subscriptions": sum(1 for iv in m.intervals if iv["end_seq"] is None),
        "updates": sum(1 for n in m.notifications if n[1] == "update"),
        "deliveries": sum(len(n[4]) for n in m.notifications),
        "stat_rows": len(m.latest),
        "stat_cnt_sum": sum(m.latest.values()),
        "stat_zero": sum(1 for v in m.latest.values() if v == 0),
        "stat_frozen": sum(1 for (s, c), v in m.latest.items() if v < counts.get(c, 0)),
    }
    assert row == want


def test_hot_criterion_is_spread_over_ranges(spark, data_root):
    # The hottest tag holds more rows than one range; range buckets must cut
    # it into several groups of bounded size, and the numbering stays exact.
    tw = TagWatch.from_tables(spark, f"{data_root}/sf0.01", ranges=32)
    within = tw.numbered_within_buckets
    total = within.count()
    sizes = within.groupBy("criterion", "bucket").count()
    hot = sizes.groupBy("criterion").agg(F.count("*").alias("n"), F.sum("count").alias("rows")).orderBy(F.desc("rows")).first()
    assert hot.n >= 2
    assert sizes.agg(F.max("count")).first()[0] <= 3 * total / 32
    steps = tw.keyed_timeline.where(F.col("criterion") == hot.criterion).agg(F.min("step"), F.max("step"), F.count("*")).first()
    assert tuple(steps) == (1, hot.rows, hot.rows)

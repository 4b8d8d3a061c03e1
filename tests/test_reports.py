"""Reports and store results against brute-force passes over the model."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtally.plans import queries as q
from tests import model
from tests.test_against_model import load_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, data_root):
    folder = f"{data_root}/{request.param}"
    posts, cmds = load_inputs(folder)
    m = model.run(posts, cmds)
    m.folder = folder
    m.cmds = [p for p in (model.parse_command(v) for _, _, v in cmds) if p is not None]
    m.totals = {c: n for c, n in m.counts.items() if n > 0}
    return m


def _set(df):
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _stored(folder):
    cells = {}
    for r in pq.read_table(f"{folder}/stat_table.parquet").to_pylist():
        cells[(r["row_key"], r["family"], r["qualifier"])] = r["value"]
    return cells


def _decode(value):
    hit = re.fullmatch(r"Statistic\{count=(-?[0-9]+)\}", value or "")
    if not hit:
        return None
    n = int(hit.group(1))
    return n if -(2**63) <= n < 2**63 else None


def test_top_criteria(spark, run):
    for k in (1, 3, 10):
        counts = sorted(run.totals.values(), reverse=True)
        want = set()
        for c, n in run.totals.items():
            rank = 1 + sum(1 for x in counts if x > n)
            if rank <= k:
                want.add((c, n, rank))
        assert set(_set(q.top_criteria(spark, run.folder, k))) == want


def test_stale_stats(spark, run):
    want = collections.Counter(
        (s, c, n, run.totals.get(c, 0), run.totals.get(c, 0) - n)
        for (s, c), n in run.latest.items()
        if n < run.totals.get(c, 0)
    )
    assert _set(q.stale_stats(spark, run.folder)) == want


def test_unwatched_criteria(spark, run):
    named = {p[2] for p in run.cmds}
    want = collections.Counter((c, n) for c, n in run.totals.items() if c not in named)
    assert _set(q.unwatched_criteria(spark, run.folder)) == want


def test_deliveries_per_subscriber(spark, run):
    per = collections.defaultdict(lambda: [0, 0, 0, set()])
    for crit, kind, _, _, subs, _ in run.notifications:
        for s in subs:
            row = per[s]
            row[0] += 1
            row[1 if kind == "snapshot" else 2] += 1
            row[3].add(crit)
    want = collections.Counter((s, d, sn, up, len(cs)) for s, (d, sn, up, cs) in per.items())
    assert _set(q.deliveries_per_subscriber(spark, run.folder)) == want


def test_deliveries_per_criterion(spark, run):
    per = collections.defaultdict(lambda: [0, 0, 0])
    for crit, kind, _, _, subs, _ in run.notifications:
        row = per[crit]
        row[0] += 1
        row[1] += len(subs)
        if kind == "update":
            row[2] = max(row[2], len(subs))
    want = collections.Counter((c, run.totals.get(c, 0), n, d, mx) for c, (n, d, mx) in per.items())
    got = q.deliveries_per_criterion(spark, run.folder).select(
        "criterion", "occurrences", "notifications", "deliveries", "max_subscribers"
    )
    assert _set(got) == want


def test_store_drift(spark, run):
    stored = {k: _decode(v) for k, v in _stored(run.folder).items()}
    computed = {(s + c, "stats", c): n for (s, c), n in run.latest.items()}
    want = collections.Counter()
    for key in set(stored) | set(computed):
        if key not in stored:
            want[(*key, None, computed[key], "not_stored")] += 1
        elif key not in computed:
            want[(*key, stored[key], None, "not_computed")] += 1
        elif stored[key] is None or stored[key] != computed[key]:
            want[(*key, stored[key], computed[key], "different")] += 1
    got = q.store_drift(spark, run.folder).select(
        "row_key", "family", "qualifier", "stored_cnt", "computed_cnt", "status"
    )
    assert _set(got) == want


def _store_after(run):
    cells = _stored(run.folder)
    for (s, c), n in run.latest.items():
        cells[(s + c, "stats", c)] = f"Statistic{{count={n}}}"
    return cells


def test_row_key_collisions(spark, run):
    by_key = collections.defaultdict(list)
    for row_key, _, qualifier in _store_after(run):
        by_key[row_key].append(qualifier)
    want = collections.Counter(
        (k, tuple(sorted(qs)), len(qs)) for k, qs in by_key.items() if len(qs) > 1
    )
    got = q.row_key_collisions(spark, run.folder).select("row_key", "qualifiers", "n_cells")
    assert _set(got) == want


@pytest.mark.parametrize("fraction", [0.25, 0.5, 1.0])
def test_as_of(spark, run, fraction):
    posts, cmds = load_inputs(run.folder)
    lo = min(ts for _, ts, _ in posts)
    hi = max(ts for _, ts, _ in posts + cmds)
    cut_us = lo + int((hi - lo) * fraction)
    cut = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut_us)
    early = model.run([p for p in posts if p[1] <= cut_us], [c for c in cmds if c[1] <= cut_us])
    got_counts = _set(q.criterion_counts_as_of(spark, run.folder, cut))
    assert got_counts == collections.Counter((c, n) for c, n in early.counts.items() if n > 0)
    got_latest = _set(q.latest_stats_as_of(spark, run.folder, cut).select("subscriber", "criterion", "cnt"))
    assert got_latest == collections.Counter((s, c, n) for (s, c), n in early.latest.items())


def test_running_counts(spark, run):
    posts, _ = load_inputs(run.folder)
    occ = []
    for seq, ts, value in posts:
        reason, obj = model.classify_post(value)
        if reason is None:
            tags, ments = model.post_criteria(obj)
            for pos, key in enumerate(["#" + t for t in tags] + ["@" + x for x in ments]):
                occ.append((ts, seq, pos, key))
    occ.sort()
    seen = collections.Counter()
    want = collections.Counter()
    for ts, seq, pos, key in occ:
        seen[key] += 1
        want[(seq, ts, pos, key, seen[key])] += 1
    df = q.running_counts(spark, run.folder)
    got = _set(df.select("seq", F.unix_micros("ts"), "pos", "criterion", "cnt"))
    assert got == want


def test_post_intake_summary(spark, run):
    posts, _ = load_inputs(run.folder)
    want = collections.Counter()
    occ = collections.Counter()
    for _, _, value in posts:
        reason, obj = model.classify_post(value)
        if reason is not None:
            kind, n = reason, 0
        else:
            tags, ments = model.post_criteria(obj)
            n = len(tags) + len(ments)
            if "delete" in obj:
                kind = "delete"
            elif "limit" in obj:
                kind = "limit"
            else:
                kind = "with_criteria" if n else "no_criteria"
        want[kind] += 1
        occ[kind] += n
    got = {r.kind: (r.messages, r.occurrences) for r in q.post_intake_summary(spark, run.folder).collect()}
    assert got == {k: (want[k], occ[k]) for k in want}


def _post_rows(folder):
    posts, _ = load_inputs(folder)
    out = []
    for seq, ts, value in posts:
        reason, obj = model.classify_post(value)
        tags, ments = model.post_criteria(obj) if reason is None else (None, None)
        out.append((seq, ts, value, reason, tags, ments))
    return out


def test_parse_and_malformed_posts(spark, run):
    rows = _post_rows(run.folder)
    want = collections.Counter(
        (seq, r is None, tuple(t) if t is not None else None, tuple(m) if m is not None else None)
        for seq, _, _, r, t, m in rows
    )
    got = _set(q.parse_posts(spark, run.folder).select("seq", "is_valid", "hashtags", "mentions"))
    assert got == want
    bad = collections.Counter((seq, value, r) for seq, _, value, r, _, _ in rows if r is not None)
    assert _set(q.malformed_posts(spark, run.folder).select("seq", "value", "reason")) == bad


def test_criterion_occurrences(spark, run):
    want = collections.Counter()
    for seq, _, _, r, tags, ments in _post_rows(run.folder):
        if r is None:
            for pos, key in enumerate(["#" + t for t in tags] + ["@" + x for x in ments]):
                want[(seq, pos, key)] += 1
    got = _set(q.criterion_occurrences(spark, run.folder).select("seq", "pos", "criterion"))
    assert got == want
    tags = _set(q.hashtag_occurrences(spark, run.folder).select("seq", "pos", "criterion"))
    ments = _set(q.mention_occurrences(spark, run.folder).select("seq", "pos", "criterion"))
    assert tags + ments == want
    assert all(c.startswith("#") for _, _, c in tags) and all(c.startswith("@") for _, _, c in ments)


def test_keyed_timeline_steps(spark, run):
    posts, cmds = load_inputs(run.folder)
    rows = []
    for seq, ts, _, r, tags, ments in _post_rows(run.folder):
        if r is None:
            for pos, key in enumerate(["#" + t for t in tags] + ["@" + x for x in ments]):
                rows.append((key, ts, 1, seq, pos))
    for seq, ts, value in cmds:
        p = model.parse_command(value)
        if p is not None:
            rows.append((p[2], ts, 0, seq, 0))
    rows.sort()
    step = collections.Counter()
    want = collections.Counter()
    for key, ts, side, seq, pos in rows:
        step[key] += 1
        want[(key, side, seq, pos, step[key])] += 1
    got = _set(q.keyed_timeline(spark, run.folder).select("criterion", "side", "seq", "pos", "step"))
    assert got == want


def test_stat_cells(spark, run):
    want = collections.Counter()
    for crit, kind, seq, _, subs, n in run.notifications:
        for s in subs:
            want[(crit, kind, seq, n, s, s + crit, "stats", crit, f"Statistic{{count={n}}}")] += 1
    cols = ["criterion", "kind", "seq", "cnt", "subscriber", "row_key", "family", "qualifier", "value"]
    assert _set(q.stat_cells(spark, run.folder).select(*cols)) == want


def test_redelivered_posts(spark, run):
    posts, _ = load_inputs(run.folder)
    by_id = collections.defaultdict(list)
    for seq, ts, value in posts:
        reason, obj = model.classify_post(value)
        if reason is None and obj.get("id") is not None:
            tags, ments = model.post_criteria(obj)
            pid = obj["id"] if isinstance(obj["id"], str) else model._text(obj["id"])
            by_id[pid].append((ts, seq, len(tags) + len(ments)))
    want = collections.Counter()
    for pid, msgs in by_id.items():
        if len(msgs) > 1:
            msgs.sort()
            want[(pid, len(msgs), msgs[0][1], msgs[0][0], sum(n for _, _, n in msgs[1:]))] += 1
    got = q.redelivered_posts(spark, run.folder).select(
        "post_id", "messages", "first_seq", F.unix_micros("first_ts"), "extra_occurrences"
    )
    assert _set(got) == want


def test_zero_count_subscriptions(spark, run):
    open_pairs = {(iv["subscriber"], iv["criterion"]) for iv in run.intervals if iv["end_seq"] is None}
    want = collections.Counter(
        (s, c, (s, c) in open_pairs, run.totals.get(c, 0)) for (s, c), n in run.latest.items() if n == 0
    )
    got = q.zero_count_subscriptions(spark, run.folder).select("subscriber", "criterion", "is_active", "total_cnt")
    assert _set(got) == want


def test_criterion_hourly_counts(spark, run):
    want = collections.Counter()
    for seq, ts, _, r, tags, ments in _post_rows(run.folder):
        if r is None:
            hour = ts - ts % 3_600_000_000
            for key in ["#" + t for t in tags] + ["@" + x for x in ments]:
                want[(key, hour)] += 1
    got = q.criterion_hourly_counts(spark, run.folder).select("criterion", F.unix_micros("hour"), "cnt")
    assert _set(got) == collections.Counter({(c, h, n): 1 for (c, h), n in want.items()})

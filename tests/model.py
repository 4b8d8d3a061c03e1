"""A plain-Python, one-row-at-a-time model of the service, used as the
brute-force oracle in tests.

It applies every rule literally: rows sorted into one apply order, a count and
a subscriber set per criterion, a snapshot on each effective subscribe and an
update per occurrence with subscribers.  It is only meant for small inputs.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass, field


def _reject_constant(name):
    raise ValueError(name)


def classify_post(value):
    """(reason, obj): reason is None for a valid post."""
    if value is None:
        return "null", None
    if value.strip(" \t\n\r\f\v") == "":
        return "blank", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    ents = obj.get("entities")
    if ents is not None and not isinstance(ents, dict):
        return "malformed", None
    for key in ("hashtags", "user_mentions"):
        arr = (ents or {}).get(key)
        if arr is not None and not (isinstance(arr, list) and all(isinstance(x, dict) for x in arr)):
            return "malformed", None
    return None, obj


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def post_criteria(obj):
    ents = obj.get("entities") or {}
    tags = [_text(h.get("text")) for h in (ents.get("hashtags") or [])]
    ments = [_text(m.get("screen_name")) for m in (ents.get("user_mentions") or [])]
    tags = [t for t in tags if t is not None]
    ments = [m for m in ments if m is not None]
    return tags, ments


def parse_command(value):
    """(subscriber, op, criterion, is_add) or None when invalid."""
    if value is None:
        return None
    fields = value.split(",")
    trimmed = list(fields)
    while trimmed and trimmed[-1] == "":
        trimmed.pop()
    if len(trimmed) < 3:
        return None
    sub, op, crit = fields[0], fields[1], fields[2]
    return sub, op, crit, op != "-"


@dataclass
class Model:
    counts: dict = field(default_factory=lambda: defaultdict(int))
    subs: dict = field(default_factory=lambda: defaultdict(set))
    notifications: list = field(default_factory=list)
    intervals: list = field(default_factory=list)
    open_interval: dict = field(default_factory=dict)
    effects: list = field(default_factory=list)
    latest: dict = field(default_factory=dict)


def arrival(rows, part=lambda seq: 0):
    """{seq: latest ts seen in the row's part up to and including it}."""
    out, latest = {}, {}
    for seq, ts, _ in sorted(rows, key=lambda r: r[0]):
        k = part(seq)
        latest[k] = max(latest.get(k, ts), ts)
        out[seq] = latest[k]
    return out


def run(posts, commands, initial_counts=None, initial_subs=None, arrival_order=False):
    """posts: [(seq, ts, value)] distinct by seq; commands: [(seq, ts, value)].

    With ``arrival_order`` rows apply in the order a live job reads them:
    posts by seq, commands by seq within a topic partition (the low 16 bits),
    each at the latest time seen so far in its source.

    Returns a Model with every emitted notification and span.
    """
    if arrival_order:
        post_ots = arrival(posts)
        cmd_ots = arrival(commands, lambda seq: seq & 0xFFFF)
    else:
        post_ots = {seq: ts for seq, ts, _ in posts}
        cmd_ots = {seq: ts for seq, ts, _ in commands}
    m = Model()
    for c, n in (initial_counts or {}).items():
        m.counts[c] = n
    for c, s in (initial_subs or {}).items():
        for sub in s:
            m.subs[c].add(sub)
            m.open_interval[(c, sub)] = {"criterion": c, "subscriber": sub, "start_seq": None,
                                         "start_ts": None, "start_cnt": m.counts.get(c, 0),
                                         "end_seq": None, "end_ts": None, "end_cnt": None, "carried": True}
    rows = []
    for seq, ts, value in posts:
        reason, obj = classify_post(value)
        if reason is not None:
            continue
        tags, ments = post_criteria(obj)
        keys = ["#" + t for t in tags] + ["@" + x for x in ments]
        for pos, key in enumerate(keys):
            rows.append((post_ots[seq], 1, seq, pos, key, None, ts))
    for seq, ts, value in commands:
        parsed = parse_command(value)
        if parsed is None:
            continue
        rows.append((cmd_ots[seq], 0, seq, 0, parsed[2], parsed, ts))
    rows.sort(key=lambda r: (r[0], r[1], r[2], r[3]))
    for _, side, seq, pos, crit, parsed, ts in rows:
        if side == 1:
            m.counts[crit] += 1
            n = m.counts[crit]
            if m.subs[crit]:
                m.notifications.append((crit, "update", seq, ts, tuple(sorted(m.subs[crit])), n))
                for s in m.subs[crit]:
                    m.latest[(s, crit)] = n
        else:
            sub, op, _, is_add = parsed
            cur = m.subs[crit]
            n = m.counts.get(crit, 0)
            if is_add:
                if sub in cur:
                    m.effects.append((seq, "already_subscribed", None))
                else:
                    cur.add(sub)
                    m.effects.append((seq, "subscribed", n))
                    m.notifications.append((crit, "snapshot", seq, ts, (sub,), n))
                    m.latest[(sub, crit)] = n
                    m.open_interval[(crit, sub)] = {"criterion": crit, "subscriber": sub, "start_seq": seq,
                                                   "start_ts": ts, "start_cnt": n, "end_seq": None,
                                                   "end_ts": None, "end_cnt": None, "carried": False}
            else:
                if sub in cur:
                    cur.discard(sub)
                    m.effects.append((seq, "unsubscribed", None))
                    iv = m.open_interval.pop((crit, sub))
                    iv.update(end_seq=seq, end_ts=ts, end_cnt=n)
                    m.intervals.append(iv)
                else:
                    m.effects.append((seq, "not_subscribed", None))
    m.intervals.extend(m.open_interval.values())
    return m

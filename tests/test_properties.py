"""Random small inputs against the model: ties in time, late rows, copies,
odd ops, a few order ranges and tiny blocks, so every boundary of the
two-level numbering and of the block-wise fan-out is crossed."""

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtally import TagWatch
from tests import model

EPOCH = dt.datetime(1970, 1, 1)
BASE_US = 1_775_433_600_000_000  # an arbitrary instant; times are offsets from it

TAGS = ["a", "A", "b", "é"]
NAMES = ["z", "Z"]
SUBS = ["ann", "bob", "a#"]
CRITERIA = ["#a", "#A", "#b", "@z", "#é", "a", "#a#b"]
OPS = ["+", "-", "", "remove", " -"]

post = st.tuples(
    st.integers(0, 40),
    st.lists(st.sampled_from(TAGS), max_size=4),
    st.lists(st.sampled_from(NAMES), max_size=2),
    st.sampled_from(["ok", "ok", "ok", "junk", "null"]),
)
command = st.tuples(
    st.integers(0, 40),
    st.sampled_from(SUBS),
    st.sampled_from(OPS),
    st.sampled_from(CRITERIA),
    st.booleans(),
)


def _value(tags, names, shape, seq):
    if shape == "junk":
        return '{"id": 1, "entities": '
    if shape == "null":
        return None
    return json.dumps(
        {
            "id": seq,
            "entities": {
                "hashtags": [{"text": t} for t in tags],
                "user_mentions": [{"screen_name": n} for n in names],
            },
        }
    )


def _ts(us):
    return EPOCH + dt.timedelta(microseconds=us)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(post, max_size=30), st.lists(command, max_size=15), st.lists(st.integers(0, 29), max_size=3))
def test_random_runs_match_model(spark, posts, commands, copies):
    # Times in whole seconds from a small range: many ties and, since seq
    # follows list order, many rows later than the ones after them.
    post_rows = [(i, BASE_US + t * 1_000_000, _value(tags, names, shape, i)) for i, (t, tags, names, shape) in enumerate(posts)]
    cmd_rows = [
        (i * 65536 + (i % 3), BASE_US + t * 1_000_000, f"{s},{op},{c}" + ("\r" if cr else ""))
        for i, (t, s, op, c, cr) in enumerate(commands)
    ]
    landed = post_rows + [post_rows[k] for k in copies if k < len(post_rows)]
    m = model.run(post_rows, cmd_rows)

    schema = "seq bigint, ts timestamp, value string"
    pdf = spark.createDataFrame([(s, _ts(t), v) for s, t, v in landed], schema)
    cdf = spark.createDataFrame([(s, _ts(t), v) for s, t, v in cmd_rows], schema)
    tw = TagWatch(spark, pdf, cdf, ranges=5, block_size=2)

    def rows(df, cols):
        sel = [F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in cols]
        return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*sel).collect())

    ncols = ["criterion", "kind", "seq", "ts", "subscribers", "cnt"]
    assert rows(tw.notifications, ncols) == collections.Counter(m.notifications)
    assert rows(tw.latest_stats, ["subscriber", "criterion", "cnt"]) == collections.Counter(
        (s, c, n) for (s, c), n in m.latest.items()
    )
    assert rows(tw.criterion_counts, ["criterion", "cnt"]) == collections.Counter(
        (c, n) for c, n in m.counts.items() if n > 0
    )
    assert tw.deliveries.count() == sum(len(n[4]) for n in m.notifications)

    arrived = TagWatch(spark, pdf, cdf, ranges=5, block_size=2, arrival_order=True)
    want = collections.Counter(model.run(post_rows, cmd_rows, arrival_order=True).notifications)
    assert rows(arrived.notifications, ncols) == want

"""First updates of subscriptions and posts read from a topic, against plain passes in Python."""

import bisect
import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtally.operators.posts import criterion_occurrences
from tagtally.plans import queries as q
from tagtally.sources.commands import read_command_log
from tagtally.sources.posts import topic_posts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_subscriber_latency(spark, data_root, name):
    folder = f"{data_root}/{name}"
    times = collections.defaultdict(list)
    for r in q.criterion_occurrences(spark, folder).select("criterion", F.unix_micros("ts").alias("at")).collect():
        times[r.criterion].append(r.at)
    for t in times.values():
        t.sort()
    want = {}
    for r in q.subscription_intervals(spark, folder).select("*", F.unix_micros("start_ts").alias("a"), F.unix_micros("end_ts").alias("b")).collect():
        t = times[r.criterion]
        i = bisect.bisect_left(t, r.a)
        met = i < len(t) and (r.b is None or t[i] < r.b)
        want[r.criterion, r.subscriber, r.start_seq] = (t[i], t[i] - r.a) if met else (None, None)
    rows = q.subscriber_latency(spark, folder).withColumn("at", F.unix_micros("update_ts")).collect()
    assert len(rows) == len(want) > 0
    assert {(r.criterion, r.subscriber, r.start_seq): (r.at, r.latency_us) for r in rows} == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_posts_from_a_topic(spark, data_root, name):
    folder = f"{data_root}/{name}"
    raw = pq.read_table(f"{folder}/post_log.parquet").to_pylist()
    want = {r["offset"] * 65536 + r["partition"]: r["value"] and r["value"].decode("utf-8", "replace") for r in raw}
    posts = q.post_topic_source(spark, folder)
    rows = posts.collect()
    assert len(rows) == len(want) > 0
    assert {r.seq: r.value for r in rows} == {k: "" if v == b"" else v for k, v in want.items()}
    assert criterion_occurrences(posts).count() > 0


def test_posts_from_a_topic_stream(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    stream = topic_posts(read_command_log(spark, f"{folder}/post_log.parque[t]", stream=True))
    out = str(tmp_path / "out")
    stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(q.post_topic_source(spark, folder).collect(), key=str)

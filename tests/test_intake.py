"""Odd input that must neither stop a job nor count: all messages are made up here."""

import datetime as dt

import pytest

from tagtally.operators import posts as P
from tagtally.operators.commands import parse_commands
from tagtally.sources.commands import command_envelope

GOOD = '{"id":7,"entities":{"hashtags":[{"text":"a"}]}}'
START = dt.datetime(2026, 11, 1, 5, 50, tzinfo=dt.timezone.utc)  # New York's clocks go back ten minutes later
RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def messages(spark, values):
    return spark.createDataFrame([(i, START, v) for i, v in enumerate(values)], "seq bigint, ts timestamp, value string")


def test_text_after_the_object_is_malformed(spark):
    values = [GOOD, GOOD + " \r\n", GOOD + " trailing", GOOD + '{"id":2}', GOOD + "}", GOOD + ',{"_end":0}', "[" + GOOD + "]", "null", GOOD[:-1], GOOD + "," + GOOD, "7", '{"entities":{"hashtags":[null]}}']
    df = messages(spark, values)
    assert {r.seq for r in P.valid_posts(df).collect()} == {0, 1}
    assert {r.seq for r in P.malformed_posts(df).collect()} == set(range(2, len(values)))
    assert {r.seq for r in P.criterion_occurrences(df).collect()} == {0, 1}


def test_notice_with_null_value(spark):
    df = messages(spark, ['{"delete":null}', '{"limit": null}', '{"x":{"delete":null}}', '{"delete":{"a":1}}', None, ""])
    assert {r.seq: r.kind for r in P.post_intake(df).collect()} == {0: "delete", 1: "limit", 2: "no_criteria", 3: "delete", 4: "null", 5: "blank"}


@pytest.mark.parametrize("step", [P.valid_posts, P.malformed_posts, P.parse_posts, P.criterion_occurrences, P.post_intake])
def test_each_message_is_decoded_once(spark, step):
    plan = step(messages(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_invalid_bytes_in_a_command(spark):
    rows = [(None, v, "t", 0, i, START, 0) for i, v in enumerate([b"ann,+,#a\xff", b"bob,+,#a", b"\xff\xfe"])]
    got = parse_commands(command_envelope(spark.createDataFrame(rows, RECORD))).collect()
    assert {(r.subscriber, r.criterion) for r in got} == {("ann", "#a�"), ("bob", "#a")}

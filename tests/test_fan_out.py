"""How the fan-out of notifications is dealt out, and what is kept of them for later results."""

import json

from pyspark.sql import functions as F

from tagtally.operators import notifications
from tagtally.plans.batch import TagWatch


def watch(spark):
    """Posts and commands made up for the test: one busy criterion with 20 subscribers."""
    posts = [(i, i + 1, json.dumps({"id": i, "entities": {"hashtags": [{"text": "a"}]}})) for i in range(200)]
    commands = [(i, 0, f"s{i},+,#a") for i in range(20)]
    return TagWatch(spark, *[spark.createDataFrame(rows, "seq long, s long, value string").selectExpr("seq", "timestamp_seconds(s) AS ts", "value") for rows in (posts, commands)], block_size=4)


def test_deliveries_of_a_busy_criterion_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(notifications, "TASK_DELIVERIES", 100)
    tasks = watch(spark).deliveries.where("kind = 'update'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000 and len(tasks) > 20


def test_notices_are_kept_without_the_subscribers_of_updates(spark):
    tw = watch(spark)
    kept = tw.written_notices
    assert kept.where("kind = 'update'").count() == 200 and kept.where("kind = 'update' AND subscribers IS NOT NULL").count() == 0
    told = notifications.with_subscribers(kept.withColumn("told", F.col("cnt")), tw.written_intervals)
    assert sorted(told.collect()) == sorted(tw.notifications.collect())

"""Monitoring and audit reports over a run.

Delivery volumes are derived from the spans (``start_cnt``, ``last_cnt``)
rather than by materialising every delivery: a span delivers one snapshot and
``last_cnt - start_cnt`` updates.  Update notifications per criterion are the
counts covered by at least one span, found with a sweep over span start and
end events, which are as many as the effective commands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.keys import loose_candidates, loose_key
from tagtally.operators.commands import COMMAND_FIELDS_SQL
from tagtally.functions.commands import is_add
from tagtally.operators.subscriptions import PAIR_HISTORY_SQL, state_change
from tagtally.session import checkpoint_dir


def _updates(intervals: DataFrame) -> DataFrame:
    return intervals.where(F.col("last_cnt") > F.col("start_cnt"))


def coverage(intervals: DataFrame) -> DataFrame:
    """Per criterion: update notifications (counts covered by some span) and
    the largest number of subscribers one update went to."""
    spans = _updates(intervals)
    events = spans.select(
        "criterion", (F.col("start_cnt") + 1).alias("p"), F.lit(1).alias("d")
    ).unionByName(spans.select("criterion", (F.col("last_cnt") + 1).alias("p"), F.lit(-1).alias("d")))
    points = events.groupBy("criterion", "p").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("criterion").orderBy("p")
    swept = points.select(
        "criterion",
        "p",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("active"),
        F.lead("p").over(w).alias("next_p"),
    )
    return swept.groupBy("criterion").agg(
        F.sum(F.when(F.col("active") > 0, F.col("next_p") - F.col("p")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("update_notifications"),
        F.max(F.when(F.col("active") > 0, F.col("active")).otherwise(F.lit(0))).cast("bigint").alias("max_subscribers"),
    )


def deliveries_per_subscriber(intervals: DataFrame) -> DataFrame:
    """Counts each subscriber received, split by kind, and over how many criteria."""
    snap = (~F.col("carried")).cast("bigint")
    upd = F.greatest(F.col("last_cnt") - F.col("start_cnt"), F.lit(0)).cast("bigint")
    received = intervals.where(~F.col("carried") | (F.col("last_cnt") > F.col("start_cnt")))
    return (
        received.groupBy("subscriber")
        .agg(
            F.sum(snap).alias("snapshots"),
            F.sum(upd).alias("updates"),
            F.count_distinct("criterion").alias("criteria"),
        )
        .select(
            "subscriber",
            (F.col("snapshots") + F.col("updates")).cast("bigint").alias("deliveries"),
            F.col("snapshots").cast("bigint"),
            F.col("updates").cast("bigint"),
            F.col("criteria").cast("bigint"),
        )
    )


def deliveries_per_criterion(intervals: DataFrame, totals: DataFrame) -> DataFrame:
    """Per criterion with notifications: occurrences, notifications, deliveries
    and the widest update."""
    snap = (~F.col("carried")).cast("bigint")
    upd = F.greatest(F.col("last_cnt") - F.col("start_cnt"), F.lit(0)).cast("bigint")
    per = intervals.groupBy("criterion").agg(
        F.sum(snap).alias("snapshots"), F.sum(upd).alias("update_deliveries")
    )
    cov = coverage(intervals)
    out = (
        per.join(cov, "criterion", "left")
        .join(totals.select("criterion", F.col("cnt").alias("occurrences")), "criterion", "left")
        .select(
            "criterion",
            F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
            (F.col("snapshots") + F.coalesce("update_notifications", F.lit(0))).cast("bigint").alias("notifications"),
            (F.col("snapshots") + F.col("update_deliveries")).cast("bigint").alias("deliveries"),
            F.coalesce("max_subscribers", F.lit(0)).cast("bigint").alias("max_subscribers"),
        )
    )
    return out.where(F.col("notifications") > 0)


def stale_stats(latest: DataFrame, totals: DataFrame) -> DataFrame:
    """Result rows frozen below their criterion's current total."""
    return (
        latest.join(totals.select("criterion", F.col("cnt").alias("_t")), "criterion", "left")
        .select(
            "subscriber",
            "criterion",
            "cnt",
            F.coalesce("_t", F.lit(0)).cast("bigint").alias("total_cnt"),
        )
        .where(F.col("cnt") < F.col("total_cnt"))
        .withColumn("behind", (F.col("total_cnt") - F.col("cnt")).cast("bigint"))
    )


def zero_count_subscriptions(latest: DataFrame, intervals: DataFrame, totals: DataFrame) -> DataFrame:
    """Result rows at zero, whether the pair is still subscribed, and the
    criterion's total."""
    active = intervals.where(F.col("end_cnt").isNull()).select(
        "criterion", "subscriber", F.lit(True).alias("_active")
    )
    return (
        latest.where(F.col("cnt") == 0)
        .join(active, ["criterion", "subscriber"], "left")
        .join(totals.select("criterion", F.col("cnt").alias("_t")), "criterion", "left")
        .select(
            "subscriber",
            "criterion",
            F.coalesce("_active", F.lit(False)).alias("is_active"),
            F.coalesce("_t", F.lit(0)).cast("bigint").alias("total_cnt"),
        )
    )


def unwatched_criteria(counts: DataFrame, commands: DataFrame) -> DataFrame:
    """Counted criteria no command ever named (exact comparison)."""
    named = commands.select("criterion").distinct()
    return counts.join(named, "criterion", "left_anti").select("criterion", "cnt")


def near_miss_criteria(counts: DataFrame, commands: DataFrame, active: DataFrame) -> DataFrame:
    """Named criteria that no post matches exactly, with the counted keys they
    match loosely (see ``tagtally.functions.keys``).

    ``counts (criterion, cnt)``, ``commands`` (valid commands) and ``active
    (criterion, subscriber)``.  One row per named criterion and candidate key;
    ``n_subscribers`` is how many subscribers hold the named criterion now.

    Counted and named keys are first merged into one table of distinct keys
    and written once to the checkpoint folder (it is as small as the key
    vocabulary), so the posts behind ``counts`` are parsed once; both sides of
    the loose match are filters of that table.
    """
    keys = counts.select("criterion", F.col("cnt").cast("bigint").alias("cnt"), F.lit(False).alias("named"))
    keys = keys.unionByName(
        commands.select("criterion", F.lit(None).cast("bigint").alias("cnt"), F.lit(True).alias("named"))
    )
    per_key = keys.groupBy("criterion").agg(F.max("cnt").alias("cnt"), F.max("named").alias("named"))
    checkpoint_dir(per_key.sparkSession)
    per_key = per_key.checkpoint()
    wanted = per_key.where(F.col("named") & F.col("cnt").isNull()).select(
        "criterion", F.explode(loose_candidates(loose_key(F.col("criterion")))).alias("_loose")
    )
    counted = per_key.where(F.col("cnt").isNotNull()).select(
        F.col("criterion").alias("candidate"),
        F.col("cnt").alias("candidate_cnt"),
        loose_key(F.col("criterion")).alias("_loose"),
    )
    holders = active.groupBy("criterion").agg(F.count(F.lit(1)).cast("bigint").alias("n_subscribers"))
    return (
        wanted.join(counted, "_loose")
        .join(holders, "criterion", "left")
        .select(
            "criterion",
            F.coalesce(F.col("n_subscribers"), F.lit(0)).cast("bigint").alias("n_subscribers"),
            "candidate",
            "candidate_cnt",
        )
    )


def criterion_hourly_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per criterion and hour of post time (UTC), for trend views.

    Partial counts are combined map-side, so a hot criterion costs one row
    per task and hour in the shuffle.
    """
    # Whole hours since the epoch, so the cut does not depend on the session
    # time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / 3600) * 3600).alias("hour")
    return occurrences.groupBy("criterion", hour).agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def top_criteria(counts: DataFrame, k: int = 10) -> DataFrame:
    """Criteria ranked by count; ties at rank k are all kept.

    rank = 1 + the number of criteria with a larger count.  Only the k largest
    distinct counts can have a rank of k or better, so ranks are computed on
    at most k rows (a distributed top-k of the per-count histogram) and that
    small table, bounded by k, is broadcast back to the criteria.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    # Read twice (histogram and join), so written once: it is one row per
    # key, and the posts behind it are then parsed once.
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    histogram = counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("n"))
    top_values = histogram.orderBy(F.col("cnt").desc()).limit(k)
    w = Window.orderBy(F.col("cnt").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        "cnt", (F.lit(1) + F.coalesce(F.sum("n").over(w), F.lit(0))).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return counts.join(F.broadcast(ranked), "cnt").select("criterion", "cnt", "rank")


def redelivered_posts(valid: DataFrame) -> DataFrame:
    """Posts carried by two or more messages and the occurrences their
    repeats add."""
    n = F.coalesce(F.size("hashtags"), F.lit(0)) + F.coalesce(F.size("mentions"), F.lit(0))
    per_post = (
        valid.where(F.col("post_id").isNotNull())
        .select("post_id", "seq", "ts", n.cast("bigint").alias("n"))
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min(F.struct("ts", "seq", "n")).alias("first"),
            F.sum("n").alias("all_n"),
        )
        .where(F.col("messages") >= 2)
    )
    return per_post.select(
        "post_id",
        F.col("messages").cast("bigint"),
        F.col("first.seq").alias("first_seq"),
        F.col("first.ts").alias("first_ts"),
        (F.col("all_n") - F.col("first.n")).cast("bigint").alias("extra_occurrences"),
    )


def post_intake_summary(intake: DataFrame) -> DataFrame:
    return intake.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
    )


def command_classes(classified: DataFrame) -> DataFrame:
    """Every command (from ``classify_commands``) with its class and whether
    it changed its pair's state, in one pass over the commands.

    Valid commands are ordered within their (criterion, subscriber) pair; an
    invalid command forms a group of its own (keyed by its ``seq``), so
    invalid rows never gather in one task.
    """
    invalid = F.col("reason").isNotNull()
    add = is_add(F.col("op"))
    order = Window.partitionBy("criterion", "subscriber", F.when(invalid, F.col("seq"))).orderBy("ts", "seq")
    return classified.select(
        F.when(invalid, F.lit("invalid")).when(add, F.lit("subscribe")).otherwise(F.lit("unsubscribe")).alias("class"),
        (~invalid & state_change(add, order)).alias("effective"),
    )


def command_intake_summary(envelope_classes: DataFrame) -> DataFrame:
    """``envelope_classes``: one row per command with ``class`` and ``effective``."""
    return envelope_classes.groupBy("class").agg(
        F.count(F.lit(1)).cast("bigint").alias("commands"),
        F.count_if(F.col("effective")).cast("bigint").alias("effective"),
    )


# Commands per class with how many changed a subscription, in DuckDB SQL over
# a ``command_log`` view.
COMMAND_INTAKE_SUMMARY_SQL = f"""
SELECT class, count(*)::BIGINT AS commands, count(*) FILTER (WHERE effective)::BIGINT AS effective
FROM (
    SELECT CASE WHEN is_add THEN 'subscribe' ELSE 'unsubscribe' END AS class, effective
    FROM ({PAIR_HISTORY_SQL}) AS h
    UNION ALL
    SELECT 'invalid' AS class, false AS effective
    FROM ({COMMAND_FIELDS_SQL}) AS c
    WHERE reason IS NOT NULL
) AS classes
GROUP BY class
"""

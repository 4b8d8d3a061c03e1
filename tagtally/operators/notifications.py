"""Snapshots, updates and their fan-out to subscribers.

An update goes to every subscriber whose span covers the occurrence's count:
``start_cnt < cnt <= last_cnt``.  That is a range join; it is evaluated as an
equi-join on ``(criterion, block)`` where a block is a fixed-size run of
counts.  Each span is cut into the blocks it covers (long spans become many
small rows, never one huge array), and each occurrence falls into one block.  A
hot criterion is spread over many ``(criterion, block)`` keys instead of one task.

What the updates are made from is small beside them.  It is therefore dealt out by
the number of subscribers that they address, not by its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1024
TASK_DELIVERIES = 10_000_000  # rows that a task of the fan-out makes, on average


def subscribe_snapshots(intervals: DataFrame) -> DataFrame:
    """One snapshot per effective subscribe, to the new subscriber only."""
    return intervals.where(~F.col("carried")).select(
        "criterion",
        F.lit("snapshot").alias("kind"),
        F.col("start_seq").alias("seq"),
        F.col("start_ts").alias("ts"),
        F.array("subscriber").alias("subscribers"),
        F.col("start_cnt").cast("bigint").alias("cnt"),
    )


def _block(cnt, block_size: int):
    return F.floor((cnt - F.lit(1)) / F.lit(int(block_size))).cast("bigint")


def span_blocks(intervals: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Spans that deliver updates, one row per count block they cover."""
    lo = F.col("start_cnt") + F.lit(1)
    hi = F.col("last_cnt")
    return (
        intervals.where(F.col("last_cnt") > F.col("start_cnt"))
        .select(
            "criterion",
            "subscriber",
            lo.alias("lo"),
            hi.alias("hi"),
            F.explode(F.sequence(_block(lo, block_size), _block(hi, block_size))).alias("block"),
        )
    )


def fan_out_tasks(intervals: DataFrame) -> int:
    """Tasks for making updates: their number follows that of the updates' addresses."""
    addresses = intervals.agg(F.sum(F.greatest(F.col("last_cnt") - F.col("start_cnt"), F.lit(0)))).first()[0] or 0
    return max(int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")), addresses // TASK_DELIVERIES)


def subscriber_stretches(intervals: DataFrame, block_size: int, tasks: int) -> DataFrame:
    """The subscribers of each stretch of counts, ``first`` to ``last``, over which they stay the same.

    A stretch ends where a span starts or ends, and at the end of its block.
    """
    block_first = F.col("block") * block_size + 1
    spans = span_blocks(intervals, block_size).select(
        "criterion",
        "block",
        "subscriber",
        F.greatest("lo", block_first).alias("lo"),
        F.least("hi", block_first + block_size - 1).alias("hi"),
    ).repartition(tasks, "criterion", "block")
    cuts = spans.select("criterion", "block", F.explode(F.array("lo", F.col("hi") + 1)).alias("first")).distinct()
    following = F.lead("first").over(Window.partitionBy("criterion", "block").orderBy("first"))
    stretches = cuts.withColumn("last", following - 1).where(F.col("last").isNotNull())
    return (
        stretches.join(spans, ["criterion", "block"])
        .where(F.col("first").between(F.col("lo"), F.col("hi")))
        .groupBy("criterion", "block", "first", "last")
        .agg(F.array_sort(F.collect_list("subscriber")).alias("subscribers"))
    )


def subscribed_updates(running: DataFrame, intervals: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One update per occurrence with subscribers, which are sorted by code point.

    ``intervals`` is read more than once and should be a written table.  The set is built
    once for each stretch, not for each occurrence in it.  Updates come
    in the order of their counts: equal sets then follow each other and take little room
    where they are written.
    """
    occurrences = running.select("criterion", "seq", "ts", "cnt", _block(F.col("cnt"), block_size).alias("block"))
    tasks = fan_out_tasks(intervals)
    occurrences = occurrences.repartition(tasks, "criterion", "block").sortWithinPartitions("criterion", "block", "cnt")
    return (
        occurrences.join(subscriber_stretches(intervals, block_size, tasks), ["criterion", "block"])
        .where(F.col("cnt").between(F.col("first"), F.col("last")))
        .select("criterion", F.lit("update").alias("kind"), "seq", "ts", "subscribers", F.col("cnt").cast("bigint").alias("cnt"))
    )


def with_subscribers(changes: DataFrame, intervals: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``changes`` with the ``subscribers`` of each update, which ``told`` names by its count; snapshots keep theirs."""
    tasks = fan_out_tasks(intervals)
    sets = subscriber_stretches(intervals, block_size, tasks).withColumnRenamed("subscribers", "_set")
    placed = changes.withColumn("block", _block(F.col("told"), block_size)).repartition(tasks, "criterion", "block").sortWithinPartitions("criterion", "block", "told")
    covered = (F.col("kind") == "update") & F.col("told").between(F.col("first"), F.col("last"))
    sets = sets.withColumnsRenamed({"criterion": "_criterion", "block": "_block"})
    found = placed.join(sets, (F.col("criterion") == F.col("_criterion")) & (F.col("block") == F.col("_block")) & covered, "left")
    return found.withColumn("subscribers", F.coalesce("subscribers", "_set")).select(changes.drop("told").columns)


def deliveries(notifications: DataFrame) -> DataFrame:
    """Every notification fanned out to one row per addressed subscriber."""
    return notifications.select("criterion", "kind", "seq", "ts", F.explode("subscribers").alias("subscriber"), "cnt")


def subscriber_digests(running: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row per UTC day, subscriber and criterion that received something: how often, and the last count.

    A criterion's counts rise with time, so each day has a range of them, and a span's
    updates of that day are the counts that both ranges hold.  No single update is made.
    """
    day = lambda ts: F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).alias("day")
    days = running.groupBy("criterion", day("ts")).agg(F.min("cnt").alias("first"), F.max("cnt").alias("last"))
    last = F.least("last", "last_cnt")
    first = F.greatest("first", F.col("start_cnt") + 1)
    spans = intervals.where("last_cnt > start_cnt").select("criterion", "subscriber", "start_cnt", "last_cnt")
    updates = days.join(spans, "criterion").where(first <= last).select("day", "subscriber", "criterion", (last - first + 1).alias("updates"), last.alias("cnt"))
    snapshots = intervals.where(~F.col("carried")).select(day("start_ts"), "subscriber", "criterion", F.lit(0).cast("long").alias("updates"), F.col("start_cnt").alias("cnt"))
    received = updates.unionByName(snapshots).groupBy("day", "subscriber", "criterion")
    return received.agg(F.sum("updates").cast("long").alias("updates"), F.max("cnt").cast("long").alias("cnt"))

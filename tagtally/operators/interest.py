"""What criteria are about to matter: fuller statistics, trends and suggestions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10
LONG_LIST = 512  # watched criteria from which on adding up all partners is cheaper than choosing among them
PART = 256  # criteria of a subscriber that are paired with as many others at a time
TASK_PAIRS = 2_000_000  # pairs that a task makes, on average


def criterion_statistics(occurrences: DataFrame) -> DataFrame:
    """Per criterion its occurrences, posts, authors, and first and last appearance.

    Occurrences of one post by one author are combined before the distinct posts and
    authors are counted, which is also done in parts: a hot criterion's rows are
    spread over the values that are counted.
    """
    each = occurrences.groupBy("criterion", "post_id", "author").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    return each.groupBy("criterion").agg(
        F.sum("n").alias("cnt"), F.count_distinct("post_id").alias("posts"), F.count_distinct("author").alias("authors"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts")
    )


def rising_criteria(hourly: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For every hour the ``k`` criteria that rose most over the hour before, ties included.

    ``hourly`` has a count for each criterion and hour.
    """
    before = hourly.select("criterion", (F.col("hour") + F.expr("INTERVAL '3600' SECOND")).alias("hour"), F.col("cnt").alias("previous"))
    previous = F.coalesce("previous", F.lit(0).cast("long"))
    risen = hourly.join(before, ["criterion", "hour"], "left").select("hour", "criterion", "cnt", previous.alias("previous_cnt"), (F.col("cnt") - previous).alias("rise")).where("rise > 0")
    rank = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("rise")))
    return risen.withColumn("rank", rank).where(F.col("rank") <= k)


def criteria_together(occurrences: DataFrame, watched: DataFrame) -> DataFrame:
    """Rows (w, criterion, n, place): in how many messages a watched criterion stands with another one.

    ``place`` numbers a watched criterion's partners from the most frequent one on.  Pairs
    are counted where they are made.
    """
    messages = occurrences.groupBy("seq").agg(F.collect_set("criterion").alias("others"))
    held = messages.select(F.explode("others").alias("w"), "others").join(watched.select(F.col("criterion").alias("w")).distinct(), "w", "left_semi")
    together = held.select("w", F.explode("others").alias("criterion")).where("w <> criterion").groupBy("w", "criterion").agg(F.count("*").alias("n"))
    return together.withColumn("place", F.row_number().over(Window.partitionBy("w").orderBy(F.desc("n"))))


def watch_suggestions(together: DataFrame, watched: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For each subscriber the ``k`` criteria most often in messages with those they watch, ties included.

    ``watched`` has the pairs (criterion, subscriber), ``together`` is ``criteria_together``;
    both are read more than once and should be written tables.

    Most partners of a frequent criterion stand with it once or twice and can't be among
    the best.  The most frequent partners alone give each subscriber ``k`` criteria and so
    a score that the best ones reach at least.  Of those that reach it from ``m`` watched
    criteria, one gives an ``m``-th of it or more.  Only such criteria get their whole score.
    """
    own = watched.withColumnRenamed("criterion", "w")
    own = own.join(own.groupBy("subscriber").agg(F.count("*").alias("m")), "subscriber")
    few, many = own.where(F.col("m") <= LONG_LIST), own.where(F.col("m") > LONG_LIST)
    unwatched = lambda df: df.join(watched, ["subscriber", "criterion"], "left_anti")
    scored = lambda df: unwatched(df.groupBy("subscriber", "criterion").agg(F.sum("n").alias("score")))

    best = Window.partitionBy("subscriber").orderBy(F.desc("score"))
    heads = together.where(F.col("place") <= 5 * k).select("w", "criterion", "n")
    reached = scored(few.join(heads, "w")).withColumn("at", F.row_number().over(best)).where(F.col("at") == k).select("subscriber", "score")
    # Counts meet by their number of binary digits, so that few pairs are compared in vain.
    digits = lambda n: F.length(F.bin(n))
    least = F.ceil(F.coalesce("score", F.lit(1)) / F.col("m"))
    wanted = few.join(reached, "subscriber", "left").join(together.where("place = 1").select("w", F.col("n").alias("most")), "w").withColumn("least", least).where("least <= most")
    wanted = wanted.select("subscriber", "w", "least", F.explode(F.sequence(digits("least"), digits("most"))).alias("digits"))
    strong = wanted.join(together.withColumn("digits", digits("n")), ["w", "digits"]).where("n >= least").select("subscriber", "criterion").distinct()
    looked_up = unwatched(strong).join(few.select("subscriber", "w"), "subscriber").join(together, ["w", "criterion"])
    scores = scored(looked_up).unionByName(scored(many.join(together, "w")))
    return scores.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k)


def audience_overlap(watched: DataFrame) -> DataFrame:
    """For every two criteria with common subscribers, how many they share.

    ``watched`` has the pairs (criterion, subscriber); it is read more than once, so it
    should be a written table.  A subscriber's criteria are cut into parts, and every two
    parts are paired by themselves: one subscriber with very many criteria is spread over
    many tasks, whose number follows that of the pairs.
    """
    counts = watched.groupBy("subscriber").agg(F.count("*").alias("n"))
    pairs = counts.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = max(int(watched.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // TASK_PAIRS)
    sizes = watched.groupBy("criterion").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("subscriber").orderBy("criterion")) - 1
    placed = watched.withColumn("part", F.floor(place / PART)).join(sizes, "criterion")
    parts = placed.groupBy("subscriber", "part").agg(F.collect_list(F.struct("criterion", "n")).alias("a"))
    both = parts.join(parts.toDF("subscriber", "other", "b"), "subscriber").where("part <= other").repartition(tasks, "subscriber", "part", "other")
    each = both.select(F.explode("a").alias("a"), "b").select("a", F.explode("b").alias("b")).where("a.criterion < b.criterion")
    shared = each.groupBy(F.col("a.criterion").alias("criterion_a"), F.col("b.criterion").alias("criterion_b"), F.col("a.n").alias("subscribers_a"), F.col("b.n").alias("subscribers_b")).agg(F.count("*").alias("shared"))
    return shared.select("criterion_a", "criterion_b", "shared", "subscribers_a", "subscribers_b")


def best_bursts(gains: list[float], gaps: list[float], cost: float) -> list[tuple[int, int]]:
    """The runs (first, last) of places whose gains, less ``cost`` for each run, add up to most.

    ``gaps[i]`` is what a run loses on its way from place i - 1 to i.  A criterion is in a
    burst or not at each place, so the best sums of both states are carried along, each with
    the runs that led to it.
    """
    idle, burst, start, before = 0.0, -math.inf, 0, None
    runs = None  # the best finished runs, last one first: (first, last, earlier runs)
    for i, gain in enumerate(gains):
        if idle - cost > burst - gaps[i]:
            burst, start, before = idle - cost, i, runs
        else:
            burst -= gaps[i]
        burst += gain
        if burst > idle:
            idle, runs = burst, (start, i, before)
    found = []
    while runs:
        found.append(runs[:2])
        runs = runs[2]
    return found[::-1]


def criterion_bursts(hourly: DataFrame) -> DataFrame:
    """The periods in which a criterion is far more frequent than its share of all traffic.

    ``hourly`` has a count for each criterion and hour; it is read more than once, so it
    should be a written table.  An hour gains ln 2 for each occurrence and loses what the
    criterion's share of the hour's traffic would be; a period costs the logarithm of the
    number of hours.  Hours without any traffic don't count.

    Only criteria with enough occurrences to pay for a period are looked at.  A task holds
    one criterion's hours at a time, which the time covered bounds, not the traffic.
    """
    hours = hourly.groupBy("hour").agg(F.sum("cnt").alias("traffic"))
    size = hours.agg(F.count("*").alias("n"), F.sum("traffic").alias("traffic")).first()
    cost, whole = math.log(max(size.n, 1)), size.traffic
    placed = hours.withColumn("upto", F.sum("traffic").over(Window.orderBy("hour")))
    own = F.sum("cnt").over(Window.partitionBy("criterion"))
    rows = hourly.withColumn("own", own).where(F.col("own") * math.log(2) > cost).join(placed, "hour")

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour", ignore_index=True)
        share = rows["own"][0] / whole
        before = rows["upto"] - rows["traffic"]
        gains = math.log(2) * rows["cnt"] - share * rows["traffic"]
        gaps = share * (before - rows["upto"].shift(fill_value=0))
        runs = best_bursts(gains.tolist(), gaps.tolist(), cost)
        out = pd.DataFrame({"first": [a for a, _ in runs], "last": [b for _, b in runs]}, dtype="int64")
        first, last = out["first"].to_numpy(), out["last"].to_numpy()
        upto = rows["cnt"].cumsum()
        cnt = upto.to_numpy()[last] - (upto - rows["cnt"]).to_numpy()[first]
        expected = share * (rows["upto"].to_numpy()[last] - before.to_numpy()[first])
        return pd.DataFrame({
            "criterion": rows["criterion"][0], "start_hour": rows["hour"].to_numpy()[first], "end_hour": rows["hour"].to_numpy()[last],
            "cnt": cnt, "expected": expected, "weight": math.log(2) * cnt - expected - cost,
        })

    return rows.groupBy("criterion").applyInPandas(find, "criterion string, start_hour timestamp, end_hour timestamp, cnt long, expected double, weight double")

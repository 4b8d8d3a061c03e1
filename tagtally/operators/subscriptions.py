"""Subscriber sets and the spans in which a subscriber receives a criterion.

Counts only rise, one at a time.  A span is therefore fully described by the
count when it began (``start_cnt``, sent as the snapshot) and the count when it
ended (``end_cnt``, or the criterion's total while open): the subscriber
receives every count from ``start_cnt`` to that last count.  This turns the
"who was subscribed when this occurrence happened" question into arithmetic on
two numbers instead of a join over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["criterion", "subscriber"]


def pair_order() -> Window:
    # Carried-over subscriptions (no time, no seq) sort first.
    return Window.partitionBy(*PAIR).orderBy(
        F.col("ots").asc_nulls_first(), F.col("seq").asc_nulls_first()
    )


def state_change(is_add: Column, order: Window) -> Column:
    """Whether a command changes its pair's state: a subscribe after nothing
    or an unsubscribe, an unsubscribe after a subscribe."""
    return is_add != F.coalesce(F.lag(is_add).over(order), F.lit(False))


def with_ordering_time(commands: DataFrame) -> DataFrame:
    return commands if "ots" in commands.columns else commands.withColumn("ots", F.col("ts"))


def flag_effective(commands: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Mark the commands that change their pair's state.

    A subscribe is effective when the pair's previous command is absent or an
    unsubscribe; an unsubscribe when the previous one is a subscribe.
    ``carried (criterion, subscriber)`` lists pairs already subscribed before
    the first command (a resumed run).  Adds ``effective`` and ``carried``.
    """
    cmds = with_ordering_time(commands).select(
        "criterion", "subscriber", "ots", "ts", "seq", "op", "is_add", F.lit(False).alias("carried")
    )
    if carried is not None:
        cmds = cmds.unionByName(
            carried.select(
                "criterion",
                "subscriber",
                F.lit(None).cast("timestamp").alias("ots"),
                F.lit(None).cast("timestamp").alias("ts"),
                F.lit(None).cast("bigint").alias("seq"),
                F.lit(None).cast("string").alias("op"),
                F.lit(True).alias("is_add"),
                F.lit(True).alias("carried"),
            )
        )
    return cmds.withColumn("effective", state_change(F.col("is_add"), pair_order()))


def subscription_intervals(effective_with_cnt: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per effective subscribe, with the matching effective unsubscribe.

    Input: effective commands (and carried pairs) with ``cnt`` = occurrences
    of the criterion before the command.  Effective commands of a pair
    alternate, so the next one after a subscribe is its unsubscribe.
    ``last_cnt`` is the last count the span delivers: ``end_cnt``, or the
    criterion's total while the span is open.
    """
    nxt = F.lead(F.struct("seq", "ts", "cnt")).over(pair_order())
    spans = (
        effective_with_cnt.where(F.col("effective"))
        .withColumn("_next", nxt)
        .where(F.col("is_add"))
        .select(
            "criterion",
            "subscriber",
            F.col("seq").alias("start_seq"),
            F.col("ts").alias("start_ts"),
            F.col("cnt").alias("start_cnt"),
            F.col("_next.seq").alias("end_seq"),
            F.col("_next.ts").alias("end_ts"),
            F.col("_next.cnt").alias("end_cnt"),
            "carried",
        )
    )
    return spans.join(totals.select("criterion", F.col("cnt").alias("_total")), "criterion", "left").select(
        "*",
        F.coalesce(F.col("end_cnt"), F.col("_total"), F.lit(0)).cast("bigint").alias("last_cnt"),
    ).drop("_total")


def first_updates(intervals: DataFrame, running_counts: DataFrame) -> DataFrame:
    """When each span's subscriber received the first update, and how long that took.

    Counts rise by one, so the first update of a span is the occurrence that
    made the count ``start_cnt + 1``: one row for each span at most, found by
    an equi-join.  Spans without an update keep nulls.
    """
    spans = intervals.withColumn("cnt", F.when(F.col("last_cnt") > F.col("start_cnt"), F.col("start_cnt") + 1))
    updates = running_counts.select("criterion", "cnt", F.col("ts").alias("update_ts"))
    latency = F.unix_micros("update_ts") - F.unix_micros("start_ts")
    return spans.join(updates, ["criterion", "cnt"], "left").select(
        "criterion", "subscriber", "start_seq", "start_ts", "update_ts", latency.alias("latency_us")
    )


def active_pairs(flagged: DataFrame) -> DataFrame:
    """Pairs subscribed at the end, from commands flagged by ``flag_effective``.

    A pair's effective commands alternate and start with a subscribe (a
    carried pair counts as one), so the pair is open exactly when it has more
    effective subscribes than unsubscribes.  That is an order-free sum, grouped
    on the keys the flagging window already partitioned by.
    """
    balance = F.sum(F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1)))
    return (
        flagged.where(F.col("effective"))
        .groupBy(*PAIR)
        .agg(balance.alias("_open"))
        .where(F.col("_open") > 0)
        .select(*PAIR)
    )


def last_commands(commands: DataFrame) -> DataFrame:
    """Whether each pair is subscribed after its last command, as ``active``."""
    return commands.groupBy(*PAIR).agg(F.max_by("is_add", F.struct("ts", "seq")).alias("active"))


def subscriber_sets(pairs: DataFrame) -> DataFrame:
    """The sorted subscribers of each criterion that ``pairs`` names, none included."""
    active = F.when(F.col("active"), F.col("subscriber"))
    sets = pairs.groupBy("criterion").agg(F.array_sort(F.collect_list(active)).alias("subscribers"))
    return sets.withColumn("n_subscribers", F.size("subscribers").cast("bigint"))


def active_subscriptions(flagged: DataFrame) -> DataFrame:
    """Each criterion's current subscribers, sorted by code point."""
    return (
        active_pairs(flagged)
        .groupBy("criterion")
        .agg(F.array_sort(F.collect_list("subscriber")).alias("subscribers"))
        .select("criterion", "subscribers", F.size("subscribers").cast("bigint").alias("n_subscribers"))
    )


def subscriber_watchlists(flagged: DataFrame) -> DataFrame:
    """Each subscriber's current criteria, sorted by code point."""
    return (
        active_pairs(flagged)
        .groupBy("subscriber")
        .agg(F.array_sort(F.collect_list("criterion")).alias("criteria"))
        .select("subscriber", "criteria", F.size("criteria").cast("bigint").alias("n_criteria"))
    )


def command_effects(flagged_with_cnt: DataFrame) -> DataFrame:
    """Audit of each valid command: what it did and the snapshot it sent."""
    effect = (
        F.when(F.col("is_add") & F.col("effective"), F.lit("subscribed"))
        .when(F.col("is_add"), F.lit("already_subscribed"))
        .when(F.col("effective"), F.lit("unsubscribed"))
        .otherwise(F.lit("not_subscribed"))
    )
    return flagged_with_cnt.where(~F.col("carried")).select(
        "seq",
        "ts",
        "subscriber",
        "criterion",
        "is_add",
        effect.alias("effect"),
        F.when(F.col("is_add") & F.col("effective"), F.col("cnt")).cast("bigint").alias("snapshot_cnt"),
    )


def subscription_churn(flagged: DataFrame) -> DataFrame:
    """Per criterion: commands, effective ones, and subscriptions left open.

    Figures are first summed per pair (the keys the flagging window already
    partitioned by, so no shuffle), then per criterion with partial
    aggregation; the commands are read once.
    """
    real = ~F.col("carried")
    add, eff = F.col("is_add"), F.col("effective")
    per_pair = flagged.groupBy(*PAIR).agg(
        F.count_if(real & add).alias("subscribes"),
        F.count_if(real & ~add).alias("unsubscribes"),
        F.count_if(real & add & eff).alias("effective_subscribes"),
        F.count_if(real & ~add & eff).alias("effective_unsubscribes"),
        F.count_if(real).alias("_commands"),
        F.sum(F.when(eff, F.when(add, F.lit(1)).otherwise(F.lit(-1))).otherwise(F.lit(0))).alias("_open"),
    )
    return (
        per_pair.groupBy("criterion")
        .agg(
            F.sum("subscribes").alias("subscribes"),
            F.sum("unsubscribes").alias("unsubscribes"),
            F.sum("effective_subscribes").alias("effective_subscribes"),
            F.sum("effective_unsubscribes").alias("effective_unsubscribes"),
            F.count_if(F.col("_open") > 0).alias("open_at_end"),
            F.sum("_commands").alias("_commands"),
        )
        .where(F.col("_commands") > 0)
        .select(
            "criterion",
            F.col("subscribes").cast("bigint"),
            F.col("unsubscribes").cast("bigint"),
            F.col("effective_subscribes").cast("bigint"),
            F.col("effective_unsubscribes").cast("bigint"),
            F.col("open_at_end").cast("bigint"),
        )
    )


# Each valid command with the state of its (criterion, subscriber) pair
# before it, in DuckDB SQL over a ``command_log`` view.  A command is
# effective when it changes that state; the pair is active at the end when its
# last command subscribes.
PAIR_HISTORY_SQL = """
WITH envelope AS (
    SELECT DISTINCT
        ("offset" * 65536 + "partition")::BIGINT AS seq,
        "timestamp" AS ts,
        decode("value") AS value
    FROM command_log
),
parsed AS (
    SELECT seq, ts,
           string_split(value, ',')[1] AS subscriber,
           string_split(value, ',')[2] <> '-' AS is_add,
           string_split(value, ',')[3] AS criterion
    FROM envelope
    WHERE value IS NOT NULL
      AND len(string_split(regexp_replace(value, ',+\\z', ''), ',')) >= 3
)
SELECT
    criterion, subscriber, seq, ts, is_add,
    is_add <> coalesce(lag(is_add) OVER pair, false) AS effective,
    row_number() OVER (PARTITION BY criterion, subscriber ORDER BY ts DESC, seq DESC) = 1 AS is_last
FROM parsed
WINDOW pair AS (PARTITION BY criterion, subscriber ORDER BY ts, seq)
"""

# Each criterion's subscribers at the end, sorted by code point.
ACTIVE_SUBSCRIPTIONS_SQL = f"""
SELECT criterion, list_sort(list(subscriber)) AS subscribers, count(*)::BIGINT AS n_subscribers
FROM ({PAIR_HISTORY_SQL}) AS h
WHERE is_last AND is_add
GROUP BY criterion
"""

# Each subscriber's criteria at the end, sorted by code point.
SUBSCRIBER_WATCHLISTS_SQL = f"""
SELECT subscriber, list_sort(list(criterion)) AS criteria, count(*)::BIGINT AS n_criteria
FROM ({PAIR_HISTORY_SQL}) AS h
WHERE is_last AND is_add
GROUP BY subscriber
"""

# Per criterion: commands, effective commands and subscriptions open at the end.
SUBSCRIPTION_CHURN_SQL = f"""
SELECT
    criterion,
    count(*) FILTER (WHERE is_add)::BIGINT AS subscribes,
    count(*) FILTER (WHERE NOT is_add)::BIGINT AS unsubscribes,
    count(*) FILTER (WHERE is_add AND effective)::BIGINT AS effective_subscribes,
    count(*) FILTER (WHERE NOT is_add AND effective)::BIGINT AS effective_unsubscribes,
    count(*) FILTER (WHERE is_last AND is_add)::BIGINT AS open_at_end
FROM ({PAIR_HISTORY_SQL}) AS h
GROUP BY criterion
"""

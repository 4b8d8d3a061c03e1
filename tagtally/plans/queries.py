"""Named results over a folder holding ``raw_posts``, ``command_log`` and
``stat_table``.

Each function takes ``(spark, folder)`` and returns a DataFrame over the
whole tables; parameters have defaults so every result can be produced by
name.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import commands as cmd_ops
from tagtally.operators import posts as post_ops
from tagtally.operators import interest, reports
from tagtally.operators import subscriptions as sub_ops
from tagtally.plans.batch import BATCHES_TABLE, COMMANDS_TABLE, POSTS_TABLE, STORE_TABLE, TagWatch, table_path
from tagtally.session import checkpoint_dir
from tagtally.sources.commands import read_command_log
from tagtally.sources.posts import topic_posts

POST_TOPIC_TABLE = "post_log"


def _tw(spark: SparkSession, folder: str, **kw) -> TagWatch:
    return TagWatch.from_tables(spark, folder, **kw)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the session's shared
    checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


# ---- sources and parsing ---------------------------------------------------


def post_source(spark, folder):
    return _tw(spark, folder).post_source


def post_topic_source(spark, folder):
    """Posts that were landed as topic records, as ``post_source`` has them."""
    return topic_posts(read_command_log(spark, table_path(folder, POST_TOPIC_TABLE)))


def command_source(spark, folder):
    return _tw(spark, folder).command_source


def parse_posts(spark, folder):
    return _tw(spark, folder).parse_posts


def valid_posts(spark, folder):
    return _tw(spark, folder).valid_posts


def malformed_posts(spark, folder):
    return _tw(spark, folder).malformed_posts


def parse_commands(spark, folder):
    return _tw(spark, folder).parse_commands


def invalid_commands(spark, folder):
    return _tw(spark, folder).invalid_commands


def hashtag_occurrences(spark, folder):
    return _tw(spark, folder).hashtag_occurrences


def mention_occurrences(spark, folder):
    return _tw(spark, folder).mention_occurrences


def criterion_occurrences(spark, folder):
    return _tw(spark, folder).criterion_occurrences


# ---- counts, timeline and subscriptions --------------------------------------


def criterion_counts(spark, folder):
    return _tw(spark, folder).criterion_counts


def keyed_timeline(spark, folder):
    return _tw(spark, folder).keyed_timeline


def running_counts(spark, folder):
    return _tw(spark, folder).running_counts


def active_subscriptions(spark, folder):
    return _tw(spark, folder).active_subscriptions


def subscription_intervals(spark, folder):
    return _tw(spark, folder).subscription_intervals


def subscriber_latency(spark, folder):
    """How long each new subscriber waited for the first update."""
    return _tw(spark, folder).subscriber_latency


def subscriber_watchlists(spark, folder):
    return _tw(spark, folder).subscriber_watchlists


def subscription_churn(spark, folder):
    return _tw(spark, folder).subscription_churn


def command_effect(spark, folder):
    return _tw(spark, folder).command_effect


# ---- notifications and the store ---------------------------------------------


def subscribe_snapshots(spark, folder):
    return _tw(spark, folder).subscribe_snapshots


def subscribed_updates(spark, folder):
    return _tw(spark, folder).subscribed_updates


def notifications(spark, folder):
    return _tw(spark, folder).notifications


def notifications_arrival_order(spark, folder):
    """The notifications of a live run: posts by ``seq`` and each topic
    partition's commands by offset, a late row applied when it is reached."""
    return _tw(spark, folder, arrival_order=True).notifications


def deliveries(spark, folder):
    return _tw(spark, folder).deliveries


def stat_cells(spark, folder):
    return _tw(spark, folder).stat_cells


def latest_stats(spark, folder):
    return _tw(spark, folder).latest_stats


def read_stat_table(spark, folder):
    return _tw(spark, folder).read_stat_table


def store_drift(spark, folder):
    return _tw(spark, folder).store_drift


def row_key_collisions(spark, folder):
    return _tw(spark, folder).row_key_collisions


# ---- point-in-time -------------------------------------------------------------


def midpoint_time(spark: SparkSession, folder: str):
    """Halfway between the earliest and latest post time (a default cut)."""
    row = (
        spark.read.parquet(table_path(folder, POSTS_TABLE))
        .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        .first()
    )
    if row is None or row.lo is None:
        return None
    return row.lo + (row.hi - row.lo) / 2


def criterion_counts_as_of(spark, folder, as_of=None):
    """Counts of occurrences with ``ts <= as_of`` (default: the midpoint)."""
    as_of = as_of if as_of is not None else midpoint_time(spark, folder)
    return _tw(spark, folder, until=as_of, until_inclusive=True).criterion_counts


def latest_stats_as_of(spark, folder, as_of=None):
    """The result table from posts and commands with ``ts <= as_of``."""
    as_of = as_of if as_of is not None else midpoint_time(spark, folder)
    return _tw(spark, folder, until=as_of, until_inclusive=True).latest_stats


# ---- reports ---------------------------------------------------------------


def stale_stats(spark, folder):
    tw = _tw(spark, folder)
    return reports.stale_stats(tw.latest_stats, tw.totals)


def zero_count_subscriptions(spark, folder):
    tw = _tw(spark, folder)
    return reports.zero_count_subscriptions(tw.latest_stats, tw.intervals, tw.totals)


def unwatched_criteria(spark, folder):
    tw = _tw(spark, folder)
    return reports.unwatched_criteria(tw.criterion_counts, tw.parse_commands)


def near_miss_criteria(spark, folder):
    """Criteria subscribers named that only a loose comparison would match:
    the usual reason a subscription stays at zero."""
    tw = _tw(spark, folder)
    active = sub_ops.active_pairs(tw.flagged_commands)
    return reports.near_miss_criteria(tw.criterion_counts, tw.parse_commands, active)


def criterion_hourly_counts(spark, folder):
    """Each criterion's occurrences per hour of post time."""
    return reports.criterion_hourly_counts(_tw(spark, folder).criterion_occurrences)


def top_criteria(spark, folder, k: int = 10):
    return reports.top_criteria(_tw(spark, folder).criterion_counts, k)


def deliveries_per_subscriber(spark, folder):
    return reports.deliveries_per_subscriber(_tw(spark, folder).intervals)


def deliveries_per_criterion(spark, folder):
    tw = _tw(spark, folder)
    return reports.deliveries_per_criterion(tw.intervals, tw.totals)


def redelivered_posts(spark, folder):
    return reports.redelivered_posts(_tw(spark, folder).valid_posts)


def post_intake_summary(spark, folder):
    tw = _tw(spark, folder)
    return reports.post_intake_summary(post_ops.post_intake(tw.posts))


def command_intake_summary(spark, folder):
    tw = _tw(spark, folder)
    classes = reports.command_classes(cmd_ops.classify_commands(tw.command_env))
    return reports.command_intake_summary(classes)


RUN_SUMMARY_COLUMNS = [
    "posts",
    "malformed",
    "hashtag_occ",
    "mention_occ",
    "criteria",
    "commands",
    "invalid",
    "snapshots",
    "open_subscriptions",
    "updates",
    "deliveries",
    "stat_rows",
    "stat_cnt_sum",
    "stat_zero",
    "stat_frozen",
]


def run_summary(spark, folder):
    """One row of totals for a full run.

    Each figure is a one-row aggregate tagged with its name; the figures are
    unioned and folded into a single row, so no join is needed.
    """
    tw = _tw(spark, folder, materialize_posts=True)

    def metric(name, df, expr):
        return df.agg(expr.cast("bigint").alias("v")).select(F.lit(name).alias("k"), "v")

    def metrics(df, **exprs):
        """Several figures from one aggregate over ``df``, as (k, v) rows."""
        row = df.agg(*[e.cast("bigint").alias(k) for k, e in exprs.items()])
        pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in exprs])
        return row.select(F.inline(pairs))

    one = F.count(F.lit(1))
    cov = reports.coverage(tw.intervals)
    stale = reports.stale_stats(tw.latest_stats, tw.totals)
    spans = tw.intervals
    # The posts are parsed once for the message figures; everything else
    # reads the timeline the run numbers (and materialises) anyway.
    parts = [
        metrics(
            post_ops.message_figures(tw.messages),
            posts=one,
            malformed=F.count_if("malformed"),
            hashtag_occ=F.coalesce(F.sum("n_hashtags"), F.lit(0)),
            mention_occ=F.coalesce(F.sum("n_mentions"), F.lit(0)),
        ),
        metric("criteria", tw.totals, one),
        metrics(
            cmd_ops.command_figures(tw.command_env),
            commands=one,
            invalid=F.count_if("invalid"),
        ),
        metric("snapshots", spans.where(~F.col("carried")), one),
        metric("open_subscriptions", spans.where(F.col("end_cnt").isNull() & ~F.col("carried")), one),
        metric("updates", cov, F.coalesce(F.sum("update_notifications"), F.lit(0))),
        metric(
            "deliveries",
            spans,
            F.coalesce(
                F.sum((~F.col("carried")).cast("bigint") + F.greatest(F.col("last_cnt") - F.col("start_cnt"), F.lit(0))),
                F.lit(0),
            ),
        ),
        metrics(
            tw.latest_stats,
            stat_rows=one,
            stat_cnt_sum=F.coalesce(F.sum("cnt"), F.lit(0)),
            stat_zero=F.count_if(F.col("cnt") == 0),
        ),
        metric("stat_frozen", stale, one),
    ]
    allm = reduce(DataFrame.unionByName, parts)
    return allm.groupBy().agg(
        *[F.max(F.when(F.col("k") == n, F.col("v"))).cast("bigint").alias(n) for n in RUN_SUMMARY_COLUMNS]
    )


# ---- interest in criteria -----------------------------------------------------


def criterion_statistics(spark, folder):
    """Occurrences, posts, authors, and first and last appearance of each criterion."""
    return interest.criterion_statistics(post_ops.authored_occurrences(_tw(spark, folder).posts))


def watch_suggestions(spark, folder, k=interest.DEFAULT_K):
    """Criteria that each subscriber doesn't watch but that come with those they do."""
    tw = _tw(spark, folder)
    return interest.watch_suggestions(tw.written_together, tw.written_subscribers, k)


def audience_overlap(spark, folder):
    """How many subscribers every two criteria share."""
    return interest.audience_overlap(_tw(spark, folder).written_subscribers)


def criterion_bursts(spark, folder):
    """The periods in which a criterion is far more frequent than usual."""
    hourly = criterion_hourly_counts(spark, folder)
    checkpoint_dir(spark)
    return interest.criterion_bursts(hourly.checkpoint())


# ---- whole jobs --------------------------------------------------------------

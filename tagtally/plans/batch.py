"""The batch job: posts and commands in, notifications and the store out.

``TagWatch`` wires the operators into one lazily built plan.  Each property is
a DataFrame.  The first one that needs the numbered timeline writes it as an
intermediate table, which takes a few jobs; later ones read that table.
``clear`` removes the intermediate tables once the results are written.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import arrival as arr_ops
from tagtally.operators import commands as cmd_ops
from tagtally.operators import interest
from tagtally.operators import notifications as notif_ops
from tagtally.operators import posts as post_ops
from tagtally.operators import store as store_ops
from tagtally.operators import subscriptions as sub_ops
from tagtally.operators import timeline as tl_ops
from tagtally.session import checkpoint_dir, remove_folder
from tagtally.sources.commands import command_envelope, read_command_log
from tagtally.sources.posts import post_envelope, read_posts
from tagtally.sources.store import read_stat_table

POSTS_TABLE = "raw_posts"
COMMANDS_TABLE = "command_log"
BATCHES_TABLE = "store_batches"
STORE_TABLE = "stat_table"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TagWatch:
    """All results of one run over a post source and a command source.

    Parameters
    ----------
    posts:
        Landed post messages ``(seq, ts, value)``; copies not yet removed.
    commands:
        Command envelope ``(seq, ts, value)``.
    stored:
        The store's cells before the run (optional).
    ranges:
        Number of order ranges for the two-level numbering of the timeline
        (default: the session's shuffle partitions).
    block_size:
        Count block for the update fan-out join.
    initial_counts, initial_subscribers:
        State saved by an earlier run, ``(criterion, cnt)`` and
        ``(criterion, subscriber)``, to resume from.
    on_error:
        ``'drop'`` quarantines invalid commands, ``'fail'`` fails the job.
    materialize_posts:
        Decode the posts once and checkpoint the narrow decoded rows, for runs
        that read the posts for several outputs (quarantine and timeline).
    arrival_order:
        Apply rows in the order a running job receives them (each source in
        its own order, a late row when the job reaches it) instead of in time
        order.
    """

    def __init__(
        self,
        spark: SparkSession,
        posts: DataFrame,
        commands: DataFrame,
        stored: DataFrame | None = None,
        *,
        ranges: int | None = None,
        block_size: int = notif_ops.DEFAULT_BLOCK_SIZE,
        initial_counts: DataFrame | None = None,
        initial_subscribers: DataFrame | None = None,
        on_error: str = "drop",
        arrival_order: bool = False,
        materialize_posts: bool = False,
    ):
        self.spark = spark
        self.arrival_order = arrival_order
        self.materialize_posts = materialize_posts
        self.posts = posts
        self.command_env = commands
        self.stored = stored
        self.ranges = ranges
        self.block_size = block_size
        self.initial_counts = initial_counts
        self.initial_subscribers = initial_subscribers
        self.on_error = on_error
        self._folders: list[str] = []

    # ---- construction -------------------------------------------------

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        folder: str,
        *,
        since=None,
        until=None,
        until_inclusive: bool = False,
        **kwargs,
    ) -> "TagWatch":
        """Read ``raw_posts``, ``command_log`` and ``stat_table`` from a folder.

        ``since``/``until`` keep rows with ``since <= ts < until`` (or
        ``ts <= until`` when ``until_inclusive``); the filters reach the
        Parquet scans.
        """
        posts = read_posts(spark, table_path(folder, POSTS_TABLE))
        records = read_command_log(spark, table_path(folder, COMMANDS_TABLE))
        posts = _time_slice(posts, "ts", since, until, until_inclusive)
        records = _time_slice(records, "timestamp", since, until, until_inclusive)
        stored = read_stat_table(spark, table_path(folder, STORE_TABLE))
        return cls(spark, posts, command_envelope(records), stored, **kwargs)

    def _write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet under the shared checkpoint folder and read
        it back: later reads prune columns and, with ``partition_by``, skip
        whole partitions, which a ``checkpoint()`` cannot."""
        path = f"{checkpoint_dir(self.spark).rstrip('/')}/tagtally/{name}-{uuid.uuid4().hex}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        self._folders.append(path)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the intermediate tables; unwritten results can't be read afterwards."""
        while self._folders:
            remove_folder(self.spark, self._folders.pop())

    def materialize(self, *names: str) -> "TagWatch":
        """Checkpoint the named results to the shared checkpoint folder, so
        later results read them instead of recomputing their lineage."""
        checkpoint_dir(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint()
        return self

    # ---- sources --------------------------------------------------------

    @cached_property
    def post_source(self) -> DataFrame:
        return post_envelope(self.posts)

    @cached_property
    def command_source(self) -> DataFrame:
        return self.command_env

    # ---- posts ----------------------------------------------------------

    @cached_property
    def messages(self) -> DataFrame:
        """The post messages every parsing step reads: the raw envelope, or
        its decoded form written once when ``materialize_posts`` is set."""
        if not self.materialize_posts:
            return self.posts
        return self._write(post_ops.decoded_messages(self.posts), "messages")

    @cached_property
    def parse_posts(self) -> DataFrame:
        return post_ops.parse_posts(self.messages)

    @cached_property
    def valid_posts(self) -> DataFrame:
        return post_ops.valid_posts(self.messages)

    @cached_property
    def malformed_posts(self) -> DataFrame:
        return post_ops.malformed_posts(self.messages)

    @cached_property
    def hashtag_occurrences(self) -> DataFrame:
        return post_ops.hashtag_occurrences(self.messages)

    @cached_property
    def mention_occurrences(self) -> DataFrame:
        return post_ops.mention_occurrences(self.messages)

    @cached_property
    def raw_occurrences(self) -> DataFrame:
        return post_ops.raw_occurrences(self.messages)

    @cached_property
    def criterion_occurrences(self) -> DataFrame:
        return post_ops.criterion_occurrences(self.messages)

    @cached_property
    def criterion_counts(self) -> DataFrame:
        """Totals per criterion (including counts carried from a saved state)."""
        if self.initial_counts is None:
            return tl_ops.criterion_counts(self.criterion_occurrences)
        return self.totals

    # ---- commands -------------------------------------------------------

    @cached_property
    def parse_commands(self) -> DataFrame:
        return cmd_ops.parse_commands(self.command_env, self.on_error)

    @cached_property
    def invalid_commands(self) -> DataFrame:
        return cmd_ops.invalid_commands(self.command_env)

    @cached_property
    def flagged_commands(self) -> DataFrame:
        """Valid commands (and carried pairs) with their ``effective`` flag."""
        commands = self.parse_commands
        if self.arrival_order:
            commands = commands.join(arr_ops.command_arrival(self.command_env), "seq")
        return sub_ops.flag_effective(commands, self.initial_subscribers)

    # ---- timeline -------------------------------------------------------

    @cached_property
    def timeline_rows(self) -> DataFrame:
        occurrences = self.raw_occurrences
        if self.arrival_order:
            occurrences = occurrences.join(arr_ops.post_arrival(self.posts), "seq")
        occ = tl_ops.occurrence_rows(occurrences)
        cmds = tl_ops.command_rows(self.flagged_commands.where(~F.col("carried")))
        return occ.unionByName(cmds)

    @cached_property
    def numbered_within_buckets(self) -> DataFrame:
        """First-level numbering of the timeline, written once.

        Every later result reads these rows, several of them more than once;
        writing them to the shared checkpoint folder means the posts are
        scanned, parsed and shuffled once per run, and a lost executor never
        forces that work again.  They are written as Parquet split by
        ``side``: results about commands read only the small command part,
        and every read prunes the columns it does not need.  Writing is also
        what makes the range buckets safe to read twice: they are fixed once.
        """
        within = tl_ops.number_within_buckets(self.timeline_rows, self.ranges)
        return self._write(within, "timeline", partition_by="side")

    @cached_property
    def _numbering(self) -> tuple[DataFrame, DataFrame]:
        return tl_ops.add_bucket_offsets(
            self.numbered_within_buckets, self.initial_counts, lambda df: self._write(df, "buckets")
        )

    @cached_property
    def numbered(self) -> DataFrame:
        return self._numbering[0]

    @cached_property
    def keyed_timeline(self) -> DataFrame:
        return self.numbered.select(
            "criterion", "ts", "side", "seq", "pos", "subscriber", "is_add", "step"
        )

    @cached_property
    def running_counts(self) -> DataFrame:
        return tl_ops.running_counts(self.numbered)

    @cached_property
    def totals(self) -> DataFrame:
        """Each criterion's count at the end of the run."""
        return self._numbering[1]

    # ---- subscriptions --------------------------------------------------

    @cached_property
    def commands_with_counts(self) -> DataFrame:
        """Commands with the criterion's count just before each of them."""
        real = self.numbered.where(F.col("side") == 0).select(
            "criterion",
            "subscriber",
            "ots",
            "ts",
            "seq",
            "is_add",
            "effective",
            F.lit(False).alias("carried"),
            "cnt",
        )
        if self.initial_subscribers is None:
            return real
        carried = self.flagged_commands.where(F.col("carried"))
        if self.initial_counts is not None:
            carried = carried.join(
                self.initial_counts.select("criterion", F.col("cnt").alias("_cnt0")), "criterion", "left"
            )
        else:
            carried = carried.withColumn("_cnt0", F.lit(None).cast("bigint"))
        carried = carried.select(
            "criterion",
            "subscriber",
            "ots",
            "ts",
            "seq",
            "is_add",
            "effective",
            "carried",
            F.coalesce(F.col("_cnt0"), F.lit(0)).cast("bigint").alias("cnt"),
        )
        return real.unionByName(carried)

    @cached_property
    def intervals(self) -> DataFrame:
        """Spans with ``start_cnt``, ``end_cnt``, ``last_cnt`` and ``carried``."""
        return sub_ops.subscription_intervals(self.commands_with_counts, self.totals)

    @cached_property
    def subscription_intervals(self) -> DataFrame:
        return self.intervals.where(~F.col("carried")).select(
            "criterion", "subscriber", "start_seq", "start_ts", "start_cnt", "end_seq", "end_ts", "end_cnt"
        )

    @cached_property
    def subscriber_latency(self) -> DataFrame:
        return sub_ops.first_updates(self.intervals.where(~F.col("carried")), self.running_counts)

    @cached_property
    def active_subscriptions(self) -> DataFrame:
        return sub_ops.active_subscriptions(self.flagged_commands)

    @cached_property
    def subscriber_watchlists(self) -> DataFrame:
        return sub_ops.subscriber_watchlists(self.flagged_commands)

    @cached_property
    def command_effect(self) -> DataFrame:
        return sub_ops.command_effects(self.commands_with_counts)

    @cached_property
    def subscription_churn(self) -> DataFrame:
        return sub_ops.subscription_churn(self.flagged_commands)

    # ---- notifications --------------------------------------------------

    @cached_property
    def written_intervals(self) -> DataFrame:
        """The spans as a table, for results that join them with themselves."""
        return self._write(self.intervals, "spans")

    @cached_property
    def subscribe_snapshots(self) -> DataFrame:
        return notif_ops.subscribe_snapshots(self.intervals)

    @cached_property
    def subscribed_updates(self) -> DataFrame:
        return notif_ops.subscribed_updates(self.running_counts, self.written_intervals, self.block_size)

    @cached_property
    def notifications(self) -> DataFrame:
        return notif_ops.subscribe_snapshots(self.written_intervals).unionByName(self.subscribed_updates)

    @cached_property
    def written_notices(self) -> DataFrame:
        """The notifications as a table, for results that read them more than once.

        Updates lack their subscribers, which take far more room than all else;
        ``with_subscribers`` finds them by the count.
        """
        none = F.lit(None).cast("array<string>")
        updates = self.subscribed_updates.withColumn("subscribers", none)
        return self._write(notif_ops.subscribe_snapshots(self.written_intervals).unionByName(updates), "notices")

    @cached_property
    def deliveries(self) -> DataFrame:
        return notif_ops.deliveries(self.notifications)

    @cached_property
    def stat_cells(self) -> DataFrame:
        return store_ops.stat_cells(self.deliveries)

    # ---- store ----------------------------------------------------------

    @cached_property
    def latest_stats(self) -> DataFrame:
        return store_ops.latest_stats(self.intervals)

    @cached_property
    def written_cells(self) -> DataFrame:
        return store_ops.cells_of(self.latest_stats)

    @cached_property
    def store_after(self) -> DataFrame:
        """The store's cells after this run's upsert."""
        if self.stored is None:
            return self.written_cells
        return store_ops.merge_cells(self.stored, self.written_cells)

    @cached_property
    def read_stat_table(self) -> DataFrame:
        return store_ops.decode_stat_table(self.stored)

    @cached_property
    def store_drift(self) -> DataFrame:
        return store_ops.store_drift(self.stored, self.latest_stats)

    @cached_property
    def row_key_collisions(self) -> DataFrame:
        return store_ops.row_key_collisions(self.store_after)

    # ---- state to resume from -------------------------------------------

    @cached_property
    def saved_counts(self) -> DataFrame:
        return self.totals

    @cached_property
    def saved_subscribers(self) -> DataFrame:
        return sub_ops.active_pairs(self.flagged_commands)

    @cached_property
    def written_subscribers(self) -> DataFrame:
        """The pairs subscribed at the end as a table, for results that read them more than once."""
        return self._write(self.saved_subscribers, "subscribers")

    @cached_property
    def written_together(self) -> DataFrame:
        """How often watched criteria stand in a message with others, as a table."""
        return self._write(interest.criteria_together(self.criterion_occurrences, self.written_subscribers), "together")


def _time_slice(df: DataFrame, col: str, since, until, inclusive: bool) -> DataFrame:
    if since is not None:
        df = df.where(F.col(col) >= F.lit(since).cast("timestamp"))
    if until is not None:
        bound = F.lit(until).cast("timestamp")
        df = df.where(F.col(col) <= bound if inclusive else F.col(col) < bound)
    return df
